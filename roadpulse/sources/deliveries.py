"""Line-by-line ingestion of delivered CSV files from an uploads table or from directories.

Both sources produce the same columns: `file_id`, `kind`, the file's `status`, and `line`. A file
that is rejected or has no data lines produces a single row with a null `line`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from roadpulse.functions.columns import aliased_exprs
from roadpulse.functions.csv_text import (
    is_missing_sql,
    parse_sql,
    split_fields,
    split_lines,
)
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.selection import union_tables
from roadpulse.runtime import (
    checkpoint,
    path_exists,
    create_local_dataframe,
    repartition_small_scan,
)
from roadpulse.sources.schemas import FILE_KINDS, get_file_schema
from roadpulse.sources.tables import read_table

UPLOADS_TABLE = "csv_uploads"

_DATA_LINES_SQL = "array_remove(slice(lines, 2, size(lines)), '')"
_FILE_LIST_SCHEMA = "file_id string, kind string"


def read_deliveries(
    spark: SparkSession, data_dir: str, kinds: Collection[str]
) -> DataFrame:
    """Read the lines of all delivered files of the given kinds.

    Uses the `csv_uploads` table if it exists in `data_dir`, otherwise one directory per kind.
    Raises an error for an unknown kind or a missing source.
    """
    unknown_kinds = sorted(set(kinds) - set(FILE_KINDS))
    if unknown_kinds:
        raise ValueError(
            f"unknown kinds {unknown_kinds}; expected some of {list(FILE_KINDS)}"
        )
    if path_exists(spark, f"{data_dir}/{UPLOADS_TABLE}.parquet"):
        return explode_upload_lines(
            read_table(spark, data_dir, UPLOADS_TABLE).filter(col("kind").isin(*kinds))
        )
    return union_tables(
        read_folder_lines(spark, f"{data_dir}/{kind}", kind) for kind in kinds
    )


def explode_upload_lines(uploads_df: DataFrame) -> DataFrame:
    """Explode uploaded files (`file_id`, `kind`, `content`) into one row per data line."""
    files_df = _with_lines_and_header(uploads_df).withColumn("status", _file_status())
    line_expr = f"explode_outer(IF(status = 'loaded', {_DATA_LINES_SQL}, NULL)) AS line"
    return repartition_small_scan(
        files_df.selectExpr("file_id", "kind", "status", line_expr)
    )


def read_folder_lines(spark: SparkSession, input_dir: str, kind: str) -> DataFrame:
    """Read a directory's files line by line, using paths as file IDs. Large files are split."""
    if not path_exists(spark, input_dir):
        raise FileNotFoundError(f"no folder of {kind} files at {input_dir}")
    text_df = spark.read.text(input_dir)
    # Line IDs depend on how files are split across tasks, so they must come from a single scan.
    lines_df = checkpoint(
        text_df.selectExpr(
            "input_file_name() AS file_id",
            "_metadata.file_block_start = 0 AS in_first_block",
            "monotonically_increasing_id() AS line_id",
            "value AS line",
        )
    )
    headers_df = (
        lines_df.filter("in_first_block")
        .groupBy("file_id")
        .agg(
            *aliased_exprs(header_id="min(line_id)", first_line="min_by(line, line_id)")
        )
    )
    file_list_df = create_local_dataframe(
        spark, [(path, kind) for path in text_df.inputFiles()], _FILE_LIST_SCHEMA
    )
    files_df = checkpoint(
        file_list_df.join(headers_df, "file_id", "left")
        .withColumn("header", split_fields(col("first_line")))
        .select("file_id", "kind", _file_status().alias("status"), "header_id")
    )
    is_data_line = "status = 'loaded' AND line_id != header_id AND line != ''"
    data_lines_df = lookup_join(lines_df, files_df, ["file_id"]).filter(is_data_line)
    return union_tables(
        [
            data_lines_df.select("file_id", "kind", "status", "line"),
            files_df.drop("header_id"),
        ]
    )


def parse_lines(lines_df: DataFrame, kinds: Collection[str]) -> DataFrame:
    """Parse lines into typed columns for the given kinds and add the rejection reason as `fault`.

    `fault` is the file status for a rejected file, 'bad_width' for a line with the wrong field
    count, 'bad_value' for a line with an unparseable field, and null for a valid line.
    """
    types, index_cases = {}, {}
    for kind in kinds:
        for index, field in enumerate(get_file_schema(kind)):
            types[field.name] = field.dataType.simpleString()
            index_cases.setdefault(field.name, []).append(f"WHEN '{kind}' THEN {index}")
    width_cases = " ".join(
        f"WHEN '{kind}' THEN {len(get_file_schema(kind))}" for kind in kinds
    )
    raw_exprs = [
        f"get(fields, CASE kind {' '.join(index_cases[name])} END) AS {name}"
        for name in types
    ]
    value_count_expr = f"size(filter(fields, field -> NOT {is_missing_sql('field')}))"
    parsed_count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in types)
    fault_expr = f"""CASE WHEN status != 'loaded' THEN status
                     WHEN line IS NULL THEN NULL
                     WHEN width != CASE kind {width_cases} END THEN 'bad_width'
                     WHEN given != {parsed_count_expr} THEN 'bad_value' END AS fault"""
    typed_exprs = [
        f"{parse_sql(name, data_type)} AS {name}" for name, data_type in types.items()
    ]
    return (
        lines_df.withColumn("fields", split_fields(col("line")))
        .selectExpr(
            *lines_df.columns,
            "size(fields) AS width",
            f"{value_count_expr} AS given",
            *raw_exprs,
        )
        .selectExpr(*lines_df.columns, "width", "given", *typed_exprs)
        .selectExpr(*lines_df.columns, fault_expr, *types)
    )


def infer_column_types(uploads_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each uploaded file.

    A column is 'bigint' if all its fields are integers, 'double' if all its non-missing fields are
    numeric, and 'string' otherwise. Lines with the wrong field count are ignored.
    """
    files_df = _with_lines_and_header(uploads_df).filter("content != ''")
    lines_df = repartition_small_scan(
        files_df.selectExpr(
            "file_id", "size(header) width", f"explode({_DATA_LINES_SQL}) line"
        )
    )
    counts_df = (
        lines_df.withColumn("fields", split_fields(col("line")))
        .selectExpr(
            "file_id",
            "posexplode(IF(size(fields) = width, fields, NULL)) (place, field)",
        )
        .groupBy("file_id", "place")
        .agg(
            *aliased_exprs(
                n_fields="count(*)",
                n_nulls=f"count_if({is_missing_sql('field')})",
                n_whole=f"count({parse_sql('field', 'bigint')})",
                n_numbers=f"count({parse_sql('field', 'double')})",
            )
        )
    )
    columns_df = files_df.selectExpr(
        "file_id", "posexplode(header) AS (place, column_name)"
    )
    return columns_df.join(counts_df, ["file_id", "place"], "left").selectExpr(
        "file_id",
        "place + 1 AS ordinal",
        "column_name",
        """CASE WHEN n_whole = n_fields THEN 'bigint'
                WHEN n_numbers + n_nulls = n_fields THEN 'double'
                ELSE 'string' END AS inferred_type""",
        "coalesce(n_fields - n_nulls, 0) AS n_values",
        "coalesce(n_nulls, 0) AS n_nulls",
    )


def _with_lines_and_header(uploads_df: DataFrame) -> DataFrame:
    files_df = uploads_df.withColumn("lines", split_lines(expr("nullif(content, '')")))
    return files_df.withColumn("header", split_fields(expr("lines[0]")))


def _file_status() -> Column:
    """Return an expression that derives a file's load status from its `kind` and `header`."""
    header_cases = " ".join(
        f"WHEN '{kind}' THEN array({', '.join(map(repr, get_file_schema(kind).names))})"
        for kind in FILE_KINDS
    )
    return expr(f"""CASE WHEN kind NOT IN {tuple(FILE_KINDS)} THEN 'unknown_kind'
                 WHEN header IS NULL THEN 'empty'
                 WHEN header != CASE kind {header_cases} END THEN 'bad_header'
                 ELSE 'loaded' END""")
