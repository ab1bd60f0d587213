"""Read and write CSV files with headers, in a dialect compatible with other tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from roadpulse.functions.columns import aliased_exprs, quoted
from roadpulse.functions.csv_text import TYPE_PATTERNS
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.selection import replace_columns, text_columns
from roadpulse.operators.series import PartitionedSeries, running_sum
from roadpulse.runtime import checkpoint

# By default Spark backslash-escapes quotes, trims strings and truncates timestamps to milliseconds.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With column pruning enabled, Spark does not detect rows that have too many fields.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
}
# Multiline CSV files are not splittable, so keep output files small.
_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "emptyValue": "",
    "lineSep": "\n",
    "maxRecordsPerFile": 250_000,
}
# Regex for each inferable type, ordered from most to least specific.
_TYPE_INFERENCE_PATTERNS = {
    "bigint": r"[+-]?\d++(\.0*+)?",
    "double": rf"{TYPE_PATTERNS['double']}|(?i)[+-]?inf(inity)?",
    "boolean": "(?i)true|false",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d++)?)?)?",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory. Without a schema, all columns are read as strings.

    A header mismatch or malformed row raises an error. `multiline` allows newlines inside quoted
    fields, at the cost of reading each file in a single task.
    """
    reader = spark.read.options(**_DIALECT, **_STRICT_READ_OPTIONS)
    if multiline:
        # An explicit lineSep stops the parser from normalizing newlines inside quoted fields.
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(path, schema=schema)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with UTF-8 CSV files with headers and return a DataFrame that reads them."""
    df.write.options(**_DIALECT, **_WRITE_OPTIONS).csv(path, mode="overwrite")
    return read_csv(df.sparkSession, path, df.schema, multiline=True)


def cast_columns(df: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types, inferring the types of undeclared columns.

    Tools that store nullable integers as floats write 3 as `3.0`. Such values are parsed as integers
    without an intermediate cast to double. A value that is invalid for its declared type is an error.
    """
    string_columns = text_columns(df, exclude=())
    types = {
        name: declared_types[name] for name in string_columns if name in declared_types
    }
    if undeclared_columns := [name for name in string_columns if name not in types]:
        types |= zip(
            undeclared_columns,
            df.selectExpr(*map(_infer_type_sql, undeclared_columns)).first(),
        )
    cast_exprs = {
        name: f"CAST({_cast_input_sql(name, data_type)} AS {data_type})"
        for name, data_type in types.items()
    }
    return replace_columns(df, cast_exprs)


def with_row_ids(scan_df: DataFrame) -> DataFrame:
    """Add a zero-based `row_id` to a file scan, ordered by file path and position in the file.

    The scan is checkpointed once, so the IDs do not depend on how files are split across tasks.
    """
    block_expr = "struct(_metadata.file_path, _metadata.file_block_start)"
    checkpointed_df = checkpoint(
        scan_df.select(
            "*",
            *aliased_exprs(_block=block_expr, _place="monotonically_increasing_id()"),
        )
    )
    blocks_df = checkpoint(
        checkpointed_df.groupBy("_block").agg(
            *aliased_exprs(n="count(*)", first="min(_place)")
        )
    )
    cumulative_df = (
        PartitionedSeries.of(blocks_df, (), ["_block"])
        .running({"through": running_sum("n")})
        .rows
    )
    offsets_df = cumulative_df.selectExpr("_block", "through - n - first AS _shift")
    joined_df = lookup_join(checkpointed_df, offsets_df, ["_block"])
    return joined_df.select(
        expr("_place + _shift AS row_id"), *map(quoted, scan_df.columns)
    )


def _cast_input_sql(name: str, data_type: str) -> str:
    """Build SQL that normalizes a column for casting. 'NaN' becomes null for non-string types."""
    if data_type == "string":
        return quoted(name)
    value_expr = f"nullif({quoted(name)}, 'NaN')"
    return (
        rf"regexp_replace({value_expr}, r'\.0*$', '')"
        if data_type == "bigint"
        else value_expr
    )


def _infer_type_sql(name: str) -> str:
    """Build a SQL aggregate that returns the first type matching all of a column's values."""
    when_clauses = [
        rf"""WHEN count({_cast_input_sql(name, data_type)}) = count_if({quoted(name)} RLIKE r'\A(?:{pattern})\z'
             AND try_cast({_cast_input_sql(name, data_type)} AS {data_type}) IS NOT NULL) THEN '{data_type}'"""
        for data_type, pattern in _TYPE_INFERENCE_PATTERNS.items()
    ]
    return f"CASE {' '.join(when_clauses)} ELSE 'string' END"
