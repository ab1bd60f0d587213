"""Jobs that ingest delivered CSV files and report validation errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.columns import aliased_exprs
from roadpulse.operators.repeats import add_first_occurrence_key
from roadpulse.operators.sampling import sort_by_time
from roadpulse.operators.selection import union_named_tables
from roadpulse.runtime import checkpoint, staged
from roadpulse.sources.deliveries import (
    UPLOADS_TABLE,
    infer_column_types,
    parse_lines,
    read_deliveries,
    explode_upload_lines,
)
from roadpulse.sources.schemas import (
    DRIVER_KINDS,
    FILE_KINDS,
    SENSOR_KINDS,
    get_file_schema,
)
from roadpulse.sources.tables import Output, read_table


def ingest_sensor_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kinds: Sequence[str] = tuple(SENSOR_KINDS),
) -> DataFrame:
    """Load delivered GPS, accelerometer and speed files into typed tables sorted by timestamp.

    Reads from the `csv_uploads` table, falling back to one directory per kind. Rejected files and
    lines are written to the `quarantine` table with a reason. Returns all accepted records.
    """
    return _ingest(
        read_deliveries(spark, data_dir, kinds), kinds, Output(spark, output_dir)
    )


def ingest_driver_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kinds: Sequence[str] = tuple(DRIVER_KINDS),
) -> DataFrame:
    """Load delivered train and test files of driver records into typed tables.

    See `ingest_sensor_csv` for the input sources, quarantine handling and return value.
    """
    return _ingest(
        read_deliveries(spark, data_dir, kinds), kinds, Output(spark, output_dir)
    )


def csv_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's load status, line counts by outcome and whether it is a duplicate.

    `first_file_id` identifies the first upload with the same kind and content. Files are compared
    by SHA-256 digest to avoid shuffling their contents.
    """
    uploads = read_table(spark, data_dir, UPLOADS_TABLE)
    line_counts = (
        parse_lines(explode_upload_lines(uploads), FILE_KINDS)
        .groupBy("file_id", "kind", "status")
        .agg(
            *aliased_exprs(
                accepted="count_if(line IS NOT NULL AND fault IS NULL)",
                bad_width="count_if(fault = 'bad_width')",
                bad_value="count_if(fault = 'bad_value')",
            )
        )
    )
    digests = checkpoint(
        uploads.selectExpr("file_id", "kind", "sha2(content, 256) AS digest")
    )
    first_occurrences = add_first_occurrence_key(
        digests, ["kind", "digest"], "file_id", "first_file_id"
    )
    return line_counts.join(
        first_occurrences.select("file_id", "first_file_id"), "file_id"
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every upload to help detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, UPLOADS_TABLE))


def _ingest(lines: DataFrame, kinds: Sequence[str], output: Output) -> DataFrame:
    parsed = parse_lines(lines.filter("line IS NOT NULL OR status != 'loaded'"), kinds)
    pruned = parsed.selectExpr(
        "* EXCEPT (status, line)", "IF(fault IS NULL, NULL, line) AS line"
    )
    with staged(pruned) as staged_lines:
        rejected = staged_lines.filter("fault IS NOT NULL")
        tables = {
            "quarantine": rejected.selectExpr(
                "file_id", "kind", "fault AS reason", "line"
            )
        }
        for kind in kinds:
            columns = get_file_schema(kind).names
            accepted = staged_lines.filter(
                f"fault IS NULL AND kind = '{kind}'"
            ).selectExpr(*columns)
            tables[FILE_KINDS[kind]] = (
                sort_by_time(accepted) if "timestamp" in columns else accepted
            )
        saved_tables = output.save_all(tables)
    return union_named_tables(
        {kind: saved_tables[FILE_KINDS[kind]] for kind in kinds}, "kind"
    )
