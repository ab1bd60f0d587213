"""Streaming telemetry ingestion, data quality monitoring and late-arrival detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, when

from roadpulse.functions.clock import seconds_between
from roadpulse.functions.columns import double_sql, aliased_exprs, quoted
from roadpulse.operators.selection import drop_null_rows, columns_except, union_tables
from roadpulse.operators.series import PartitionedSeries, running_max
from roadpulse.operators.validation import out_of_range_sql, reading_error_flags
from roadpulse.runtime import run_concurrently
from roadpulse.settings import DEFAULTS, Settings
from roadpulse.sources.schemas import SCHEMAS
from roadpulse.sources.tables import Output
from roadpulse.streaming.batch_table import BatchTable, TableSpec
from roadpulse.streaming.feeds import read_table_stream, run_stream, with_cached_batch

_READING_CONTENT = ", ".join(
    f"{field.name} {field.dataType.simpleString()}"
    for field in SCHEMAS["telemetry"]
    if field.name != "row_id"
)

VALID_READINGS = TableSpec("readings", _READING_CONTENT, time_column="timestamp")
QUARANTINE = TableSpec("quarantine", f"row_id long, {_READING_CONTENT}, reason string")
QUALITY_REPORT = TableSpec(
    "quality_report",
    "reading_day string, column_name string, n_rows long, null_count long, out_of_range long, "
    "passed boolean",
    key=("reading_day", "column_name"),
)
LATE_READINGS = TableSpec(
    "late_readings",
    "row_id long, user_id long, timestamp timestamp_ntz, newest_seen timestamp_ntz, "
    "seconds_late double, too_late boolean",
)
_LATEST_TIMESTAMPS = TableSpec(
    "newest_seen", "user_id long, timestamp timestamp_ntz", key=("user_id",)
)


def stream_ingest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest streaming readings, deduplicating valid rows and quarantining invalid ones.

    Each reading is checked against the stored rows in its time range, so duplicates are dropped
    no matter how late they arrive, without unbounded streaming state.
    """
    output = Output(spark, output_dir)
    readings = read_table_stream(spark, data_dir, "telemetry", settings.stream)
    error_flags = reading_error_flags(settings.validation) | {
        "no_timestamp": isnull("timestamp")
    }
    reasons = [when(has_error, name) for name, has_error in error_flags.items()]
    flagged = readings.withColumn("reason", concat_ws(",", *reasons))
    table = BatchTable(output, VALID_READINGS)
    quarantine = BatchTable(output, QUARANTINE)

    def append_deduplicated(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter("reason = ''").select(*table.columns)
        stored = table.read_near(valid, "timestamp", before=batch_id)
        table.write(valid.distinct().subtract(stored), batch_id)

    @with_cached_batch
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            lambda: append_deduplicated(batch, batch_id),
            lambda: quarantine.write(batch.filter("reason != ''"), batch_id),
        )

    run_stream(flagged, apply_batch, output, settings.stream)
    return table.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain null and out-of-range counts for streaming readings, per day and column.

    Streaming state is one row of counters per day.
    """
    output = Output(spark, output_dir)
    report = BatchTable(output, QUALITY_REPORT)
    readings = read_table_stream(spark, data_dir, "telemetry", settings.stream)
    out_of_range = out_of_range_sql(settings.validation)
    counters = ", ".join(
        f"""struct('{name}' AS column_name, count(*) - count({quoted(name)}) AS null_count,
                   count_if({out_of_range.get(name, "false")}) AS out_of_range)"""
        for name in columns_except(readings, ["row_id", "timestamp"])
    )
    null_ratio_check = (
        f"null_count <= n_rows * {double_sql(settings.validation.max_null_ratio)}"
    )
    daily_metrics = (
        readings.groupBy(
            *aliased_exprs(reading_day="coalesce(string(date(timestamp)), 'unknown')")
        )
        .agg(*aliased_exprs(n_rows="count(*)", counters=f"array({counters})"))
        .selectExpr("reading_day", "n_rows", "inline(counters)")
        .selectExpr("*", f"{null_ratio_check} AND out_of_range = 0 AS passed")
    )
    run_stream(daily_metrics, report.write, output, settings.stream, "update")
    return report.read()


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Record readings that arrive after a newer one for the same user, with their lateness.

    `row_id` defines arrival order. `too_late` flags delays exceeding the longest feature window.
    """
    output = Output(spark, output_dir)
    late_readings = BatchTable(output, LATE_READINGS)
    high_watermarks = BatchTable(output, _LATEST_TIMESTAMPS)

    def write_late_readings(arrivals: DataFrame, batch_id: int) -> None:
        series = PartitionedSeries.of(arrivals, order_by=["is_new", "row_id"])
        with_running_max = series.running(
            {"newest_seen": running_max("timestamp")}
        ).rows
        delay = seconds_between(col("timestamp"), col("newest_seen"))
        metrics = {
            "seconds_late": delay,
            "too_late": delay > max(settings.features.window_seconds),
        }
        late_readings.write(
            with_running_max.filter("timestamp < newest_seen").withColumns(metrics),
            batch_id,
        )

    @with_cached_batch
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Seed each user's running max with their latest timestamp from previous batches.
        previous = high_watermarks.read(before=batch_id).join(
            batch.select("user_id").distinct(), "user_id"
        )
        arrivals = union_tables([batch, previous]).withColumn(
            "is_new", isnotnull("row_id")
        )
        latest = arrivals.groupBy("user_id").agg(
            *aliased_exprs(timestamp="max(timestamp)")
        )
        run_concurrently(
            lambda: write_late_readings(arrivals, batch_id),
            lambda: high_watermarks.write(latest, batch_id),
        )

    readings = read_table_stream(spark, data_dir, "telemetry", settings.stream)
    event_times = drop_null_rows(readings, "user_id", "timestamp").select(
        "row_id", "user_id", "timestamp"
    )
    run_stream(event_times, apply_batch, output, settings.stream)
    return late_readings.read()
