"""Jobs that combine, order, preview and export the sensor feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.functions.motion import ACC_AXES
from roadpulse.functions.speed import violation_features
from roadpulse.operators.cleaning import compute_modes
from roadpulse.operators.features import add_absolute_jerk
from roadpulse.operators.joins import asof_join
from roadpulse.operators.sampling import downsample_evenly, take_first_rows
from roadpulse.operators.selection import filter_by_user
from roadpulse.operators.series import PartitionedSeries
from roadpulse.settings import DEFAULTS, Settings
from roadpulse.sources.catalog import run_table_reports
from roadpulse.sources.schemas import SENSOR_TABLES
from roadpulse.sources.tables import Output, read_table


def stack_sensor_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the three sensor feeds into one typed table containing all of their columns."""
    unioned = run_table_reports(
        spark, data_dir, dict.fromkeys(SENSOR_TABLES, lambda df: df), "feed"
    )
    return Output(spark, output_dir).save("sensor_feeds", unioned)


def align_sensor_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """As-of join each motion reading to the latest speed record and GPS fix.

    The default tolerance is 5 seconds for speed records and 60 for GPS fixes. Later readings are
    never matched, so the result is point-in-time correct.
    """
    motion, speeds, fixes = (
        read_table(spark, data_dir, name)
        for name in ("accelerometer_data", "speed_records", "gps_tracks")
    )
    positions = fixes.select("row_id", "user_id", "timestamp", "latitude", "longitude")
    feeds = {
        "speed": (speeds, settings.features.speed_max_age_seconds),
        "gps": (positions, settings.features.fix_max_age_seconds),
    }
    return Output(spark, output_dir).save("combined_readings", asof_join(motion, feeds))


def export_processed_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_name: str = "speed_violations.csv",
) -> DataFrame:
    """Export the speed records and their violation features as CSV for downstream tools.

    Returns the export as read back. The round trip is lossless, except empty strings become null.
    """
    records = read_table(spark, data_dir, "speed_records")
    processed = records.withColumns(
        violation_features(col("speed_kmh"), col("speed_limit"))
    )
    return Output(spark, output_dir).export(f"processed/{file_name}", processed)


def sensor_head_preview(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first `count` readings of each sensor feed in timestamp order."""
    previews = dict.fromkeys(SENSOR_TABLES, lambda df: take_first_rows(df, count))
    return run_table_reports(spark, data_dir, previews, "feed")


def track_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index GPS fixes in timestamp order, globally and per user, for use as a track plot axis."""
    fixes = read_table(spark, data_dir, "gps_tracks").drop("altitude")
    with_user_index = PartitionedSeries.of(fixes).stored().numbered("user_index").rows
    with_time_index = (
        PartitionedSeries.of(with_user_index, by=(), planned_on=fixes)
        .numbered("time_index")
        .rows
    )
    return with_time_index.selectExpr(
        "row_id",
        "user_id",
        "timestamp",
        "time_index",
        "IF(user_id IS NULL, NULL, user_index) AS user_index",
        "latitude",
        "longitude",
        "speed_kmh",
    )


def driver_history(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return one user's telemetry indexed by time, defaulting to the user with the most rows."""
    readings = read_table(spark, data_dir, "telemetry")
    if user_id is None:
        modes = compute_modes(readings, ["user_id"])
        user_id = int(modes["user_id"]) if modes else None
    history = (
        PartitionedSeries.of(filter_by_user(readings, user_id))
        .numbered("sequence_no")
        .rows
    )
    return history.select(
        "row_id",
        "user_id",
        "sequence_no",
        "timestamp",
        "speed_kmh",
        "speed_limit",
        "latitude",
        "longitude",
        "weather",
        "road_type",
    )


def downsample_acceleration(
    spark: SparkSession, data_dir: str, count: int = 1000
) -> DataFrame:
    """Downsample the accelerometer feed to evenly spaced readings for plotting.

    Jerk is computed before downsampling, so it uses each user's original consecutive readings.
    """
    motion = read_table(spark, data_dir, "accelerometer_data")
    series = PartitionedSeries.of(add_absolute_jerk(motion), by=(), planned_on=motion)
    return downsample_evenly(series, count).select(
        "time_index", "row_id", "user_id", "timestamp", *ACC_AXES, "abs_jerk"
    )
