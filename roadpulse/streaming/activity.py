"""Streaming user activity jobs: window statistics, trips, latest positions and speeding alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from roadpulse.functions.clock import window_start
from roadpulse.functions.columns import aliased_exprs
from roadpulse.functions.motion import angular_velocity
from roadpulse.functions.speed import SPEED_RANGE, plausible_speed
from roadpulse.functions.statistics import merged_mean_and_deviation
from roadpulse.operators.joins import asof_join
from roadpulse.operators.selection import drop_null_rows, union_tables
from roadpulse.operators.trips import merge_intervals, filter_valid_fixes
from roadpulse.runtime import run_concurrently, staged
from roadpulse.settings import DEFAULTS, Settings
from roadpulse.sources.tables import Output
from roadpulse.streaming.batch_table import BatchTable, TableSpec
from roadpulse.streaming.feeds import read_table_stream, run_stream, with_cached_batch

WINDOW_STATS = TableSpec(
    "window_stats",
    "user_id long, window_seconds int, window_start timestamp_ntz, readings long, speeds long, "
    "mean_speed double, std_speed double, max_speed double, speeding_readings long, "
    "sharp_turns long",
    key=("user_id", "window_seconds", "window_start"),
    time_column="window_start",
)
TRIPS = TableSpec(
    "trips",
    "user_id long, start_time timestamp_ntz, end_time timestamp_ntz, readings long, speeds long, "
    "mean_speed double, max_speed double, speeding_readings long",
    key=("user_id", "start_time"),
    time_column="end_time",
)
DRIVER_STATUS = TableSpec(
    "driver_status",
    "user_id long, last_row_id long, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "latitude double, longitude double, speed_kmh double, fixes long",
    key=("user_id",),
)
ALERTS = TableSpec(
    "alerts",
    "row_id long, user_id long, timestamp timestamp_ntz, speed_kmh double, speed_limit long, "
    "speed_violation double, gps_row_id long, latitude double, longitude double",
    key=("row_id",),
    time_column="timestamp",
)
_GPS_FIXES = TableSpec(
    "fixes",
    "row_id long, user_id long, timestamp timestamp_ntz, latitude double, longitude double",
    time_column="timestamp",
)

_IS_SPEEDING = (
    f"speed_limit > 0 AND speed_kmh > speed_limit AND speed_kmh <= {SPEED_RANGE[1]}"
)


def stream_window_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain per-user speed and turn statistics in tumbling windows (default 5, 30 and 300 s).

    Each micro-batch is aggregated separately and merged into the stored windows. A watermark would
    either drop readings that arrive days late or require keeping days of windows in state.
    """
    output = Output(spark, output_dir)
    table = BatchTable(output, WINDOW_STATS)
    key_columns = list(WINDOW_STATS.key)

    @with_cached_batch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats_df = batch_df.groupBy(*key_columns).agg(
            *aliased_exprs(
                readings="count(*)",
                speeds="count(speed_kmh)",
                mean_speed="avg(speed_kmh)",
                std_speed="stddev_samp(speed_kmh)",
                max_speed="max(speed_kmh)",
                speeding_readings="count_if(speed_kmh > speed_limit)",
                sharp_turns="count_if(is_sharp_turn)",
            )
        )
        existing_df = table.read_near(batch_df, "window_start", before=batch_id)
        joined_df = batch_stats_df.alias("new").join(
            existing_df.alias("old"), key_columns, "left"
        )
        moment_columns = ("speeds", "mean_speed", "std_speed")
        mean_expr, stddev_expr = merged_mean_and_deviation(
            [f"new.{name}" for name in moment_columns],
            [f"old.{name}" for name in moment_columns],
        )
        count_columns = ("readings", "speeds", "speeding_readings", "sharp_turns")
        merge_exprs = aliased_exprs(
            mean_speed=mean_expr,
            std_speed=stddev_expr,
            max_speed="greatest(new.max_speed, old.max_speed)",
            **{name: f"new.{name} + coalesce(old.{name}, 0)" for name in count_columns},
        )
        table.write(joined_df.select(*key_columns, *merge_exprs), batch_id)

    readings_df = drop_null_rows(
        read_table_stream(spark, data_dir, "telemetry", settings.stream),
        "user_id",
        "timestamp",
    )
    windowed_df = (
        readings_df.withColumn(
            "is_sharp_turn", angular_velocity() > settings.features.sharp_turn
        )
        .withColumn(
            "window_seconds", explode(lit(list(settings.features.window_seconds)))
        )
        .withColumn(
            "window_start", window_start(col("timestamp"), col("window_seconds"))
        )
        .select(*key_columns, "speed_kmh", "speed_limit", "is_sharp_turn")
    )
    run_stream(windowed_df, process_batch, output, settings.stream)
    return table.read().drop("speeds")


def stream_trip_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sessionize streaming speed records into trips, merging trips that a late record connects."""
    output = Output(spark, output_dir)
    gap_seconds = settings.features.trip_gap_seconds
    table = BatchTable(output, TRIPS)
    agg_exprs = aliased_exprs(
        readings="sum(readings)",
        speeds="sum(speeds)",
        mean_speed="try_divide(sum(speeds * mean_speed), sum(speeds))",
        max_speed="max(max_speed)",
        speeding_readings="sum(speeding_readings)",
        is_changed="bool_or(is_new)",
    )

    @with_cached_batch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read_near(
            batch_df, "start_time", before=batch_id, earlier=gap_seconds, later=None
        )
        with staged(
            merge_intervals(
                union_tables([batch_df, existing_df]), gap_seconds, agg_exprs
            )
        ) as trips_df:
            superseded_df = existing_df.join(trips_df, list(TRIPS.key), "left_anti")
            table.write(trips_df.filter("is_changed"), batch_id, removed=superseded_df)

    readings_df = drop_null_rows(
        read_table_stream(spark, data_dir, "speed_records", settings.stream),
        "user_id",
        "timestamp",
    )
    # Represent each record as a single-reading trip before merging.
    initial_trips_df = readings_df.withColumn(
        "speed", plausible_speed(col("speed_kmh"))
    ).select(
        "user_id",
        *aliased_exprs(
            start_time="timestamp",
            end_time="timestamp",
            readings="1L",
            speeds="bigint(speed IS NOT NULL)",
            mean_speed="speed",
            max_speed="speed",
            speeding_readings=f"bigint(({_IS_SPEEDING}) IS TRUE)",
            is_new="true",
        ),
    )
    run_stream(initial_trips_df, process_batch, output, settings.stream)
    return table.read().drop("speeds")


def stream_driver_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each user's latest position. A late-arriving GPS fix never overwrites a newer one.

    Streaming state holds one row per user, and each micro-batch upserts the users it contains.
    """
    output = Output(spark, output_dir)
    table = BatchTable(output, DRIVER_STATUS)
    fix_expr = "struct(timestamp AS last_seen, row_id AS last_row_id, latitude, longitude, speed_kmh)"
    status_df = (
        filter_valid_fixes(
            read_table_stream(spark, data_dir, "gps_tracks", settings.stream)
        )
        .groupBy("user_id")
        .agg(
            *aliased_exprs(
                latest=f"max({fix_expr})", first_seen="min(timestamp)", fixes="count(*)"
            )
        )
        .select("user_id", "first_seen", "fixes", "latest.*")
    )
    run_stream(status_df, table.write, output, settings.stream, "update")
    return table.read()


def stream_locate_speeding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit an alert for each speeding record, as-of joined to the user's latest GPS fix.

    Alerts are written immediately, even without a position, and updated if a better match arrives.
    """
    output = Output(spark, output_dir)
    max_age = settings.features.fix_max_age_seconds
    alerts_table = BatchTable(output, ALERTS)
    fixes_table = BatchTable(output, _GPS_FIXES)
    speeding_df = (
        drop_null_rows(
            read_table_stream(spark, data_dir, "speed_records", settings.stream),
            "user_id",
            "timestamp",
        )
        .filter(_IS_SPEEDING)
        .drop("road_type", "weather")
        .selectExpr("*", "speed_kmh - speed_limit AS speed_violation")
    )
    valid_fixes_df = filter_valid_fixes(
        read_table_stream(spark, data_dir, "gps_tracks", settings.stream)
    )

    def upsert_alerts(
        batch_df: DataFrame, new_fixes_df: DataFrame, batch_id: int
    ) -> None:
        new_alerts_df = batch_df.filter("speed_violation IS NOT NULL").selectExpr(
            *speeding_df.columns, "true is_new"
        )
        existing_alerts_df = alerts_table.read_near(
            new_fixes_df, "timestamp", before=batch_id, later=max_age
        )
        alerts_df = union_tables(
            [
                new_alerts_df,
                existing_alerts_df.selectExpr(
                    *speeding_df.columns, "gps_row_id AS former_fix"
                ),
            ]
        )
        existing_fixes_df = fixes_table.read_near(
            batch_df, "timestamp", batch_id, earlier=max_age, later=max_age
        )
        joined_df = asof_join(
            alerts_df,
            {"gps": (union_tables([new_fixes_df, existing_fixes_df]), max_age)},
        )
        alerts_table.write(
            joined_df.filter("is_new OR NOT gps_row_id <=> former_fix"), batch_id
        )

    @with_cached_batch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_fixes_df = batch_df.filter("speed_violation IS NULL").select(
            *fixes_table.columns
        )
        run_concurrently(
            lambda: upsert_alerts(batch_df, new_fixes_df, batch_id),
            lambda: fixes_table.write(new_fixes_df, batch_id),
        )

    run_stream(
        union_tables([speeding_df, valid_fixes_df.select(*fixes_table.columns)]),
        process_batch,
        output,
        settings.stream,
    )
    return alerts_table.read()
