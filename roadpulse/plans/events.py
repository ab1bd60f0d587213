"""Jobs that detect and report harsh manoeuvres, high-acceleration events and speeding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, trim, when

from roadpulse.functions.clock import seconds_between
from roadpulse.functions.columns import double_sql, aliased_exprs
from roadpulse.functions.geo import grid_cell, is_valid_coordinate
from roadpulse.functions.motion import linear_acceleration, total_acceleration
from roadpulse.functions.speed import KMH_PER_METRE_PER_SECOND, SPEED_RANGE
from roadpulse.operators.episodes import find_episodes
from roadpulse.operators.features import (
    add_absolute_jerk,
    add_speed_change,
    harsh_event,
    to_user_series,
)
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.profiling import aggregate_overall_and_per_user
from roadpulse.operators.quantiles import exact_quantiles
from roadpulse.operators.repeats import deduplicate_by_timestamp
from roadpulse.operators.zones import label_connected_components
from roadpulse.runtime import checkpoint, run_concurrently
from roadpulse.settings import DEFAULTS, Settings
from roadpulse.sources.catalog import load_catalog
from roadpulse.sources.schemas import SENSOR_TABLES
from roadpulse.sources.tables import read_table

# Total acceleration above this quantile of the whole feed is a high-acceleration event.
HIGH_ACCELERATION_QUANTILE = 0.95

# Recognised road type and weather categories.
ROAD_TYPES = ("city", "suburban", "highway")
WEATHER_KINDS = ("clear", "rain", "fog", "snow")


def timed_harsh_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect harsh braking and acceleration (m/s^2) between consecutive valid speed readings."""
    readings = read_table(spark, data_dir, "telemetry")
    speeds = readings.select("row_id", "user_id", "timestamp", "speed_kmh")
    series = deduplicate_by_timestamp(
        speeds.filter(col("speed_kmh").between(*SPEED_RANGE))
    )
    intervals = series.with_previous("timestamp", "speed_kmh").rows.select(
        "row_id",
        "user_id",
        "timestamp",
        seconds_between(col("previous_timestamp"), col("timestamp")).alias("seconds"),
        *aliased_exprs(speed_before="previous_speed_kmh", speed_after="speed_kmh"),
    )
    speed_delta_mps = expr("speed_after - speed_before") / KMH_PER_METRE_PER_SECOND
    acceleration = speed_delta_mps / col("seconds")
    event = harsh_event(F.round(acceleration, 6), settings.features)
    return intervals.select(
        "row_id",
        "user_id",
        "timestamp",
        event.alias("event"),
        "seconds",
        "speed_before",
        "speed_after",
        acceleration.alias("acceleration"),
    ).filter("event IS NOT NULL")


def harsh_event_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group consecutive harsh readings into braking and acceleration episodes."""
    return find_episodes(read_table(spark, data_dir, "telemetry"), settings.features)


def harsh_braking_zones(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cells_per_degree: int = 200,
    min_events: int = 3,
) -> DataFrame:
    """Cluster adjacent grid cells with frequent harsh braking into zones.

    Returns each grid cell with at least `min_events` events, along with the totals for its zone
    (connected component). The zone ID is the lowest `row_id` among the zone's events.
    """
    readings = read_table(spark, data_dir, "telemetry")
    latitude = col("latitude")
    longitude = col("longitude")
    is_braking = col("speed_change") < settings.features.harsh_braking
    cell_keys = ["cell_lat", "cell_lon"]
    user_cell_counts = checkpoint(
        add_speed_change(to_user_series(readings))
        .rows.filter(is_braking & is_valid_coordinate(latitude, longitude))
        .withColumns(grid_cell(latitude, longitude, cells_per_degree))
        .groupBy(*cell_keys, "user_id")
        .agg(*aliased_exprs(events="count(*)", first_row_id="min(row_id)"))
    )
    cells = user_cell_counts.groupBy(*cell_keys).agg(
        *aliased_exprs(cell_events="sum(events)", zone_id="min(first_row_id)")
    )
    labelled_cells = label_connected_components(
        checkpoint(cells.filter(col("cell_events") >= min_events))
    )
    zones = checkpoint(
        lookup_join(user_cell_counts, labelled_cells, cell_keys)
        .filter("zone_id IS NOT NULL")
        .groupBy("zone_id")
        .agg(
            *aliased_exprs(
                zone_cells="count(DISTINCT cell_lat, cell_lon)",
                zone_events="sum(events)",
                zone_drivers="count(DISTINCT user_id)",
            )
        )
    )
    return lookup_join(labelled_cells, zones, ["zone_id"]).select(
        *cell_keys, "cell_events", *zones.columns
    )


def acceleration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report acceleration, jerk and the high-acceleration event rate, overall and per user."""
    motion = load_catalog(spark, data_dir, SENSOR_TABLES).accelerometer_table()
    with_jerk, threshold = run_concurrently(
        lambda: add_absolute_jerk(motion),
        lambda: _high_acceleration_threshold_sql(motion),
    )
    high_events_sql = f"count_if(total_acceleration > {threshold})"
    return aggregate_overall_and_per_user(
        with_jerk.withColumn("linear", linear_acceleration()),
        n_rows="count(*)",
        mean_total="avg(total_acceleration)",
        std_total="stddev_samp(total_acceleration)",
        max_total="max(total_acceleration)",
        mean_jerk="avg(abs_jerk)",
        std_jerk="stddev_samp(abs_jerk)",
        mean_linear="avg(linear)",
        std_linear="stddev_samp(linear)",
        high_events=high_events_sql,
        high_event_pct=f"try_divide(100 * {high_events_sql}, count(*))",
    )


def high_acceleration_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the motion readings whose total acceleration is in the top 5% of the feed."""
    motion = read_table(spark, data_dir, "accelerometer_data")
    accelerations = motion.select(
        "row_id",
        "user_id",
        "timestamp",
        total_acceleration().alias("total_acceleration"),
        *aliased_exprs(threshold=_high_acceleration_threshold_sql(motion)),
    )
    is_high = "total_acceleration > threshold"
    event_count, row_count = accelerations.selectExpr(
        f"count_if({is_high})", "count(*)"
    ).first()
    return accelerations.filter(is_high).selectExpr(
        "*",
        f"{event_count}L AS n_events",
        f"try_divide(100 * n_events, {row_count}L) AS event_pct",
    )


def speeding_by_road_and_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate speeding metrics by road type and weather, with totals labelled 'all'.

    A null or non-positive speed limit falls back to the default highway or urban limit.
    """
    limits = settings.features
    default_limit = (
        f"IF(road_type = 'highway', {limits.highway_limit}, {limits.urban_limit})"
    )
    records = (
        read_table(spark, data_dir, "speed_records")
        .filter(col("speed_kmh").between(*SPEED_RANGE))
        .withColumn("road_type", _normalise_category("road_type", ROAD_TYPES))
        .withColumn("weather", _normalise_category("weather", WEATHER_KINDS))
        .selectExpr(
            "road_type",
            "weather",
            "(speed_limit > 0) IS NOT TRUE AS by_default",
            f"speed_kmh - IF(by_default, {default_limit}, speed_limit) AS excess",
            "IF(excess > 0, user_id, NULL) AS speeder",
        )
    )
    # Pre-aggregate per user so the cube expands the aggregates rather than the raw records.
    per_speeder = records.groupBy("road_type", "weather", "speeder").agg(
        *aliased_exprs(
            records="count(*)",
            defaulted="count_if(by_default)",
            speeding="count_if(excess > 0)",
            excess="sum(IF(excess > 0, excess, NULL))",
        )
    )
    totals = per_speeder.cube("road_type", "weather").agg(
        *aliased_exprs(
            readings="sum(records)",
            default_limit_readings="sum(defaulted)",
            speeding_readings="sum(speeding)",
            speeding_drivers="count(DISTINCT speeder)",
            speeding_share="sum(speeding) / sum(records)",
            mean_excess="try_divide(sum(excess), sum(speeding))",
        )
    )
    return totals.fillna("all", ["road_type", "weather"])


def _high_acceleration_threshold_sql(motion: DataFrame) -> str:
    """Return the threshold as a SQL literal, which is NULL if the feed has no complete reading."""
    totals = motion.select(total_acceleration().alias("total"))
    quantiles = exact_quantiles(totals, ["total"], [HIGH_ACCELERATION_QUANTILE])
    return double_sql(quantiles["total"][0] if quantiles else None)


def _normalise_category(name: str, known: Sequence[str]) -> Column:
    normalised = lower(trim(name))
    return when(normalised.isin(*known), normalised).otherwise("other")
