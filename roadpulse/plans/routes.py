"""GPS route jobs: track reports, trip summaries, jump detection and route rarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import array_min, col, expr, lag, lead, struct

from roadpulse.functions.clock import month_label
from roadpulse.functions.columns import is_true, aliased_exprs
from roadpulse.functions.geo import KM_PER_DEGREE, grid_cell
from roadpulse.functions.speed import (
    KMH_PER_METRE_PER_SECOND,
    SPEED_RANGE,
    plausible_speed,
)
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.profiling import aggregate_overall_and_per_user
from roadpulse.operators.repeats import deduplicate_by_timestamp
from roadpulse.operators.trips import (
    sessionize_trips,
    deltas_from_previous_fix,
    filter_valid_fixes,
)
from roadpulse.runtime import checkpoint, run_concurrently
from roadpulse.settings import DEFAULTS, Settings
from roadpulse.sources.catalog import load_catalog
from roadpulse.sources.schemas import SENSOR_TABLES
from roadpulse.sources.tables import read_table

# 2^16 buckets give HyperLogLog sketches a standard error of about 0.4%.
SKETCH_BITS = 16

_CELL_KEYS = ["cell_lat", "cell_lon"]


def gps_track_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spatial extent, endpoints and speed statistics of the GPS feed, overall and per user.

    The extent in kilometres is approximate: it assumes 111 km per degree at every latitude.
    """
    fixes = load_catalog(spark, data_dir, SENSOR_TABLES).gps_table()
    sort_key = "IF(latitude + longitude IS NULL, NULL, struct(timestamp IS NULL, timestamp, row_id))"
    lat_range = "max(latitude) - min(latitude)"
    lon_range = "max(longitude) - min(longitude)"
    return aggregate_overall_and_per_user(
        fixes.withColumn("place", expr(sort_key)),
        n_rows="count(*)",
        lat_range=lat_range,
        lon_range=lon_range,
        lat_km=f"({lat_range}) * {KM_PER_DEGREE}",
        lon_km=f"({lon_range}) * {KM_PER_DEGREE}",
        start_latitude="min_by(latitude, place)",
        start_longitude="min_by(longitude, place)",
        end_latitude="max_by(latitude, place)",
        end_longitude="max_by(longitude, place)",
        mean_speed="avg(speed_kmh)",
        max_speed="max(speed_kmh)",
        std_speed="stddev_samp(speed_kmh)",
        over_80="count_if(speed_kmh > 80)",
        over_120="count_if(speed_kmh > 120)",
        over_80_pct="try_divide(100 * count_if(speed_kmh > 80), count(*))",
        over_120_pct="try_divide(100 * count_if(speed_kmh > 120), count(*))",
    )


def trip_summaries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each user's GPS track into trips and summarise distance, endpoints and speed."""
    fixes = read_table(spark, data_dir, "gps_tracks")
    cleaned_fixes = fixes.withColumn("speed_kmh", plausible_speed(col("speed_kmh")))
    trips = sessionize_trips(cleaned_fixes, settings.features.trip_gap_seconds)
    return (
        trips.withColumn("place", struct("timestamp", "row_id"))
        .groupBy("user_id", "trip_no")
        .agg(
            *aliased_exprs(
                start_time="min(timestamp)",
                end_time="max(timestamp)",
                fixes="count(*)",
                start_latitude="min_by(latitude, place)",
                start_longitude="min_by(longitude, place)",
                end_latitude="max_by(latitude, place)",
                end_longitude="max_by(longitude, place)",
                distance_m="coalesce(sum(distance_m), 0)",
                mean_speed="avg(speed_kmh)",
                max_speed="max(speed_kmh)",
            )
        )
    )


def gps_jump_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find GPS fixes whose implied speed from the previous fix exceeds the plausible maximum.

    `is_spike` is true if the next fix is also a jump, which indicates an isolated outlier.
    """
    fix_cols = ("row_id", "timestamp", "latitude", "longitude")
    max_speed = SPEED_RANGE[1]

    def add_jump_metrics(df: DataFrame, window: WindowSpec) -> DataFrame:
        implied_kmh = KMH_PER_METRE_PER_SECOND * col("distance_m") / col("seconds")
        return (
            df.withColumns(
                {f"previous_{name}": lag(name).over(window) for name in fix_cols}
            )
            .withColumns(deltas_from_previous_fix())
            .withColumn("implied_kmh", implied_kmh)
            .withColumn(
                "is_spike", is_true(lead("implied_kmh").over(window) > max_speed)
            )
        )

    fixes = filter_valid_fixes(read_table(spark, data_dir, "gps_tracks")).select(
        "user_id", *fix_cols
    )
    steps = (
        deduplicate_by_timestamp(fixes)
        .windowed(add_jump_metrics, before=1, after=1)
        .rows
    )
    return steps.filter(col("implied_kmh") > max_speed).select(
        "row_id",
        "user_id",
        "timestamp",
        "previous_row_id",
        "distance_m",
        "seconds",
        "implied_kmh",
        "is_spike",
    )


def unusual_routes(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Score each user's daily route against their own history and against all other users.

    Counts the grid cells visited that day, those new to the user and those no other user visits.
    `rarity` is the mean inverse document frequency of the cells, with users as documents.
    """
    visits = checkpoint(
        _load_fixes_with_grid_cells(spark, data_dir, cells_per_degree)
        .groupBy("user_id", *_CELL_KEYS)
        .agg(*aliased_exprs(dates="collect_set(date(timestamp))"))
    )
    user_count, visitor_counts = run_concurrently(
        visits.select("user_id").distinct().count,
        lambda: checkpoint(
            visits.groupBy(*_CELL_KEYS).agg(*aliased_exprs(visitors="count(*)"))
        ),
    )
    return (
        lookup_join(visits, visitor_counts, _CELL_KEYS)
        .withColumn("first_date", array_min("dates"))
        .selectExpr("user_id", "visitors", "first_date", "explode(dates) AS drive_date")
        .groupBy("user_id", "drive_date")
        .agg(
            *aliased_exprs(
                cells="count(*)",
                new_cells="count_if(drive_date = first_date)",
                private_cells="count_if(visitors = 1)",
                rarity=f"avg(ln({user_count}L / visitors))",
            )
        )
    )


def approx_active_drivers(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 10
) -> DataFrame:
    """Estimate the distinct user count per grid cell, by month and overall (period 'all').

    Overall counts are computed by merging the monthly HLL sketches, which avoids a second scan.
    """
    monthly_sketches = (
        _load_fixes_with_grid_cells(spark, data_dir, cells_per_degree)
        .groupBy(month_label(col("timestamp")).alias("month"), *_CELL_KEYS)
        .agg(
            *aliased_exprs(
                fixes="count(*)", users=f"hll_sketch_agg(user_id, {SKETCH_BITS})"
            )
        )
    )
    return (
        monthly_sketches.withColumn("period", expr("explode(array(month, 'all'))"))
        .groupBy("period", *_CELL_KEYS)
        .agg(
            *aliased_exprs(
                fixes="sum(fixes)", drivers="hll_sketch_estimate(hll_union_agg(users))"
            )
        )
    )


def _load_fixes_with_grid_cells(
    spark: SparkSession, data_dir: str, cells_per_degree: int
) -> DataFrame:
    fixes = filter_valid_fixes(read_table(spark, data_dir, "gps_tracks"))
    return fixes.withColumns(
        grid_cell(col("latitude"), col("longitude"), cells_per_degree)
    )
