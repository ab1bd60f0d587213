"""Driving features for each reading, computed from the current and preceding readings.

A feature group is derived only if the feed has its input columns, so the same code handles the
GPS, accelerometer, speed and combined feeds. Windows are row-based, not time-based; nulls count
towards the window size but are ignored by the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    stddev_samp,
    var_samp,
    when,
)

from roadpulse.functions import motion
from roadpulse.functions.clock import calendar_features
from roadpulse.functions.columns import flag
from roadpulse.functions.geo import haversine_m
from roadpulse.functions.speed import speed_category
from roadpulse.operators.rolling import add_rolling_statistics, rolling_names
from roadpulse.operators.selection import has_columns, drop_null_rows
from roadpulse.operators.series import (
    PartitionedSeries,
    trailing_window,
    get_partition_and_order_columns,
)
from roadpulse.settings import DEFAULTS, FeatureSettings

# Binary features and their rolling statistics. Q1 and Q3 are both 0 for a rare event, so clipping
# outliers in these columns would erase the events.
FLAG_FEATURES = (
    "harsh_braking",
    "harsh_acceleration",
    "sharp_turn",
    "is_weekend",
    "is_rush_hour",
)
ROLLING_FLAG_FEATURES = tuple(rolling_names(FLAG_FEATURES))


def to_user_series(readings: DataFrame) -> PartitionedSeries:
    """Partition a feed into one series per user, ordered by timestamp and then `row_id`.

    Readings with a null `user_id` are dropped. A feed without a `user_id` column is treated as a
    single series.
    """
    partition_by, order_by = get_partition_and_order_columns(readings)
    if not order_by:
        raise ValueError("readings need a timestamp or a row_id to be put in order")
    return PartitionedSeries.of(
        drop_null_rows(readings, *partition_by), partition_by, order_by
    )


def derive_features(
    readings: DataFrame,
    settings: FeatureSettings = DEFAULTS.features,
    rolling: Sequence[str] | None = None,
) -> DataFrame:
    """Add every driving feature whose input columns are present, plus rolling statistics.

    `rolling` lists the columns to compute rolling statistics for. It defaults to all numeric
    measures, including derived ones.
    """

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        features_df = add_driving_features(df, window, settings)
        return add_rolling_statistics(
            features_df, window, settings.rolling_rows, rolling
        )

    series = to_user_series(readings)
    return series.windowed(
        add_features, feature_lookback(settings), wide=rolling is None
    ).rows


def feature_lookback(settings: FeatureSettings) -> int:
    """Return how many prior rows can affect a reading's features, rolling statistics or score."""
    max_window = max(
        settings.speed_rows, settings.acceleration_rows, settings.position_rows, 2
    )
    return max(max_window + settings.rolling_rows - 2, settings.event_rows)


def add_driving_features(
    df: DataFrame, window: WindowSpec, settings: FeatureSettings
) -> DataFrame:
    """Add the motion features, then the calendar and position features."""
    features: dict[str, Column] = {}
    if has_columns(df, "timestamp"):
        features |= calendar_features(col("timestamp"))
    if has_columns(df, "latitude", "longitude"):
        features |= _position_features(window, settings)
    return add_motion_features(df, window, settings).withColumns(features)


def add_motion_features(
    df: DataFrame, window: WindowSpec, settings: FeatureSettings
) -> DataFrame:
    """Add the speed, acceleration and rotation features, including the event flags."""
    features: dict[str, Column] = {}
    speed_col = next(
        (name for name in ("speed_kmh", "speed") if name in df.columns), None
    )
    if speed_col:
        features |= _speed_features(col(speed_col), window, settings)
    if has_columns(df, *motion.ACC_AXES):
        features |= _acceleration_features(window, settings)
    if has_columns(df, *motion.GYRO_AXES):
        features |= _rotation_features(settings)
    return df.withColumns(features)


def add_absolute_jerk(readings: DataFrame) -> DataFrame:
    """Add `total_acceleration` and `abs_jerk`, its absolute change since the previous reading.

    Readings with a null `user_id` are kept and get a null jerk.
    """
    acceleration_df = readings.withColumn(
        "total_acceleration", motion.total_acceleration()
    )
    lagged_df = (
        PartitionedSeries.of(acceleration_df).with_previous("total_acceleration").rows
    )
    jerk_sql = "IF(user_id IS NULL, NULL, abs(total_acceleration - previous_total_acceleration))"
    return lagged_df.withColumn("abs_jerk", expr(jerk_sql)).drop(
        "previous_total_acceleration"
    )


def add_speed_change(series: PartitionedSeries) -> PartitionedSeries:
    """Add `previous_speed_kmh` and `speed_change`, for jobs that need no other features."""
    speed_change = expr("speed_kmh - previous_speed_kmh")
    return series.with_previous("speed_kmh").transform(
        lambda df: df.withColumn("speed_change", speed_change)
    )


def harsh_event(speed_change: Column, settings: FeatureSettings) -> Column:
    """Classify a speed change as 'braking' or 'acceleration', or null if within the thresholds."""
    braking = when(speed_change < settings.harsh_braking, "braking")
    return braking.when(speed_change > settings.harsh_acceleration, "acceleration")


def _speed_features(
    speed: Column, window: WindowSpec, settings: FeatureSettings
) -> dict[str, Column]:
    speed_change = speed - lag(speed).over(window)
    rolling_window = trailing_window(window, settings.speed_rows)
    return {
        "speed_change": speed_change,
        "speed_variance": var_samp(speed).over(rolling_window),
        "speed_std": stddev_samp(speed).over(rolling_window),
        "harsh_braking": flag(speed_change < settings.harsh_braking),
        "harsh_acceleration": flag(speed_change > settings.harsh_acceleration),
        "speed_category": speed_category(speed),
    }


def _acceleration_features(
    window: WindowSpec, settings: FeatureSettings
) -> dict[str, Column]:
    magnitude = motion.total_acceleration()
    return {
        "total_acceleration": magnitude,
        "linear_acceleration": motion.linear_acceleration(),
        "acc_jerk": magnitude - lag(magnitude).over(window),
        "acc_variance": var_samp(magnitude).over(
            trailing_window(window, settings.acceleration_rows)
        ),
    }


def _rotation_features(settings: FeatureSettings) -> dict[str, Column]:
    magnitude = motion.angular_velocity()
    return {
        "total_angular_velocity": magnitude,
        "sharp_turn": flag(magnitude > settings.sharp_turn),
    }


def _position_features(
    window: WindowSpec, settings: FeatureSettings
) -> dict[str, Column]:
    latitude = col("latitude")
    longitude = col("longitude")
    prev_latitude = lag(latitude).over(window)
    prev_longitude = lag(longitude).over(window)
    distance_m = haversine_m(prev_latitude, prev_longitude, latitude, longitude)
    rolling_window = trailing_window(window, settings.position_rows)
    return {
        "lat_diff": latitude - prev_latitude,
        "lon_diff": longitude - prev_longitude,
        "distance_moved": coalesce(distance_m, lit(0.0)),
        "position_variance_lat": var_samp(latitude).over(rolling_window),
        "position_variance_lon": var_samp(longitude).over(rolling_window),
    }
