"""Sessionization of GPS tracks into trips, and merging of trip intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from roadpulse.functions.clock import seconds_interval, seconds_between
from roadpulse.functions.columns import is_true
from roadpulse.functions.geo import haversine_m, is_valid_coordinate
from roadpulse.operators.selection import drop_null_rows
from roadpulse.operators.series import PartitionedSeries, running_max, running_sum


def filter_valid_fixes(fixes_df: DataFrame) -> DataFrame:
    """Keep the GPS fixes that have a user id, a timestamp and valid coordinates."""
    non_null_df = drop_null_rows(fixes_df, "user_id", "timestamp")
    return non_null_df.filter(is_valid_coordinate(col("latitude"), col("longitude")))


def deltas_from_previous_fix() -> dict[str, Column]:
    """Return expressions for `distance_m` and `seconds` since the fix in the `previous_` columns."""
    coordinate_columns = (
        "previous_latitude",
        "previous_longitude",
        "latitude",
        "longitude",
    )
    return {
        "distance_m": haversine_m(*map(col, coordinate_columns)),
        "seconds": seconds_between(col("previous_timestamp"), col("timestamp")),
    }


def sessionize_trips(fixes_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Number each user's trips from 1; a gap of more than `gap_seconds` starts a new one.

    Adds `trip_no`, the previous fix's timestamp and coordinates, and the distance and time deltas
    from it. The deltas are null on a trip's first fix.
    """
    is_same_trip = is_true(
        col("timestamp") <= col("previous_timestamp") + seconds_interval(gap_seconds)
    )
    deltas = {
        name: when(is_same_trip, delta)
        for name, delta in deltas_from_previous_fix().items()
    }
    return (
        PartitionedSeries.of(filter_valid_fixes(fixes_df))
        .stored()
        .with_previous("timestamp", "latitude", "longitude")
        .transform(lambda df: df.withColumns({"_starts": ~is_same_trip, **deltas}))
        .running({"trip_no": running_sum("int(_starts)")})
        .rows.drop("_starts")
    )


def merge_intervals(
    spans: DataFrame, gap_seconds: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Merge each user's time intervals that overlap or are at most `gap_seconds` apart.

    Intervals run from `start_time` to `end_time`. Returns one row per merged interval, with
    `aggregates` computed over its input intervals.
    """
    is_within_gap = is_true(
        col("start_time") <= col("_reached") + seconds_interval(gap_seconds)
    )
    return (
        PartitionedSeries.of(spans, order_by=["start_time", "end_time"])
        .running({"_reached": running_max("end_time")}, include_current=False)
        .transform(
            lambda df: df.withColumn("_opens", when(~is_within_gap, col("start_time")))
        )
        .then_by("_opens")
        .running({"_opened": running_max("_opens")})
        .rows.groupBy("user_id", col("_opened").alias("start_time"))
        .agg(F.max("end_time").alias("end_time"), *aggregates)
    )
