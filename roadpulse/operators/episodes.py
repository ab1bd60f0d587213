"""Detection of harsh braking and harsh acceleration episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col, lag

from roadpulse.functions.columns import aliased_exprs
from roadpulse.operators.features import harsh_event
from roadpulse.operators.repeats import deduplicate_by_timestamp
from roadpulse.operators.series import running_max
from roadpulse.settings import DEFAULTS, FeatureSettings


def find_episodes(
    readings: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Return one row per maximal run of a user's readings with the same harsh event type.

    This is a gaps-and-islands query: each harsh reading is tagged with its run's start time, so
    runs of any length reduce to a plain aggregation.
    """

    def mark_events(df: DataFrame, window: WindowSpec) -> DataFrame:
        speed = col("speed_kmh")
        speed_lag1 = lag(speed).over(window)
        speed_lag2 = lag(speed, 2).over(window)
        return df.withColumns(
            {
                "before": speed_lag1,
                "event": harsh_event(speed - speed_lag1, settings),
                "previous_event": harsh_event(speed_lag1 - speed_lag2, settings),
            }
        )

    harsh_readings = (
        deduplicate_by_timestamp(
            readings.select("row_id", "user_id", "timestamp", "speed_kmh")
        )
        .stored()
        .windowed(mark_events, before=2)
        .transform(lambda df: df.filter("event IS NOT NULL"))
        .running(
            {"start_time": running_max("IF(event <=> previous_event, NULL, timestamp)")}
        )
    )
    episodes = harsh_readings.rows.groupBy("user_id", "start_time", "event").agg(
        *aliased_exprs(
            end_time="max(timestamp)",
            readings="count(*)",
            speed_before="min_by(before, timestamp)",
            speed_after="max_by(speed_kmh, timestamp)",
            peak_change="max(abs(speed_kmh - before))",
        )
    )
    return episodes.select(
        "user_id", "start_time", "end_time", "event", *episodes.columns[4:]
    )
