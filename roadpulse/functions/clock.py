"""Calendar features and time arithmetic on TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, month, substring_index, weekday

from roadpulse.functions.columns import flag, bucketize

# Inclusive end hour of each time-of-day period, rush hours, and weekend days (Monday = 0).
TIME_PERIODS = ((6, "night"), (12, "morning"), (18, "afternoon"), (23, "evening"))
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
WEEKEND_DAYS = (5, 6)

MICROS_PER_SECOND = 1_000_000


def time_period(timestamp: Column) -> Column:
    """Return the time-of-day period. End hours are inclusive, so 06:59 is night."""
    return bucketize(hour(timestamp), TIME_PERIODS)


def is_night(timestamp: Column) -> Column:
    """Return 1 during the night period, otherwise 0."""
    return flag(time_period(timestamp) == "night")


def is_weekend(timestamp: Column) -> Column:
    """Return 1 on Saturday and Sunday, otherwise 0."""
    return flag(weekday(timestamp).isin(*WEEKEND_DAYS))


def is_rush_hour(timestamp: Column) -> Column:
    """Return 1 during morning and evening rush hours (including weekends), otherwise 0."""
    return flag(hour(timestamp).isin(*RUSH_HOURS))


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Return the six calendar feature expressions, keyed by column name."""
    return {
        "hour": hour(timestamp),
        "day_of_week": weekday(timestamp),
        "month": month(timestamp),
        "time_period": time_period(timestamp),
        "is_weekend": is_weekend(timestamp),
        "is_rush_hour": is_rush_hour(timestamp),
    }


def month_label(timestamp: Column) -> Column:
    """Format the timestamp as 'YYYY-MM'."""
    return substring_index(timestamp.cast("date").cast("string"), "-", 2)


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal for a whole number of seconds."""
    return expr(f"INTERVAL {int(seconds)} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return _interval_to_seconds(end - start).cast("double")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (_interval_to_seconds(elapsed) * MICROS_PER_SECOND).cast("long")


def window_start(timestamp: Column, window_seconds: Column) -> Column:
    """Return the start of the midnight-aligned tumbling window that contains the timestamp."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    second_of_day = (timestamp - midnight).cast("long")
    return midnight + seconds_interval(1) * (
        second_of_day - second_of_day % window_seconds
    )


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18, 6)")
