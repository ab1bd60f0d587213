"""Column expressions for speed categories and speed limit violations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from roadpulse.functions.columns import bucketize

# Plausible vehicle speed range and the inclusive upper bound of each speed band, in km/h.
SPEED_RANGE = (0, 300)
SPEED_BANDS = (
    (30, "very_slow"),
    (50, "slow"),
    (80, "normal"),
    (120, "fast"),
    (300, "very_fast"),
)

KMH_PER_METRE_PER_SECOND = 3.6


def plausible_speed(speed: Column) -> Column:
    """Return the speed if it is within `SPEED_RANGE`, otherwise null."""
    return when(speed.between(*SPEED_RANGE), speed)


def speed_category(speed: Column) -> Column:
    """Return the speed band label, or null if the speed is null or out of range."""
    return when(speed >= SPEED_RANGE[0], bucketize(speed, SPEED_BANDS))


def speed_violation(speed: Column, limit: Column) -> Column:
    """Return the km/h over the limit: 0 if within the limit, null if either input is null."""
    return when(speed < limit, 0.0).otherwise(speed - limit)


def violation_features(speed: Column, limit: Column) -> dict[str, Column]:
    """Return the violation and its ratio to the limit (null for limit 0), keyed by column name."""
    violation = speed_violation(speed, limit)
    return {
        "speed_violation": violation,
        "speed_violation_ratio": try_divide(violation, limit),
    }


def speeding_risk(violation: Column, ratio: Column) -> Column:
    """Clamp the violation ratio to [0, 1]. Any violation of a zero limit scores 1."""
    return (
        when(ratio.isNull(), when(violation > 0, 1.0))
        .when(ratio < 0, 0.0)
        .when(ratio > 1, 1.0)
        .otherwise(ratio)
    )
