"""Rule-based risk scoring jobs for readings and users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.functions.clock import is_rush_hour, is_weekend, time_period
from roadpulse.functions.columns import aliased_exprs
from roadpulse.models.metrics import METRICS, evaluate
from roadpulse.operators.scoring import SCORE_COLUMNS, score_feed, score_inputs
from roadpulse.operators.selection import drop_null_rows
from roadpulse.operators.series import PartitionedSeries
from roadpulse.runtime import checkpoint
from roadpulse.settings import DEFAULTS, Settings
from roadpulse.sources.tables import Output, read_table

# Round scores to this precision before comparing, so floating-point noise does not break ties.
SCORE_DECIMALS = 9


def riskiest_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank all users by mean safety score, least safe first, and include their event counts."""
    scored = score_feed(
        score_inputs(read_table(spark, data_dir, "telemetry")), settings.features
    )
    user_stats = scored.groupBy("user_id").agg(
        *aliased_exprs(
            readings="count(*)",
            harsh_brakes="sum(harsh_braking)",
            harsh_accelerations="sum(harsh_acceleration)",
            sharp_turns="sum(sharp_turn)",
            speeding_readings="count_if(speed_kmh > speed_limit)",
            mean_safety="avg(safety_score)",
            min_safety="min(safety_score)",
            max_safety="max(safety_score)",
            compared=f"round(avg(safety_score), {SCORE_DECIMALS})",
        )
    )
    series = PartitionedSeries.of(
        checkpoint(user_stats), by=(), order_by=["compared", "user_id"]
    )
    ranked = series.numbered("risk_rank", start=1).rows.drop("compared")
    return Output(spark, output_dir).save("driver_ranking", ranked)


def score_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    table: str = "telemetry",
) -> DataFrame:
    """Compute event counts, speed violation, stability, risk and safety scores for each reading.

    `table` can be any feed. Score columns whose inputs are missing from it are omitted.
    """
    scored = score_feed(
        score_inputs(read_table(spark, data_dir, table)), settings.features
    )
    output_cols = ("row_id", "user_id", "timestamp", *SCORE_COLUMNS)
    result = scored.select(*[name for name in output_cols if name in scored.columns])
    return Output(spark, output_dir).save("scored_readings", result)


def score_motion_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive motion features from the accelerometer feed and score it by recent sharp turns."""
    scored = score_feed(
        read_table(spark, data_dir, "accelerometer_data"), settings.features
    )
    return scored.select(
        "row_id",
        "user_id",
        "total_acceleration",
        "linear_acceleration",
        "total_angular_velocity",
        "acc_jerk",
        "acc_variance",
        "sharp_turn",
        "sharp_turn_freq",
        "composite_risk_score",
        "safety_score",
    )


def score_single_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the speed records as a single time series, ignoring `user_id`."""
    speed_records = read_table(spark, data_dir, "speed_records").drop("user_id")
    return score_feed(speed_records, settings.features).select(
        "row_id",
        "speed_change",
        "speed_std",
        "harsh_braking_freq",
        "harsh_accel_freq",
        "composite_risk_score",
    )


def driving_habits_by_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each user's speed and risk by time of day, weekend and rush hour."""
    readings = drop_null_rows(
        score_inputs(read_table(spark, data_dir, "telemetry")), "timestamp"
    )
    timestamp = col("timestamp")
    time_features = {
        "time_period": time_period(timestamp),
        "is_weekend": is_weekend(timestamp),
        "is_rush_hour": is_rush_hour(timestamp),
    }
    habits = (
        score_feed(readings, settings.features)
        .withColumns(time_features)
        .groupBy("user_id", *time_features)
        .agg(
            *aliased_exprs(
                readings="count(*)",
                mean_speed="avg(speed_kmh)",
                mean_risk="avg(composite_risk_score)",
            )
        )
    )
    share_expr = "readings / sum(readings) OVER (PARTITION BY user_id) AS reading_share"
    return habits.selectExpr(
        "user_id", *time_features, "readings", share_expr, "mean_speed", "mean_risk"
    )


def evaluate_risk_score(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    thresholds_pct: Sequence[int] = (5, 10, 15, 20, 25),
) -> DataFrame:
    """Evaluate the rule-based risk score against the reading labels at each threshold."""
    scored = score_feed(
        score_inputs(read_table(spark, data_dir, "telemetry")), settings.features
    )
    risk_scores = scored.selectExpr(
        "target", f"round(composite_risk_score, {SCORE_DECIMALS}) AS risk"
    )
    metrics = evaluate(
        risk_scores, score="risk", thresholds=[pct / 100 for pct in thresholds_pct]
    )
    threshold_pct_expr = "int(round(threshold * 100)) AS threshold_pct"
    return metrics.selectExpr(threshold_pct_expr, "tp", "fp", "fn", "tn", *METRICS)
