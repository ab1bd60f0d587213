"""DuckDB reference queries for the scoring jobs."""

from roadpulse.plans.shared_sql import (
    BY_USER,
    HAS_USER_AND_TIME,
    LINEAR_ACCELERATION,
    SPEEDING_RISK_COMPONENT,
    TIME_PERIOD,
    TOTAL_ACCELERATION,
    TURN_RATE,
    VIOLATION,
    trailing_window_sql,
    scored_telemetry_sql,
    table,
    add_speed_change_sql,
)

USER_RANKING = f"""
SELECT user_id, count(*) AS readings, count(*) FILTER (change < -3) AS harsh_brakes,
       count(*) FILTER (change > 3) AS harsh_accelerations,
       count(*) FILTER ({TURN_RATE} > 2) AS sharp_turns,
       count(*) FILTER (speed_kmh > speed_limit) AS speeding_readings,
       avg(1 - risk) AS mean_safety, min(1 - risk) AS min_safety, max(1 - risk) AS max_safety,
       row_number() OVER (ORDER BY round(avg(1 - risk), 9) NULLS LAST, user_id) AS risk_rank
FROM {scored_telemetry_sql()} GROUP BY user_id"""

SCORED_READINGS = f"""
SELECT row_id, user_id, timestamp, brakes AS harsh_braking_freq, surges AS harsh_accel_freq,
       {VIOLATION} AS speed_violation,
       speed_violation / nullif(speed_limit, 0) AS speed_violation_ratio,
       1 / (1 + stddev_samp(speed_kmh) {trailing_window_sql(5)}) AS driving_stability, turns AS sharp_turn_freq,
       risk AS composite_risk_score, 1 - risk AS safety_score
FROM {scored_telemetry_sql()}"""

SCORED_MOTION = f"""
SELECT row_id, user_id, {TOTAL_ACCELERATION} AS total_acceleration,
       {LINEAR_ACCELERATION} AS linear_acceleration, {TURN_RATE} AS total_angular_velocity,
       total_acceleration - lag(total_acceleration) OVER ({BY_USER}) AS acc_jerk,
       var_samp(total_acceleration) {trailing_window_sql(10)} AS acc_variance,
       IF(total_angular_velocity > 2, 1, 0) AS sharp_turn,
       (sum(sharp_turn) {trailing_window_sql(50)})::BIGINT AS sharp_turn_freq,
       sharp_turn_freq / 50 AS composite_risk_score, 1 - composite_risk_score AS safety_score
FROM {table("accelerometer_data", "user_id IS NOT NULL")}"""

_ORDER_BY_TIME = "ORDER BY timestamp NULLS LAST, row_id"

SCORED_SINGLE_SERIES = f"""
SELECT row_id, change AS speed_change, stddev_samp(speed_kmh) {trailing_window_sql(5, _ORDER_BY_TIME)} AS speed_std,
       count(*) FILTER (change < -3) {trailing_window_sql(50, _ORDER_BY_TIME)} AS harsh_braking_freq,
       count(*) FILTER (change > 3) {trailing_window_sql(50, _ORDER_BY_TIME)} AS harsh_accel_freq,
       (harsh_braking_freq / 50 + harsh_accel_freq / 50 + {SPEEDING_RISK_COMPONENT}) / 3
           AS composite_risk_score
FROM {add_speed_change_sql(table("speed_records"), _ORDER_BY_TIME)}"""

HABITS_BY_TIME = f"""
SELECT user_id, {TIME_PERIOD} AS time_period, (isodow(timestamp) > 5)::INT AS is_weekend,
       (hour(timestamp) IN (7, 8, 9, 17, 18, 19))::INT AS is_rush_hour, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS reading_share,
       avg(speed_kmh) AS mean_speed, avg(risk) AS mean_risk
FROM {scored_telemetry_sql(HAS_USER_AND_TIME)} GROUP BY 1, 2, 3, 4"""

RISK_SCORE_METRICS = f"""
WITH judged AS (
    SELECT round(risk, 9) AS score, target FROM {scored_telemetry_sql()}
    WHERE risk IS NOT NULL AND target IN (0, 1)),
ranked AS (
    SELECT target, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS r
    FROM judged),
auc AS (
    SELECT sum(target) AS p,
           (sum(r * target) - p * (p + 1) / 2) / nullif(p * (count(*) - p), 0) AS a
    FROM ranked)
SELECT threshold_pct, count(*) FILTER (flagged AND target = 1) AS tp,
       count(*) FILTER (flagged AND target = 0) AS fp,
       count(*) FILTER (NOT flagged AND target = 1) AS fn,
       count(*) FILTER (NOT flagged AND target = 0) AS tn,
       (tp + tn) / greatest(count(target), 1) AS accuracy,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (SELECT a FROM auc) AS roc_auc
FROM (SELECT *, score >= threshold_pct / 100 AS flagged
      FROM (SELECT *, unnest([5, 10, 15, 20, 25]) AS threshold_pct
            FROM (SELECT * FROM judged UNION ALL SELECT NULL, NULL)))
GROUP BY threshold_pct"""
