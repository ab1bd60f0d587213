"""DuckDB reference queries for the feature engineering jobs."""

from roadpulse.plans.shared_sql import (
    BY_USER,
    HAS_USER_AND_TIME,
    LINEAR_ACCELERATION,
    TIME_PERIOD,
    TOTAL_ACCELERATION,
    TURN_RATE,
    VIOLATION,
    expand_template,
    histogram_sql,
    trailing_window_sql,
    get_measure_columns,
    unpivot_sql,
    haversine_distance_sql,
    scored_telemetry_sql,
    table,
    add_speed_change_sql,
)

_FIXES = table("gps_tracks", "user_id IS NOT NULL")

SPEED_CATEGORY = """CASE WHEN speed_kmh < 0 THEN NULL WHEN speed_kmh <= 30 THEN 'very_slow'
    WHEN speed_kmh <= 50 THEN 'slow' WHEN speed_kmh <= 80 THEN 'normal'
    WHEN speed_kmh <= 120 THEN 'fast' WHEN speed_kmh <= 300 THEN 'very_fast' END"""

_POSITION_FEATURES = {
    "lat_diff": "latitude - lag(latitude) OVER w",
    "lon_diff": "longitude - lag(longitude) OVER w",
    "distance_moved": haversine_distance_sql(
        "lag(latitude) OVER w", "lag(longitude) OVER w"
    ),
    "position_variance_lat": f"var_samp(latitude) {trailing_window_sql(20)}",
    "position_variance_lon": f"var_samp(longitude) {trailing_window_sql(20)}",
}
_FEATURES = {
    "speed_change": "speed_kmh - lag(speed_kmh) OVER w",
    "speed_variance": f"var_samp(speed_kmh) {trailing_window_sql(5)}",
    "speed_std": f"stddev_samp(speed_kmh) {trailing_window_sql(5)}",
    "harsh_braking": "IF(speed_change < -3, 1, 0)",
    "harsh_acceleration": "IF(speed_change > 3, 1, 0)",
    "speed_category": SPEED_CATEGORY,
    "total_acceleration": TOTAL_ACCELERATION,
    "linear_acceleration": LINEAR_ACCELERATION,
    "acc_jerk": "total_acceleration - lag(total_acceleration) OVER w",
    "acc_variance": f"var_samp(total_acceleration) {trailing_window_sql(10)}",
    "total_angular_velocity": TURN_RATE,
    "sharp_turn": "IF(total_angular_velocity > 2, 1, 0)",
    "hour": "hour(timestamp)::INT",
    "day_of_week": "(isodow(timestamp) - 1)::INT",
    "month": "month(timestamp)::INT",
    "time_period": TIME_PERIOD,
    "is_weekend": "IF(isodow(timestamp) > 5, 1, 0)",
    "is_rush_hour": "IF(hour(timestamp) IN (7, 8, 9, 17, 18, 19), 1, 0)",
    **_POSITION_FEATURES,
}
_ROLLING_COLUMNS = get_measure_columns("telemetry") + [
    name for name in _FEATURES if name not in ("speed_category", "time_period")
]
_ROLLING_STATISTICS = """avg("#") OVER r AS #_rolling_mean, stddev_samp("#") OVER r AS #_rolling_std,
    min("#"::DOUBLE) OVER r AS #_rolling_min, max("#"::DOUBLE) OVER r AS #_rolling_max,
    #_rolling_max - #_rolling_min AS #_rolling_range"""


def _select_list_sql(features: dict[str, str]) -> str:
    return ", ".join(f'{sql} AS "{name}"' for name, sql in features.items())


TELEMETRY_FEATURES = f"""
SELECT *, {expand_template(_ROLLING_STATISTICS, _ROLLING_COLUMNS)}
FROM (SELECT *, {_select_list_sql(_FEATURES)} FROM {table("telemetry", "user_id IS NOT NULL")}
      WINDOW w AS ({BY_USER}))
WINDOW r AS ({BY_USER} ROWS 9 PRECEDING)"""

_SAFETY_FEATURES = (
    """speed_kmh speed_limit speed_change speed_variance speed_std harsh_braking
    harsh_acceleration total_acceleration linear_acceleration harsh_braking_freq harsh_accel_freq
    speed_violation speed_violation_ratio composite_risk_score safety_score""".split()
)

SAFETY_FEATURE_SUMMARY = f"""
WITH scored AS (
    SELECT *, {_select_list_sql(_FEATURES)}, brakes AS harsh_braking_freq, surges AS harsh_accel_freq,
           {VIOLATION} AS speed_violation,
           speed_violation / nullif(speed_limit, 0) AS speed_violation_ratio,
           risk AS composite_risk_score, 1 - risk AS safety_score
    FROM {scored_telemetry_sql()} WINDOW w AS ({BY_USER}))
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("scored", _SAFETY_FEATURES)} GROUP BY column_name"""

GPS_MOVEMENT = f"""
SELECT row_id, user_id, {_select_list_sql(_POSITION_FEATURES)} FROM {_FIXES} WINDOW w AS ({BY_USER})"""

_TIME_STATISTICS = f"""count(*) OVER w# AS readings_#s, avg(speed_kmh) OVER w# AS speed_mean_#s,
    stddev_samp(speed_kmh) OVER w# AS speed_std_#s, max(speed_kmh) OVER w# AS speed_max_#s,
    count(*) FILTER ({TURN_RATE} > 2) OVER w# AS sharp_turns_#s"""
_TIME_FRAME = """w# AS (
    PARTITION BY user_id ORDER BY epoch_us(timestamp) RANGE (# * 1000000 - 1) PRECEDING)"""

TIME_WINDOWS = f"""
SELECT row_id, user_id, timestamp, {expand_template(_TIME_STATISTICS, (5, 30, 300))}
FROM {table("telemetry", HAS_USER_AND_TIME)} WINDOW {expand_template(_TIME_FRAME, (5, 30, 300))}"""

_GPS_SCORES = (
    "harsh_braking_freq",
    "harsh_accel_freq",
    "composite_risk_score",
    "safety_score",
)

GPS_SCORE_SUMMARY = f"""
WITH scored AS (
    SELECT count(*) FILTER (change < -3) {trailing_window_sql(50)} AS harsh_braking_freq,
           count(*) FILTER (change > 3) {trailing_window_sql(50)} AS harsh_accel_freq,
           (harsh_braking_freq + harsh_accel_freq) / 100 AS composite_risk_score,
           1 - composite_risk_score AS safety_score
    FROM {add_speed_change_sql(_FIXES)})
SELECT column_name AS feature, count(value) AS n_values, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("scored", _GPS_SCORES)} GROUP BY column_name HAVING n_values > 0"""

_MANOEUVRES = (
    "speed_change",
    "harsh_braking",
    "harsh_acceleration",
    "speed_change_rolling_mean",
)
_GPS_MANOEUVRES = f"""(
    SELECT change AS speed_change, IF(change < -3, 1, 0) AS harsh_braking,
           IF(change > 3, 1, 0) AS harsh_acceleration,
           avg(change) {trailing_window_sql(10)} AS speed_change_rolling_mean
    FROM {add_speed_change_sql(_FIXES)})"""

MANOEUVRE_HISTOGRAMS = histogram_sql(unpivot_sql(_GPS_MANOEUVRES, _MANOEUVRES), 30)

USER_PATTERNS = f"""
SELECT user_id, count(in_speeds) AS speed_readings, count(*) FILTER (change < -3) AS harsh_brakes,
       count(*) FILTER (change > 3) AS harsh_accelerations,
       var_samp(change) AS speed_change_variance, count(in_motion) AS motion_readings,
       var_samp({TOTAL_ACCELERATION}) AS acceleration_variance,
       count(*) FILTER ({TURN_RATE} > 2) AS sharp_turns, count(in_gps) AS gps_readings,
       avg(in_gps * (hour(timestamp) <= 6)::INT) AS night_share,
       avg(in_gps * (isodow(timestamp) > 5)::INT) AS weekend_share
FROM (SELECT *, 1 AS in_speeds FROM {add_speed_change_sql(table("speed_records"))}
      UNION ALL BY NAME SELECT *, 1 AS in_motion FROM {table("accelerometer_data")}
      UNION ALL BY NAME SELECT *, 1 AS in_gps FROM gps_tracks)
WHERE user_id IS NOT NULL GROUP BY user_id"""
