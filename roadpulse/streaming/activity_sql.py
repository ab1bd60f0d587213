"""Batch DuckDB SQL queries for the expected final state of the streaming activity tables."""

from roadpulse.plans.shared_sql import (
    BY_USER,
    HAS_USER_AND_TIME,
    TURN_RATE,
    VALID_FIXES,
    table,
)

_RECORDS = table("speed_records", HAS_USER_AND_TIME)
_IS_SPEEDING = "speed_kmh <= 300 AND speed_kmh > speed_limit AND speed_limit > 0"

WINDOW_STATISTICS = f"""
SELECT user_id, window_seconds, time_bucket(to_seconds(window_seconds), timestamp) AS window_start,
       count(*) AS readings, avg(speed_kmh) AS mean_speed, stddev_samp(speed_kmh) AS std_speed,
       max(speed_kmh) AS max_speed, count(*) FILTER (speed_kmh > speed_limit) AS speeding_readings,
       count(*) FILTER ({TURN_RATE} > 2) AS sharp_turns
FROM (SELECT *, unnest([5, 30, 300]) AS window_seconds FROM {table("telemetry", HAS_USER_AND_TIME)})
GROUP BY ALL"""

TRIP_SESSIONS = f"""
WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER ({BY_USER}) + INTERVAL 300 SECONDS AS starts,
           IF(speed_kmh BETWEEN 0 AND 300, speed_kmh, NULL) AS speed
    FROM {_RECORDS})
SELECT user_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
       avg(speed) AS mean_speed, max(speed) AS max_speed,
       count(*) FILTER ({_IS_SPEEDING}) AS speeding_readings
FROM (SELECT *, count(*) FILTER (starts) OVER ({BY_USER}) AS trip FROM marked)
GROUP BY user_id, trip"""

LATEST_POSITIONS = f"""
SELECT user_id, row_id AS last_row_id, min(timestamp) OVER (PARTITION BY user_id) AS first_seen,
       timestamp AS last_seen, latitude, longitude, speed_kmh,
       count(*) OVER (PARTITION BY user_id) AS fixes
FROM {VALID_FIXES} QUALIFY row_number() OVER ({BY_USER}) = fixes"""

LOCATED_ALERTS = f"""
SELECT alert.* EXCLUDE (road_type, weather), alert.speed_kmh - speed_limit AS speed_violation,
       fix.row_id AS gps_row_id, latitude, longitude
FROM (SELECT * FROM {_RECORDS} WHERE {_IS_SPEEDING}) alert LEFT JOIN {VALID_FIXES} fix
  ON fix.user_id = alert.user_id AND fix.timestamp <= alert.timestamp
 AND fix.timestamp >= alert.timestamp - INTERVAL 60 SECONDS
QUALIFY row_number() OVER (
    PARTITION BY alert.row_id ORDER BY fix.timestamp DESC, fix.row_id DESC) = 1"""
