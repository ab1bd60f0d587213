"""DuckDB reference queries for the sensor feed jobs."""

from roadpulse.plans.shared_sql import (
    BY_USER,
    HAS_USER_AND_TIME,
    MOTION_WITH_JERK,
    VIOLATION,
    table,
    union,
)
from roadpulse.sources.schemas import SENSOR_TABLES

_TIME_ORDER_ROW_NUMBER = "row_number() OVER (ORDER BY timestamp NULLS LAST, row_id)"

UNIONED_FEEDS = union(
    lambda name: f"SELECT '{name}' AS feed, * FROM {table(name)}", SENSOR_TABLES
)


def _latest(name: str, max_age_seconds: int) -> str:
    return f"""(
    SELECT motion.row_id AS motion_id, other.* FROM motion JOIN {table(name)} other
      ON other.user_id = motion.user_id AND other.timestamp <= motion.timestamp
     AND other.timestamp >= motion.timestamp - INTERVAL {max_age_seconds} SECONDS
    QUALIFY row_number() OVER (
        PARTITION BY motion.row_id ORDER BY other.timestamp DESC, other.row_id DESC) = 1)"""


ALIGNED_FEEDS = f"""
WITH motion AS {table("accelerometer_data", HAS_USER_AND_TIME)}
SELECT motion.*, s.row_id AS speed_row_id, s.speed_kmh, s.speed_limit, s.road_type, s.weather,
       g.row_id AS gps_row_id, g.latitude, g.longitude
FROM motion LEFT JOIN {_latest("speed_records", 5)} s ON s.motion_id = motion.row_id
            LEFT JOIN {_latest("gps_tracks", 60)} g ON g.motion_id = motion.row_id"""

EXPORTED_VIOLATIONS = f"""
SELECT * REPLACE (nullif(road_type, '') AS road_type, nullif(weather, '') AS weather),
       {VIOLATION} AS speed_violation,
       speed_violation / nullif(speed_limit, 0) AS speed_violation_ratio
FROM {table("speed_records")}"""

FIRST_READINGS = union(
    lambda name: f"""SELECT '{name}' AS feed, ({_TIME_ORDER_ROW_NUMBER})::INT AS place, *
                     FROM {table(name)} QUALIFY place <= 5""",
    SENSOR_TABLES,
)

NUMBERED_FIXES = f"""
SELECT row_id, user_id, timestamp, {_TIME_ORDER_ROW_NUMBER} - 1 AS time_index,
       IF(user_id IS NULL, NULL, row_number() OVER ({BY_USER}) - 1) AS user_index,
       latitude, longitude, speed_kmh
FROM {table("gps_tracks")}"""

BUSIEST_USER_HISTORY = f"""
SELECT row_id, user_id, {_TIME_ORDER_ROW_NUMBER} - 1 AS sequence_no, timestamp, speed_kmh, speed_limit,
       latitude, longitude, weather, road_type
FROM {table("telemetry")}
WHERE user_id = (SELECT user_id FROM telemetry WHERE user_id IS NOT NULL
                 GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)"""

DOWNSAMPLED_ACCELERATION = f"""
WITH numbered AS (SELECT {_TIME_ORDER_ROW_NUMBER} - 1 AS time_index, * FROM {MOTION_WITH_JERK}),
sizes AS (SELECT count(*) AS n, least(n, 1000) AS k FROM numbered)
SELECT time_index, row_id, user_id, timestamp, acc_x, acc_y, acc_z, abs_jerk FROM numbered
WHERE time_index IN (SELECT unnest(range(k)) * (n - 1) // greatest(k - 1, 1) FROM sizes)"""
