"""Batch DuckDB SQL queries for the expected final state of the streaming ingestion tables."""

from roadpulse.plans.shared_sql import HAS_USER_AND_TIME, get_column_names, table, union

_OUTSIDE = {
    "latitude": "abs(latitude) > 90",
    "longitude": "abs(longitude) > 180",
    "speed_kmh": "speed_kmh NOT BETWEEN 0 AND 300",
}

VALID_READINGS = f"""
SELECT DISTINCT * EXCLUDE (row_id) FROM {table("telemetry", HAS_USER_AND_TIME)}
WHERE ({" OR ".join(_OUTSIDE.values())}) IS NOT TRUE"""

DAILY_QUALITY = union(
    lambda name: f"""
    SELECT coalesce(strftime(timestamp, '%Y-%m-%d'), 'unknown') AS reading_day,
           '{name}' AS column_name, count(*) AS n_rows, n_rows - count({name}) AS null_count,
           count(*) FILTER ({_OUTSIDE.get(name, "false")}) AS out_of_range,
           null_count <= n_rows / 2 AND out_of_range = 0 AS passed
    FROM {table("telemetry")} GROUP BY reading_day""",
    [name for name in get_column_names("telemetry") if name != "timestamp"],
)

LATE_READINGS = f"""
SELECT row_id, user_id, timestamp,
       max(timestamp) OVER (PARTITION BY user_id ORDER BY row_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen,
       epoch_us(newest_seen - timestamp) / 1e6 AS seconds_late, seconds_late > 300 AS too_late
FROM {table("telemetry", HAS_USER_AND_TIME)} QUALIFY timestamp < newest_seen"""
