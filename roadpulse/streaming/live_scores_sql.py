"""Batch DuckDB SQL queries for the expected final state of the incremental score tables."""

from roadpulse.plans.shared_sql import HAS_USER_AND_TIME, scored_telemetry_sql

READING_SCORES = f"""
SELECT row_id, user_id, timestamp, brakes + surges + turns AS recent_events,
       risk AS composite_risk_score, 1 - risk AS safety_score
FROM {scored_telemetry_sql(HAS_USER_AND_TIME)}"""

DAILY_SCORES = f"""
SELECT user_id, timestamp::DATE AS drive_date, count(*) AS readings, count(risk) AS scored_readings,
       avg(1 - risk) AS mean_safety, min(1 - risk) AS min_safety
FROM {scored_telemetry_sql(HAS_USER_AND_TIME)} GROUP BY ALL"""
