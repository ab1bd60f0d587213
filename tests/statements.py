"""Map each job that can be expressed in SQL to its equivalent SQL statement."""

from roadpulse.streaming import (
    activity,
    activity_sql,
    intake,
    intake_sql,
    live_scores,
    live_scores_sql,
)

STREAM_STATEMENTS = {
    intake.stream_ingest_readings: intake_sql.VALID_READINGS,
    intake.stream_quality_monitor: intake_sql.DAILY_QUALITY,
    intake.stream_late_readings: intake_sql.LATE_READINGS,
    activity.stream_window_stats: activity_sql.WINDOW_STATISTICS,
    activity.stream_trip_sessions: activity_sql.TRIP_SESSIONS,
    activity.stream_driver_status: activity_sql.LATEST_POSITIONS,
    activity.stream_locate_speeding: activity_sql.LOCATED_ALERTS,
    live_scores.stream_risk_scores: live_scores_sql.READING_SCORES,
    live_scores.refresh_daily_scores: live_scores_sql.DAILY_SCORES,
}
