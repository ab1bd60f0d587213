"""DuckDB reference queries for the event jobs."""

from roadpulse.plans.shared_sql import (
    BY_USER,
    HAS_USER_AND_TIME,
    LINEAR_ACCELERATION,
    MOTION_WITH_JERK,
    HAS_VALID_COORDINATES,
    TOTAL_ACCELERATION,
    deduplicate_by_timestamp_sql,
    table,
    add_speed_change_sql,
)

_IS_VALID_SPEED = "speed_kmh BETWEEN 0 AND 300"

TIMED_EVENTS = f"""
SELECT row_id, user_id, timestamp, IF(acceleration < 0, 'braking', 'acceleration') AS event,
       seconds, speed_before, speed_kmh AS speed_after, acceleration
FROM (SELECT *, epoch_us(timestamp - lag(timestamp) OVER w) / 1e6 AS seconds,
             lag(speed_kmh) OVER w AS speed_before,
             (speed_kmh - speed_before) / 3.6 / seconds AS acceleration
      FROM {deduplicate_by_timestamp_sql(table("telemetry", f"{HAS_USER_AND_TIME} AND {_IS_VALID_SPEED}"))}
      WINDOW w AS ({BY_USER}))
WHERE abs(round(acceleration, 6)) > 3"""

EPISODES = f"""
WITH events AS (
    SELECT *, CASE WHEN change < -3 THEN 'braking' WHEN change > 3 THEN 'acceleration' END AS event,
           lag(speed_kmh) OVER ({BY_USER}) AS earlier, row_number() OVER ({BY_USER}) AS place
    FROM {add_speed_change_sql(deduplicate_by_timestamp_sql(table("telemetry", HAS_USER_AND_TIME)))})
SELECT user_id, min(timestamp) AS start_time, max(timestamp) AS end_time, event,
       count(*) AS readings, arg_min(earlier, place) AS speed_before,
       arg_max(speed_kmh, place) AS speed_after, max(abs(change)) AS peak_change
FROM (SELECT *, place - row_number() OVER (PARTITION BY user_id, event ORDER BY place) AS run
      FROM events WHERE event IS NOT NULL)
GROUP BY user_id, event, run"""

BRAKING_ZONES = f"""
WITH RECURSIVE events AS (
    SELECT row_id, user_id, floor(latitude * 200)::INT AS cell_lat,
           floor(longitude * 200)::INT AS cell_lon
    FROM {add_speed_change_sql(table("telemetry", "user_id IS NOT NULL"))} WHERE change < -3 AND {HAS_VALID_COORDINATES}),
cells AS (SELECT cell_lat, cell_lon, count(*) AS cell_events, min(row_id) AS id
          FROM events GROUP BY ALL HAVING cell_events >= 3),
links AS (SELECT a.id AS from_id, b.id AS to_id FROM cells a JOIN cells b
          ON b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1
          AND abs(a.cell_lon - b.cell_lon) <= 1),
reached(id, origin) AS (
    SELECT id, id FROM cells
    UNION SELECT to_id, origin FROM reached JOIN links ON id = from_id WHERE origin < to_id),
zoned AS (SELECT cell_lat, cell_lon, cell_events, min(origin) AS zone_id
          FROM cells JOIN reached USING (id) GROUP BY ALL),
zones AS (SELECT zone_id, count(DISTINCT (cell_lat, cell_lon)) AS zone_cells,
                 count(*) AS zone_events, count(DISTINCT user_id) AS zone_drivers
          FROM events JOIN zoned USING (cell_lat, cell_lon) GROUP BY zone_id)
SELECT * FROM zoned JOIN zones USING (zone_id)"""

ACCELERATION_SUMMARY = f"""
SELECT IF(grouping(user_id) = 1, 'all', user_id::VARCHAR) AS scope, count(*) AS n_rows,
       avg(total) AS mean_total, stddev_samp(total) AS std_total, max(total) AS max_total,
       avg(abs_jerk) AS mean_jerk, stddev_samp(abs_jerk) AS std_jerk, avg(linear) AS mean_linear,
       stddev_samp(linear) AS std_linear, count(*) FILTER (total > threshold) AS high_events,
       100 * high_events / nullif(n_rows, 0) AS high_event_pct
FROM (SELECT *, {LINEAR_ACCELERATION} AS linear, quantile_cont(total, 0.95) OVER () AS threshold
      FROM {MOTION_WITH_JERK})
GROUP BY ROLLUP (user_id) HAVING scope IS NOT NULL"""

HIGH_ACCELERATIONS = f"""
SELECT * EXCLUDE (n), count(*) OVER () AS n_events, 100 * n_events / n AS event_pct
FROM (SELECT row_id, user_id, timestamp, {TOTAL_ACCELERATION} AS total_acceleration,
             quantile_cont(total_acceleration, 0.95) OVER () AS threshold, count(*) OVER () AS n
      FROM {table("accelerometer_data")})
WHERE total_acceleration > threshold"""

SPEEDING_BY_CONDITIONS = f"""
WITH records AS (
    SELECT user_id, lower(trim(road_type, ' ')) AS r, lower(trim(weather, ' ')) AS w,
           IF(r IN ('city', 'suburban', 'highway'), r, 'other') AS road,
           IF(w IN ('clear', 'rain', 'fog', 'snow'), w, 'other') AS sky,
           coalesce(speed_limit, 0) <= 0 AS by_default,
           speed_kmh - IF(by_default, IF(road = 'highway', 100, 60), speed_limit) AS excess
    FROM {table("speed_records", _IS_VALID_SPEED)})
SELECT coalesce(road, 'all') AS road_type, coalesce(sky, 'all') AS weather, count(*) AS readings,
       count(*) FILTER (by_default) AS default_limit_readings,
       count(*) FILTER (excess > 0) AS speeding_readings,
       count(DISTINCT user_id) FILTER (excess > 0) AS speeding_drivers,
       speeding_readings / readings AS speeding_share,
       avg(excess) FILTER (excess > 0) AS mean_excess
FROM records GROUP BY CUBE (road, sky) HAVING readings > 0"""
