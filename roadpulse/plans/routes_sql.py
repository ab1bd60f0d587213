"""DuckDB reference queries for the route jobs."""

from roadpulse.plans.shared_sql import (
    BY_USER,
    VALID_FIXES,
    deduplicate_by_timestamp_sql,
    haversine_distance_sql,
    table,
)

_STEP_METRES = haversine_distance_sql("lag(latitude) OVER w", "lag(longitude) OVER w")
_STEP_SECONDS = "epoch_us(timestamp - lag(timestamp) OVER w) / 1e6"

TRACK_SUMMARY = f"""
SELECT IF(grouping(user_id) = 1, 'all', user_id::VARCHAR) AS scope, count(*) AS n_rows,
       max(latitude) - min(latitude) AS lat_range, max(longitude) - min(longitude) AS lon_range,
       111 * lat_range AS lat_km, 111 * lon_range AS lon_km,
       arg_min(latitude, place) AS start_latitude, arg_min(longitude, place) AS start_longitude,
       arg_max(latitude, place) AS end_latitude, arg_max(longitude, place) AS end_longitude,
       avg(speed_kmh) AS mean_speed, max(speed_kmh) AS max_speed,
       stddev_samp(speed_kmh) AS std_speed, count(*) FILTER (speed_kmh > 80) AS over_80,
       count(*) FILTER (speed_kmh > 120) AS over_120,
       100 * over_80 / nullif(n_rows, 0) AS over_80_pct,
       100 * over_120 / nullif(n_rows, 0) AS over_120_pct
FROM (SELECT *, IF(latitude IS NULL OR longitude IS NULL, NULL,
                   row_number() OVER (ORDER BY timestamp NULLS LAST, row_id)) AS place
      FROM {table("gps_tracks")})
GROUP BY ROLLUP (user_id) HAVING scope IS NOT NULL"""

TRIPS = f"""
WITH steps AS (
    SELECT *, coalesce({_STEP_SECONDS} > 300, true) AS starts, IF(starts, 0, {_STEP_METRES}) AS step,
           row_number() OVER w AS place
    FROM {VALID_FIXES} WINDOW w AS ({BY_USER}))
SELECT user_id, trip_no, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS fixes,
       arg_min(latitude, place) AS start_latitude, arg_min(longitude, place) AS start_longitude,
       arg_max(latitude, place) AS end_latitude, arg_max(longitude, place) AS end_longitude,
       sum(step) AS distance_m, avg(speed_kmh) FILTER (speed_kmh BETWEEN 0 AND 300) AS mean_speed,
       max(speed_kmh) FILTER (speed_kmh BETWEEN 0 AND 300) AS max_speed
FROM (SELECT *, count(*) FILTER (starts) OVER ({BY_USER}) AS trip_no FROM steps)
GROUP BY user_id, trip_no"""

JUMPS = f"""
WITH jumps AS (
    SELECT row_id, user_id, timestamp, lag(row_id) OVER w AS previous_row_id, {_STEP_METRES} AS distance_m,
           {_STEP_SECONDS} AS seconds, 3.6 * distance_m / seconds AS implied_kmh
    FROM {deduplicate_by_timestamp_sql(VALID_FIXES)} WINDOW w AS ({BY_USER}) QUALIFY implied_kmh > 300)
SELECT *, row_id IN (SELECT previous_row_id FROM jumps) AS is_spike FROM jumps"""

ROUTE_RARITY = f"""
WITH visits AS (
    SELECT DISTINCT user_id, timestamp::DATE AS drive_date, floor(latitude * 100) AS lat,
           floor(longitude * 100) AS lon
    FROM {VALID_FIXES})
SELECT user_id, drive_date, count(*) AS cells, count(*) FILTER (drive_date = since) AS new_cells,
       count(*) FILTER (visitors = 1) AS private_cells, avg(ln(users / visitors)) AS rarity
FROM (SELECT *, min(drive_date) OVER (PARTITION BY user_id, lat, lon) AS since,
             count(DISTINCT user_id) OVER (PARTITION BY lat, lon) AS visitors,
             count(DISTINCT user_id) OVER () AS users
      FROM visits)
GROUP BY user_id, drive_date"""

EXACT_ACTIVE_USERS = f"""
SELECT period, floor(latitude * 10)::INT AS cell_lat, floor(longitude * 10)::INT AS cell_lon,
       count(*) AS fixes, count(DISTINCT user_id) AS drivers
FROM (SELECT *, unnest([strftime(timestamp, '%Y-%m'), 'all']) AS period FROM {VALID_FIXES})
GROUP BY ALL"""
