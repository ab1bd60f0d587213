"""DuckDB reference queries for the encoding and scaling jobs."""

from roadpulse.plans.features_sql import SPEED_CATEGORY
from roadpulse.plans.shared_sql import (
    BY_USER,
    IQR_CLIPPED,
    SPEEDING_RISK_COMPONENT,
    TIME_PERIOD,
    TURN_RATE,
    expand_template,
    trailing_window_sql,
    get_measure_columns,
    unpivot_sql,
    table,
    union,
    add_speed_change_sql,
)

_READINGS = table("telemetry")
_CONDITION_COLUMNS = ("weather", "road_type")
_CATEGORY_CODE = "(dense_rank() OVER (ORDER BY coalesce(#, 'nan')) - 1)::INT"
_STANDARDISED = """IF(min(#) OVER () = max(#) OVER (), # - #,
    (# - avg(#) OVER ()) / stddev_pop(#) OVER ())"""

ENCODED_READINGS = f"""
SELECT row_id, {expand_template(f"{_CATEGORY_CODE} AS #_code", [*_CONDITION_COLUMNS, "speed_category", "time_period"])}
FROM (SELECT *, {SPEED_CATEGORY} AS speed_category, {TIME_PERIOD} AS time_period
      FROM {_READINGS})"""

_CATEGORY_MAPPING = """(
    SELECT coalesce(#, 'nan') AS category, count(*) AS n,
           (row_number() OVER (ORDER BY category) - 1)::INT AS code
    FROM telemetry GROUP BY category)"""
_CODE_WITH_FALLBACK = """coalesce(
    #_codes.code,
    (SELECT code FROM #_codes WHERE category = (
        SELECT # FROM speed_records WHERE # IS NOT NULL
        GROUP BY # ORDER BY count(*) DESC, # LIMIT 1)),
    (SELECT code FROM #_codes ORDER BY n DESC, category LIMIT 1)) AS #_code"""

ENCODED_SPEED_RECORDS = f"""
WITH {expand_template(f"#_codes AS {_CATEGORY_MAPPING}", _CONDITION_COLUMNS)}
SELECT row_id, {expand_template(_CODE_WITH_FALLBACK, _CONDITION_COLUMNS)},
       {expand_template("#_codes.code IS NULL AS #_unseen", _CONDITION_COLUMNS)}
FROM speed_records
{expand_template("LEFT JOIN #_codes ON #_codes.category = coalesce(#, 'nan')", _CONDITION_COLUMNS, " ")}"""

UNSEEN_CATEGORIES = union(
    lambda col_name: f"""
    SELECT '{col_name}' AS column_name, coalesce({col_name}, 'nan') AS category, count(*) AS n_rows,
           count(DISTINCT user_id) AS n_users,
           n_rows / (SELECT count(*) FROM speed_records) AS share
    FROM speed_records WHERE category NOT IN (SELECT coalesce({col_name}, 'nan') FROM telemetry)
    GROUP BY category""",
    _CONDITION_COLUMNS,
)

STANDARDISED_READINGS = f"""
SELECT row_id, user_id, {expand_template(f"{_STANDARDISED} AS #", get_measure_columns("telemetry"))}, target
FROM {_READINGS}"""

_MIN_MAX_SCALED = (
    "(# - min(#) OVER ()) / coalesce(nullif(max(#) OVER () - min(#) OVER (), 0), 1)"
)

MIN_MAX_SCALED_READINGS = f"""
SELECT row_id, user_id, {expand_template(f"{_MIN_MAX_SCALED} AS #", get_measure_columns("telemetry"))}, target
FROM {_READINGS}"""

_AXES = get_measure_columns("accelerometer_data")
_QUARTILES = (
    "quantile_cont(#, [0.25, 0.5, 0.75]) FILTER (dataset = 'telemetry') OVER () AS q_#"
)
_UNIONED_MOTION_FEEDS = union(
    lambda table_name: f"SELECT '{table_name}' AS dataset, * FROM {table(table_name)}",
    ("telemetry", "accelerometer_data"),
)

ROBUSTLY_SCALED_MOTION = f"""
SELECT dataset, row_id, {expand_template("(# - q_#[2]) / coalesce(nullif(q_#[3] - q_#[1], 0), 1) AS #", _AXES)}
FROM (SELECT *, {expand_template(_QUARTILES, _AXES)} FROM ({_UNIONED_MOTION_FEEDS}))"""

FITTED_STATE = f"""
WITH fits AS (
    SELECT column_name, min(value) AS low, max(value) - low AS span,
           quantile_cont(value, [0.25, 0.5, 0.75]) AS q,
           unnest(['standard', 'robust', 'min_max']) AS component,
           unnest([avg(value), q[2], low]) AS center,
           unnest([IF(span = 0, 0, stddev_pop(value)), q[3] - q[1], span]) AS scale
    FROM {unpivot_sql(_READINGS, get_measure_columns("telemetry"))} GROUP BY column_name)
SELECT component, column_name, unnest(['center', 'scale']) AS item,
       unnest([center, IF(scale = 0, 1, scale)]) AS number
FROM fits
{expand_template(f"UNION ALL SELECT 'encoder', '#', category, code FROM {_CATEGORY_MAPPING}", _CONDITION_COLUMNS, " ")}
UNION ALL SELECT 'label', 'target', 'name', NULL"""

_FEATURES = get_measure_columns("driver_train")
_OVER_TRAINING_ROWS = "FILTER (dataset = 'driver_train') OVER ()"
_IMPUTED = f"""IF(avg((# IS NULL)::INT) {_OVER_TRAINING_ROWS} > 0.7, NULL,
    coalesce(#, median(#) {_OVER_TRAINING_ROWS})) AS #"""
_SCALED = f"""IF(min(#) {_OVER_TRAINING_ROWS} = max(#) {_OVER_TRAINING_ROWS}, 0,
    (# - avg(#) {_OVER_TRAINING_ROWS}) / stddev_pop(#) {_OVER_TRAINING_ROWS}) AS #"""
_UNIONED_DRIVER_TABLES = union(
    lambda table_name: f"SELECT '{table_name}' AS dataset, * FROM {table(table_name)}",
    ("driver_train", "driver_test"),
)

PREPARED_DRIVERS = f"""
WITH filled AS (
    SELECT DISTINCT dataset, id, target, {expand_template(_IMPUTED, _FEATURES)} FROM ({_UNIONED_DRIVER_TABLES})),
fenced AS (
    SELECT *, {expand_template(f"quantile_cont(#, [0.25, 0.75]) {_OVER_TRAINING_ROWS} AS q_#", _FEATURES)}
    FROM filled),
clamped AS (SELECT dataset, id, target, {expand_template(IQR_CLIPPED, _FEATURES)} FROM fenced)
SELECT dataset, id, target, {expand_template(_SCALED, _FEATURES)} FROM clamped"""

_SPEED_COLUMNS = ("speed_kmh", "speed_limit")
_FORWARD_FILLED = (
    f"coalesce(last_value(# IGNORE NULLS) OVER ({BY_USER}), median(#) OVER ()) AS #"
)

# Excludes the `split` column, which is randomly assigned.
PREPARED_READINGS = f"""
WITH readings AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id)
    FROM {table("telemetry", "user_id IS NOT NULL AND target IN (0, 1)")} GROUP BY ALL),
filled AS (
    SELECT row_id, user_id, target, {expand_template(_FORWARD_FILLED, _SPEED_COLUMNS)},
           sum(IF(abs(change) > 3, 1, 0) + IF({TURN_RATE} > 2, 1, 0)) {trailing_window_sql(50)} AS events,
           coalesce(weather, (SELECT weather FROM readings WHERE weather IS NOT NULL
                              GROUP BY weather ORDER BY count(*) DESC, weather LIMIT 1)) AS weather
    FROM {add_speed_change_sql("readings")}),
clamped AS (
    SELECT * REPLACE ({expand_template(IQR_CLIPPED, _SPEED_COLUMNS)})
    FROM (SELECT *, {expand_template("quantile_cont(#, [0.25, 0.75]) OVER () AS q_#", _SPEED_COLUMNS)} FROM filled))
SELECT row_id, user_id, target, risk, {expand_template(_STANDARDISED, ["risk"])} AS risk_scaled,
       {expand_template(_STANDARDISED, ["speed_kmh"])} AS speed_scaled,
       {expand_template(_CATEGORY_CODE, ["weather"])} AS weather_code
FROM (SELECT *, (events / 50 + {SPEEDING_RISK_COMPONENT}) / 4 AS risk FROM clamped)"""
