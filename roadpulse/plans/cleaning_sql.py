"""DuckDB reference queries for the cleaning jobs."""

from roadpulse.plans.shared_sql import (
    BY_USER,
    IQR_CLIPPED,
    get_column_names,
    expand_template,
    get_measure_columns,
    unpivot_sql,
    table,
    union,
)

_MEASURES = get_measure_columns("telemetry")
_NON_MEASURE_COLUMNS = ("timestamp", "weather", "road_type")
_SPEED_COLUMNS = ("speed_kmh", "speed_limit")
_FORWARD_FILL = f"IF(user_id IS NULL, #, last_value(# IGNORE NULLS) OVER ({BY_USER}))"
_MODE = "(SELECT # FROM raw WHERE # IS NOT NULL GROUP BY # ORDER BY count(*) DESC, # LIMIT 1)"
_IS_SPARSE = "avg((# IS NULL)::INT) OVER () > 0.7"

CLEANED_TELEMETRY = f"""
WITH raw AS {table("telemetry")},
bridged AS (SELECT *, {expand_template(f"{_FORWARD_FILL} AS known_#", _SPEED_COLUMNS)},
                   {expand_template("# AS known_#", _MEASURES[2:])} FROM raw),
filled AS (
    SELECT row_id, user_id, target,
           {expand_template(f"IF({_IS_SPARSE}, NULL, coalesce(known_#, median(#) OVER ())) AS #", _MEASURES)},
           {expand_template(f"IF({_IS_SPARSE}, NULL, coalesce(#, {_MODE})) AS #", _NON_MEASURE_COLUMNS)}
    FROM bridged),
kept AS (SELECT min(row_id) AS row_id, {expand_template("#", get_column_names("telemetry"))}
         FROM filled GROUP BY ALL),
fenced AS (SELECT *, {expand_template("quantile_cont(#, [0.25, 0.75]) OVER () AS q_#", _MEASURES)} FROM kept)
SELECT * EXCLUDE ({expand_template("q_#", _MEASURES)}) REPLACE ({expand_template(IQR_CLIPPED, _MEASURES)}) FROM fenced"""

DISTINCT_TELEMETRY = f"""
SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM {table("telemetry")} GROUP BY ALL"""

_FILL_SOURCE = "IF(# IS NOT NULL, 'given', IF(known_# IS NULL, 'median', 'carried'))"

FORWARD_FILLED_SPEEDS = f"""
SELECT row_id, user_id, {expand_template("coalesce(known_#, median(#) OVER ()) AS #", _SPEED_COLUMNS)},
       {expand_template(_FILL_SOURCE, ["speed_kmh"])} AS speed_origin,
       {expand_template(_FILL_SOURCE, ["speed_limit"])} AS limit_origin
FROM (SELECT *, {expand_template(f"{_FORWARD_FILL} AS known_#", _SPEED_COLUMNS)} FROM {table("speed_records")})"""


def _outlier_counts_sql(name: str) -> str:
    return f"""
    WITH cells AS (SELECT column_name, value FROM {unpivot_sql(table(name), get_measure_columns(name))}),
    fences AS (
        SELECT column_name, count(value) AS n, quantile_cont(value, 0.25) AS q1,
               quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
               q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM cells GROUP BY column_name)
    SELECT '{name}' AS dataset, fences.*, count(*) FILTER (value < lower_fence - 1e-9) AS n_below,
           count(*) FILTER (value > upper_fence + 1e-9) AS n_above
    FROM cells JOIN fences USING (column_name) GROUP BY ALL"""


OUTLIER_COUNTS = union(_outlier_counts_sql, ("telemetry", "driver_train"))


def _storage_types_sql(name: str) -> str:
    integer_template = f"""
    SELECT '{name}' AS dataset, '#' AS column_name, min(#) AS min_value, max(#) AS max_value,
           NULL::DOUBLE AS distinct_ratio,
           CASE WHEN min_value < 0 THEN 'int64' WHEN max_value < 255 THEN 'uint8'
                WHEN max_value < 65535 THEN 'uint16' WHEN max_value < 4294967295 THEN 'uint32'
                ELSE 'int64' END AS storage
    FROM {name}"""
    string_template = f"""
    UNION ALL SELECT '{name}', '#', NULL, NULL, count(DISTINCT #) / nullif(count(*), 0) AS ratio,
                     IF(ratio < 0.5, 'category', 'string') FROM {name}"""
    integer_sql = expand_template(
        integer_template, get_column_names(name, "bigint"), " UNION ALL "
    )
    return integer_sql + expand_template(
        string_template, get_column_names(name, "string"), ""
    )


STORAGE_TYPES = union(_storage_types_sql, ("driver_train", "speed_records"))
