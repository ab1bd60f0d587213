"""DuckDB reference queries for the profiling and validation jobs."""

from roadpulse.plans.shared_sql import get_column_names, expand_template, table, union
from roadpulse.settings import DEFAULTS
from roadpulse.sources.schemas import DRIVER_TABLES, SCHEMAS, SENSOR_TABLES

_SOURCES = (*DRIVER_TABLES, *SENSOR_TABLES)
_VALID_RANGES = {
    "latitude": "-90 AND 90",
    "longitude": "-180 AND 180",
    "speed_kmh": "0 AND 300",
}


def _distinct_row_count_sql(name: str) -> str:
    return f"count(DISTINCT row({expand_template('#', get_column_names(name))}))"


def _null_count_sql(columns: list[str]) -> str:
    return "(" + expand_template("count(*) - count(#)", columns, " + ") + ")"


def _validation_rules_sql(name: str) -> str:
    columns = get_column_names(name)
    rules = [("missing", column, f"count(*) - count({column})") for column in columns]
    rules.append(("duplicates", "*", f"count(*) - {_distinct_row_count_sql(name)}"))
    if name in DRIVER_TABLES:
        rules.append(("label", "*", int("target" not in columns)))
    else:
        required = DEFAULTS.validation.required_sensor_columns
        rules += [
            ("required", column, int(column not in columns)) for column in required
        ]
        rules += [
            ("range", column, f"count(*) FILTER ({column} NOT BETWEEN {bounds})")
            for column, bounds in _VALID_RANGES.items()
            if column in columns
        ]
    structs = ", ".join(
        f"{{rule: '{r}', column_name: '{c}', observed: {o}}}" for r, c, o in rules
    )
    return f"""SELECT '{name}' AS dataset, unnest([{structs}], recursive := true), count(*) AS n_rows
               FROM {table(name)}"""


SOURCE_VALIDATION = f"""
SELECT *, bool_and(passed) OVER (PARTITION BY dataset) AS is_valid
FROM (SELECT *, observed <= IF(rule = 'missing', n_rows / 2, 0) AS passed
      FROM ({union(_validation_rules_sql, _SOURCES)}))"""


def _training_validation_sql(name: str) -> str:
    has_label = int("target" in get_column_names(name))
    cardinality_sql = f"""SELECT '{name}', 'cardinality', '#', count(DISTINCT #) AS n,
        n / nullif(count(*), 0) AS ratio, coalesce(ratio <= 0.8, true) FROM {name}"""
    return f"""
    SELECT '{name}' AS dataset, 'label' AS rule, '*' AS column_name, {has_label} AS observed,
           NULL AS ratio, {has_label} > 0 AS passed
    UNION ALL {expand_template(cardinality_sql, get_column_names(name, "string"), " UNION ALL ")}"""


TRAINING_TABLE_VALIDATION = f"""
SELECT *, bool_and(passed) OVER (PARTITION BY dataset) AS is_valid
FROM ({union(_training_validation_sql, ("telemetry", "speed_records"))})"""

QUARANTINED_READINGS = f"""
SELECT row_id, user_id, timestamp, user_id IS NULL AS no_user,
       coalesce(abs(latitude) > 90, false) AS bad_latitude,
       coalesce(abs(longitude) > 180, false) AS bad_longitude,
       coalesce(speed_kmh NOT BETWEEN 0 AND 300, false) AS bad_speed,
       lowest < row_id AS is_repeat, nullif(lowest, row_id) AS first_row_id
FROM (SELECT *, min(row_id) OVER (PARTITION BY {expand_template("#", get_column_names("telemetry"))}) AS lowest
      FROM {table("telemetry")})
WHERE no_user OR bad_latitude OR bad_longitude OR bad_speed OR is_repeat"""


def _column_profiles_sql(name: str) -> str:
    def profile_sql(column: str) -> str:
        data_type = SCHEMAS[name][column].dataType.simpleString()
        kind = {"string": "categorical", "timestamp_ntz": "time"}.get(
            data_type, "numeric"
        )
        size_sql = (
            f"coalesce(sum(strlen({column})), 0)"
            if data_type == "string"
            else "8 * count(*)"
        )
        return f"""{{column_name: '{column}', data_type: '{data_type}', column_kind: '{kind}',
            n_rows: count(*), null_count: count(*) - count({column}),
            null_pct: 100 * (count(*) - count({column})) / nullif(count(*), 0),
            distinct_count: count(DISTINCT {column}), logical_bytes: ({size_sql})::BIGINT}}"""

    profiles = ", ".join(map(profile_sql, get_column_names(name)))
    return f"SELECT '{name}' AS dataset, unnest([{profiles}], recursive := true) FROM {table(name)}"


COLUMN_PROFILES = union(_column_profiles_sql, ("telemetry", *_SOURCES))

MISSING_VALUES = f"""
SELECT dataset, column_name, null_count, null_pct FROM ({COLUMN_PROFILES}) WHERE null_count > 0"""

TABLE_PROFILES = f"""
SELECT dataset, n_rows, count(*)::INT AS n_columns,
       (count(*) FILTER (column_kind = 'numeric'))::INT AS numeric_columns,
       (count(*) FILTER (column_kind = 'categorical'))::INT AS categorical_columns,
       sum(null_count)::BIGINT AS missing_cells, sum(logical_bytes)::BIGINT AS logical_bytes
FROM ({union(_column_profiles_sql, _SOURCES)}) GROUP BY dataset, n_rows"""


def _quality_score_sql(name: str, scored_columns: list[str]) -> str:
    numeric_columns = [
        column
        for column in get_column_names(name, "bigint", "double")
        if column in scored_columns
    ]
    return f"""
    count(*) AS samples, {len(scored_columns)}::BIGINT AS features,
    {_null_count_sql(scored_columns)} / nullif(samples * features, 0) AS missing_ratio,
    (samples - {_distinct_row_count_sql(name)}) / nullif(samples, 0) AS duplicate_ratio,
    coalesce(list_avg([{expand_template("var_samp(#)", numeric_columns)}]), 0) AS mean_variance,
    40 * (1 - missing_ratio) + 30 * (1 - duplicate_ratio) + 30 * least(mean_variance / 10, 1)
        AS quality_score,
    coalesce(quality_score < 70 AND missing_ratio > 0.1, false) AS needs_filling,
    coalesce(quality_score < 70 AND duplicate_ratio > 0.05, false) AS needs_deduplication"""


USER_QUALITY = f"""
SELECT * EXCLUDE (features) FROM (
    SELECT user_id, {_quality_score_sql("accelerometer_data", get_column_names("accelerometer_data")[1:])}
    FROM {table("accelerometer_data", "user_id IS NOT NULL")} GROUP BY user_id)"""

SOURCE_QUALITY = union(
    lambda name: f"""
    SELECT '{name}' AS dataset, {_quality_score_sql(name, get_column_names(name))} FROM {table(name)}""",
    _SOURCES,
)

_GRADE = (
    "CASE WHEN # >= 80 THEN 'good' WHEN # >= 60 THEN 'fair' WHEN # < 60 THEN 'poor' END"
)

ANALYSIS_SUMMARY = f"""
SELECT dataset, samples, features, missing_ratio, duplicate_ratio, quality_score,
       100 * quality_score AS quality_score_raw, {expand_template(_GRADE, ["quality_score"])} AS grade,
       (row_number() OVER (ORDER BY quality_score DESC NULLS LAST, dataset))::INT AS quality_rank,
       count(*) OVER () AS total_datasets, (sum(samples) OVER ())::BIGINT AS total_samples,
       (sum(features) OVER ())::BIGINT AS total_features,
       avg(quality_score) OVER () AS overall_score,
       {expand_template(_GRADE, ["overall_score"])} AS overall_grade
FROM ({SOURCE_QUALITY})"""
