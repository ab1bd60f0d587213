"""DuckDB SQL fragments shared by the reference queries. They assume default settings."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from roadpulse.sources.schemas import SCHEMAS

BY_USER = "PARTITION BY user_id ORDER BY timestamp NULLS LAST, row_id"
TOTAL_ACCELERATION = "sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z)"
LINEAR_ACCELERATION = (
    "sqrt(acc_x * acc_x + acc_y * acc_y + (acc_z - 9.8) * (acc_z - 9.8))"
)
TURN_RATE = "sqrt(gyro_x * gyro_x + gyro_y * gyro_y + gyro_z * gyro_z)"
HAS_USER_AND_TIME = "user_id IS NOT NULL AND timestamp IS NOT NULL"
HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
TIME_PERIOD = """CASE WHEN hour(timestamp) <= 6 THEN 'night'
    WHEN hour(timestamp) <= 12 THEN 'morning'
    WHEN hour(timestamp) <= 18 THEN 'afternoon' WHEN timestamp IS NOT NULL THEN 'evening' END"""
# For `expand_template`: clips a column to its 1.5 * IQR bounds. Expects [Q1, Q3] in `q_<column>`.
IQR_CLIPPED = (
    "least(greatest(#, 2.5 * q_#[1] - 1.5 * q_#[2]), 2.5 * q_#[2] - 1.5 * q_#[1]) AS #"
)
VIOLATION = "CASE WHEN speed_kmh < speed_limit THEN 0 ELSE speed_kmh - speed_limit END"
SPEEDING_RISK_COMPONENT = """CASE WHEN speed_limit = 0 THEN IF(speed_kmh > 0, 1, NULL)
    WHEN speed_kmh - speed_limit IS NOT NULL
    THEN least(greatest((speed_kmh - speed_limit) / speed_limit, 0), 1) END"""


def get_column_names(table_name: str, *data_types: str) -> list[str]:
    """Return a table's column names except `row_id`, optionally filtered by data type."""
    return [
        field.name
        for field in SCHEMAS[table_name]
        if field.name != "row_id"
        and (not data_types or field.dataType.simpleString() in data_types)
    ]


def get_measure_columns(table_name: str) -> list[str]:
    """Return a table's numeric column names, excluding IDs and the label."""
    return [
        c
        for c in get_column_names(table_name, "bigint", "double")
        if c not in ("user_id", "id", "target")
    ]


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for `#` in the template and join the results with `separator`."""
    return separator.join(template.replace("#", str(name)) for name in names)


def union(build_query: Callable[..., str], items: Iterable[object]) -> str:
    """Build one query per item and combine them with UNION ALL BY NAME."""
    return "\nUNION ALL BY NAME\n".join(f"({build_query(item)})" for item in items)


def table(table_name: str, predicate: str = "true") -> str:
    """Build a subquery that replaces a table's NaN values with null and filters by `predicate`.

    Parquet statistics exclude NaN, which can cause DuckDB to optimise away a plain `isnan` check.
    """
    nan_to_null = expand_template(
        "IF(#::VARCHAR LIKE '%nan', NULL, #) AS #",
        get_column_names(table_name, "double"),
    )
    return f"(SELECT * FROM (SELECT * REPLACE ({nan_to_null}) FROM {table_name}) WHERE {predicate})"


def unpivot_sql(source: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots the given columns into `column_name` and `value`.

    A row of nulls is added, so that every column appears even if the relation is empty.
    """
    columns = list(columns)
    return f"""(
    SELECT *, unnest({columns}) AS column_name, unnest([{expand_template("#::DOUBLE", columns)}]) AS value
    FROM (SELECT * FROM {source} UNION ALL BY NAME SELECT NULL AS padding))"""


def trailing_window_sql(window_size: int, window_spec: str = BY_USER) -> str:
    """Build an OVER clause for the last `window_size` rows, including the current row."""
    return f"OVER ({window_spec} ROWS {window_size - 1} PRECEDING)"


def haversine_distance_sql(lat: str, lon: str) -> str:
    """Build SQL for the haversine distance in metres to a row's position (0 if any input is null)."""
    return f"""2 * 6371000 * asin(sqrt(least(1, greatest(0,
        pow(sin(radians(latitude - {lat}) / 2), 2) + cos(radians({lat})) * cos(radians(latitude))
        * pow(sin(radians(longitude - {lon}) / 2), 2)))))"""


def deduplicate_by_timestamp_sql(source: str) -> str:
    """Build a subquery that deduplicates by user and timestamp, keeping the lowest `row_id`."""
    is_first_row = (
        "row_number() OVER (PARTITION BY user_id, timestamp ORDER BY row_id) = 1"
    )
    return f"(SELECT * FROM {source} QUALIFY {is_first_row})"


def add_speed_change_sql(source: str, window_spec: str = BY_USER) -> str:
    """Build a subquery that adds `change`, the difference in speed from the previous row."""
    return f"(SELECT *, speed_kmh - lag(speed_kmh) OVER ({window_spec}) AS change FROM {source})"


def scored_telemetry_sql(predicate: str = "user_id IS NOT NULL") -> str:
    """Build a subquery that adds rolling event counts and `risk` to the telemetry readings."""
    return f"""(
    SELECT *, ((brakes + surges + turns) / 50 + {SPEEDING_RISK_COMPONENT}) / 4 AS risk
    FROM (SELECT *, count(*) FILTER (change < -3) {trailing_window_sql(50)} AS brakes,
                 count(*) FILTER (change > 3) {trailing_window_sql(50)} AS surges,
                 count(*) FILTER ({TURN_RATE} > 2) {trailing_window_sql(50)} AS turns
          FROM {add_speed_change_sql(table("telemetry", predicate))}))"""


def histogram_sql(source: str, n_bins: int) -> str:
    """Build a query for equal-width histogram bin counts over an unpivoted relation."""
    return f"""
    WITH known AS (SELECT column_name AS feature, value FROM {source} WHERE value IS NOT NULL),
    spans AS (SELECT feature, IF(min(value) = max(value), 0.5, 0) AS margin,
                     min(value) - margin AS low, max(value) + margin AS high
              FROM known GROUP BY feature),
    counts AS (SELECT feature, count(*) AS n,
                      least(floor((value - low) / (high - low) * {n_bins} + 1e-9), {n_bins - 1}) AS bin
               FROM known JOIN spans USING (feature) GROUP BY ALL)
    SELECT feature, bin::INT AS bin, low + bin * (high - low) / {n_bins} AS bin_low,
           low + (bin + 1) * (high - low) / {n_bins} AS bin_high, coalesce(n, 0) AS n_values
    FROM (SELECT *, unnest(range({n_bins})) AS bin FROM spans)
    LEFT JOIN counts USING (feature, bin)"""


VALID_FIXES = table("gps_tracks", f"{HAS_USER_AND_TIME} AND {HAS_VALID_COORDINATES}")
MOTION_WITH_JERK = f"""(
    SELECT *, {TOTAL_ACCELERATION} AS total,
           IF(user_id IS NULL, NULL, abs(total - lag(total) OVER ({BY_USER}))) AS abs_jerk
    FROM {table("accelerometer_data")})"""
