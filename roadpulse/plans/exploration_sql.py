"""DuckDB reference queries for the exploration jobs."""

from roadpulse.plans.shared_sql import (
    TOTAL_ACCELERATION,
    histogram_sql,
    get_measure_columns,
    unpivot_sql,
    table,
    union,
)

_DRIVERS = table("driver_train")
_FEATURES = unpivot_sql(_DRIVERS, get_measure_columns("driver_train"))

CLASS_BALANCE = union(
    lambda name: f"""
    SELECT '{name}' AS dataset, target, n_rows, n_rows / sum(n_rows) OVER () AS share,
           sum(IF(target = 1, n_rows, 0)) OVER () / sum(n_rows) OVER () AS positive_rate,
           sum(IF(target = 0, n_rows, 0)) OVER () / sum(IF(target = 1, n_rows, NULL)) OVER ()
               AS imbalance_ratio,
           CASE WHEN imbalance_ratio > 10 THEN 'severe' WHEN imbalance_ratio > 5 THEN 'moderate'
                WHEN imbalance_ratio <= 5 THEN 'balanced' END AS imbalance
    FROM (SELECT target, count(*) AS n_rows FROM {name} GROUP BY target)
    QUALIFY target IS NOT NULL""",
    ("driver_train", "telemetry"),
)

_DESCRIBED_COLUMNS = {
    "driver_train": get_measure_columns("driver_train"),
    "gps_tracks": ["latitude", "longitude"],
    "accelerometer_data": ["acc_x", "acc_y", "acc_z"],
}

DESCRIPTIONS = union(
    lambda name: f"""
    SELECT '{name}' AS dataset, column_name, count(value) AS n, avg(value) AS mean,
           stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
           median(value) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
    FROM {unpivot_sql(table(name), _DESCRIBED_COLUMNS[name])} GROUP BY column_name""",
    _DESCRIBED_COLUMNS,
)

_TOTAL_ACCELERATIONS = f"(SELECT {TOTAL_ACCELERATION} AS total_acceleration FROM {table('accelerometer_data')})"
_HISTOGRAM_INPUTS = {
    "driver_train": _FEATURES,
    "gps_tracks": unpivot_sql(table("gps_tracks"), ["speed_kmh"]),
    "accelerometer_data": unpivot_sql(_TOTAL_ACCELERATIONS, ["total_acceleration"]),
}

HISTOGRAMS = union(
    lambda name: f"SELECT '{name}' AS dataset, * FROM ({histogram_sql(_HISTOGRAM_INPUTS[name], 50)})",
    _HISTOGRAM_INPUTS,
)

_SHAPE_STATISTICS = f"""(
    SELECT column_name AS feature, count(value) AS n,
           IF(min(value) < max(value), avg(pow(gap, 2)), NULL) AS m2,
           avg(pow(gap, 3)) / pow(m2, 1.5) AS skewness,
           avg(pow(gap, 4)) / pow(m2, 2) - 3 AS kurtosis
    FROM (SELECT column_name, value, value - avg(value) OVER (PARTITION BY column_name) AS gap
          FROM {_FEATURES})
    GROUP BY column_name)"""

NORMALITY = f"""
WITH terms AS (
    SELECT *, IF(n >= 8, n::DOUBLE, NULL) AS m,
           skewness * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS y,
           3 * (m * m + 27 * m - 70) * (m + 1) * (m + 3)
               / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) AS b,
           (kurtosis + 3 - 3 * (m - 1) / (m + 1))
               / sqrt(24 * m * (m - 2) * (m - 3) / (pow(m + 1, 2) * (m + 3) * (m + 5))) AS x,
           6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))
               * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS s
    FROM {_SHAPE_STATISTICS})
SELECT feature, n, asinh(y * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2) AS z_skew,
       (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a))
           AS z_kurtosis,
       pow(z_skew, 2) + pow(z_kurtosis, 2) AS k2,
       IF(exp(-k2 / 2) < 1e-100, 0, exp(-k2 / 2)) AS p_value, p_value < 0.001 AS non_normal
FROM (SELECT *, sqrt(2 * (b - 1)) - 1 AS w2, 6 + 8 / s * (2 / s + sqrt(1 + 4 / (s * s))) AS a
      FROM terms)"""

LABEL_CORRELATIONS = f"""
SELECT *, (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature))::INT AS feature_rank
FROM (SELECT column_name AS feature, count(value + target) AS n_pairs,
             nullif(corr(value, target), 'NaN') AS r
      FROM {_FEATURES} GROUP BY column_name)"""

_NUMBERED_DRIVERS = f"(SELECT *, row_number() OVER () AS line FROM {_DRIVERS})"

CORRELATION_MATRIX = f"""
WITH places AS (
    SELECT feature AS column_name, feature_rank AS place FROM ({LABEL_CORRELATIONS})
    WHERE feature_rank <= 15 UNION ALL SELECT 'target', 16),
cells AS MATERIALIZED (
    SELECT coalesce(line, 0) AS line, column_name, place, value
    FROM {unpivot_sql(_NUMBERED_DRIVERS, [*get_measure_columns("driver_train"), "target"])}
    JOIN places USING (column_name))
SELECT a.column_name AS column_a, b.column_name AS column_b, a.place AS place_a, b.place AS place_b,
       count(a.value + b.value) AS n_pairs, nullif(corr(a.value, b.value), 'NaN') AS r
FROM cells a JOIN cells b ON a.line = b.line AND a.place > b.place GROUP BY ALL"""

TOP_DISTRIBUTIONS = f"""
WITH centres AS (
    SELECT column_name AS feature, avg(value) AS mean, median(value) AS median,
           quantile_cont(value, [0.25, 0.75]) AS q, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
           list(value) AS seen
    FROM {_FEATURES} GROUP BY column_name)
SELECT feature, feature_rank, r, n, mean, median, upper_fence,
       len(list_filter(seen, lambda v: v > upper_fence)) AS upper_outliers, skewness, kurtosis,
       CASE WHEN abs(skewness) > 2 THEN 'severe' WHEN abs(skewness) > 1 THEN 'moderate'
            ELSE 'low' END AS skew_level
FROM ({LABEL_CORRELATIONS}) JOIN centres USING (feature) JOIN {_SHAPE_STATISTICS} USING (feature)
WHERE feature_rank <= 8"""
