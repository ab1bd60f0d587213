"""Distribution statistics for numeric columns. Reports are keyed by `column_name`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, map_from_arrays

from roadpulse.functions.columns import double_sql, aliased_exprs, quoted
from roadpulse.functions.statistics import kurtosis_z, skewness_z
from roadpulse.operators.cleaning import tukey_fences
from roadpulse.operators.quantiles import exact_quantiles
from roadpulse.operators.selection import melt
from roadpulse.runtime import create_local_dataframe

# A value within this tolerance of a fence or bin edge is treated as equal to it.
EDGE_TOLERANCE = 1e-9

# Absolute skewness above which a distribution is severely or moderately skewed.
SEVERE_SKEW = 2
MODERATE_SKEW = 1

# Minimum sample size and significance level for the normality test.
NORMALITY_MIN_VALUES = 8
NORMALITY_ALPHA = 0.001
MIN_P_VALUE = 1e-100

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence; an error of 0.1%
# would be seven standard deviations.
SKETCH_SIZE = 8000

_SHAPE_AGGREGATES = {
    "skewness": "IF(min(value) < max(value), skewness(value), NULL)",
    "kurtosis": "IF(min(value) < max(value), kurtosis(value), NULL)",
}


def summarise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum and maximum of each column."""
    aggregates = {
        "mean": "avg(value)",
        "std": "stddev_samp(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    return _aggregate_per_column(df, columns, aggregates)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `summarise` statistics plus exact quartiles."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    quartiles_df = _build_column_table(df, columns, quartiles, ["p25", "p50", "p75"])
    summary = summarise(df, columns).join(broadcast(quartiles_df), "column_name")
    return summary.select(
        "column_name", "n", "mean", "std", "min_value", "p25", "p50", "p75", "max_value"
    )


def count_outliers(
    df: DataFrame, columns: Sequence[str], multiplier: float
) -> DataFrame:
    """Return the quartiles, Tukey's fences, and the number of values beyond each fence."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.75])
    fitted_stats = {
        name: (*pair, *tukey_fences(*pair, multiplier))
        for name, pair in quartiles.items()
    }
    fields = ["q1", "q3", "lower_fence", "upper_fence"]
    count_exprs = {
        "n_below": f"count_if(value < lower_fence - {EDGE_TOLERANCE})",
        "n_above": f"count_if(value > upper_fence + {EDGE_TOLERANCE})",
    }
    report = _aggregate_per_column(
        df, columns, count_exprs, _build_column_table(df, columns, fitted_stats, fields)
    )
    return report.fillna(0, list(count_exprs)).select(
        "column_name", "n", *fields, *count_exprs
    )


def describe_shapes(
    df: DataFrame, columns: Sequence[str], multiplier: float
) -> DataFrame:
    """Return the mean, median, upper outlier count, and population skewness and excess kurtosis."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    fitted_stats = {
        name: (median, tukey_fences(q1, q3, multiplier)[1])
        for name, (q1, median, q3) in quartiles.items()
    }
    aggregates = {
        "mean": "avg(value)",
        "upper_outliers": "count_if(value > upper_fence)",
        **_SHAPE_AGGREGATES,
    }
    column_table = _build_column_table(
        df, columns, fitted_stats, ["median", "upper_fence"]
    )
    return _aggregate_per_column(df, columns, aggregates, column_table).selectExpr(
        "column_name",
        "n",
        "mean",
        "median",
        "upper_fence",
        "coalesce(upper_outliers, 0) AS upper_outliers",
        *_SHAPE_AGGREGATES,
        f"""CASE WHEN abs(skewness) > {SEVERE_SKEW} THEN 'severe'
                 WHEN abs(skewness) > {MODERATE_SKEW} THEN 'moderate'
                 ELSE 'low' END AS skew_level""",
    )


def check_normality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run the D'Agostino-Pearson omnibus test. Constant columns and small samples give nulls."""
    sample_size = expr(f"IF(n >= {NORMALITY_MIN_VALUES}, double(n), NULL)")
    scores = _aggregate_per_column(df, columns, _SHAPE_AGGREGATES).withColumn(
        "tested", sample_size
    )
    scores = scores.select(
        "column_name",
        "n",
        skewness_z(F.col("tested"), F.col("skewness")).alias("z_skew"),
        kurtosis_z(F.col("tested"), F.col("kurtosis")).alias("z_kurtosis"),
    )
    return scores.selectExpr(
        "*",
        "z_skew * z_skew + z_kurtosis * z_kurtosis AS k2",
        f"IF(exp(-k2 / 2) < {MIN_P_VALUE}, 0, exp(-k2 / 2)) AS p_value",
        f"p_value < {NORMALITY_ALPHA} AS non_normal",
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count values in `bins` equal-width bins over each column's range, including empty bins.

    The last bin includes the maximum, and a constant column spans its value +/- 0.5.
    """
    melted = melt(df, columns)
    range_records = []
    for index, low, high in (
        melted.groupBy("place").agg(F.min("value"), F.max("value")).collect()
    ):
        margin = 0.5 if low == high else 0.0
        range_records.append((index, columns[index], low - margin, high + margin))
    ranges = create_local_dataframe(
        df.sparkSession,
        range_records,
        "place int, column_name string, low double, high double",
    )
    bin_index = (
        f"floor(try_divide(value - low, high - low) * {bins} + {EDGE_TOLERANCE})"
    )
    counts = (
        melted.join(broadcast(ranges), "place")
        .groupBy("place", *aliased_exprs(bin=f"int(least({bin_index}, {bins - 1}))"))
        .count()
    )
    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    return all_bins.join(counts, ["place", "bin"], "left").selectExpr(
        "column_name",
        "bin",
        f"low + (high - low) * bin / {bins} AS bin_low",
        f"IF(bin = {bins - 1}, high, low + (high - low) * (bin + 1) / {bins}) AS bin_high",
        "coalesce(count, 0) AS n_values",
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], group_col: str, multiplier: float
) -> DataFrame:
    """Estimate quartiles, the 95th percentile and fences per non-null group, and overall as 'all'.

    A single pass builds a sketch per group and column, and these are merged for the overall values.
    """
    sketches_sql = ", ".join(
        f"struct(count({col}) AS n, kll_sketch_agg_double(double({col}), {SKETCH_SIZE}) AS kll)"
        for col in map(quoted, columns)
    )
    exploded_sketches = explode(map_from_arrays(lit(list(columns)), "sketches"))
    probabilities = "array(0.25d, 0.5d, 0.75d, 0.95d)"
    quantiles_sql = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch.kll), {probabilities})"
    fence_offset = f"{double_sql(multiplier)} * (p75 - p25)"
    return (
        df.groupBy(group_col)
        .agg(*aliased_exprs(sketches=f"array({sketches_sql})"))
        .select(group_col, exploded_sketches.alias("column_name", "sketch"))
        .filter("sketch.n > 0")
        .withColumn(
            group_col, expr(f"explode(array_compact(array({group_col}, 'all')))")
        )
        .groupBy(group_col, "column_name")
        .agg(*aliased_exprs(n="sum(sketch.n)", at=quantiles_sql))
        .selectExpr(
            group_col,
            "column_name",
            "n",
            *[f"at[{index}] AS p{pct}" for index, pct in enumerate((25, 50, 75, 95))],
            f"p25 - {fence_offset} AS lower_fence",
            f"p75 + {fence_offset} AS upper_fence",
        )
    )


def _build_column_table(
    df: DataFrame,
    columns: Sequence[str],
    fitted_stats: Mapping[str, Sequence[float]],
    fields: Sequence[str],
) -> DataFrame:
    """Build a lookup table of each column's index, name and fitted statistics (null if missing)."""
    null_stats = [None] * len(fields)
    schema = ", ".join(
        ["place int, column_name string", *[f"{field} double" for field in fields]]
    )
    records = [
        (index, name, *fitted_stats.get(name, null_stats))
        for index, name in enumerate(columns)
    ]
    return create_local_dataframe(df.sparkSession, records, schema)


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    column_table: DataFrame | None = None,
) -> DataFrame:
    """Compute the count `n` and the given SQL aggregates over each column's `value`.

    The aggregates may reference the fitted statistics in `column_table`.
    """
    melted = melt(df, columns)
    if column_table is None:
        column_table = _build_column_table(df, columns, {}, [])
    else:
        melted = melted.join(broadcast(column_table), "place")
    aggregated = melted.groupBy("place").agg(*aliased_exprs(n="count(*)", **aggregates))
    return column_table.join(aggregated, "place", "left").drop("place").fillna(0, ["n"])
