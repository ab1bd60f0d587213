"""Data quality scoring from 0 to 100, based on completeness, uniqueness and variance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from roadpulse.functions.columns import aliased_exprs, quoted
from roadpulse.operators.repeats import OCCURRENCE_COUNT_COL, count_occurrences
from roadpulse.operators.selection import (
    melt,
    numeric_columns,
    columns_except,
    union_tables,
)

# Score component weights, and the mean variance at which the variance component is maximal.
COMPLETENESS_WEIGHT = 40
UNIQUENESS_WEIGHT = 30
VARIANCE_WEIGHT = 30
FULL_SCORE_VARIANCE = 10

# Minimum score for each grade; anything lower is graded 'poor'.
GOOD_SCORE_THRESHOLD = 80
FAIR_SCORE_THRESHOLD = 60

# Below this score, recommend imputation or deduplication if the matching ratio is exceeded.
RECOMMENDATION_SCORE_THRESHOLD = 70
MISSING_RATIO_THRESHOLD = 0.1
DUPLICATE_RATIO_THRESHOLD = 0.05


def score_quality(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score the whole table, or each group, on all columns except `row_id` and the grouping keys.

    The variance component uses the mean sample variance of the numeric columns. An empty table has
    no score.
    """
    excluded_cols = ["row_id", *by]
    scored_cols = columns_except(df, excluded_cols)
    null_count_sql = " + ".join(f"int({quoted(name)} IS NULL)" for name in scored_cols)
    counts_df = (
        count_occurrences(df)
        .groupBy(*by)
        .agg(
            *aliased_exprs(
                samples=f"sum({OCCURRENCE_COUNT_COL})",
                distinct_rows="count(*)",
                null_cells=f"sum({OCCURRENCE_COUNT_COL} * ({null_count_sql}))",
            )
        )
    )
    variances_df = (
        melt(df, numeric_columns(df, excluded_cols), *by)
        .groupBy(*by, "place")
        .agg(*aliased_exprs(variance="var_samp(value)"))
    )
    metric_exprs = aliased_exprs(
        samples="coalesce(sum(samples), 0)",
        features=f"bigint({len(scored_cols)})",
        missing_ratio=f"sum(null_cells) / (sum(samples) * {len(scored_cols)})",
        duplicate_ratio="(sum(samples) - sum(distinct_rows)) / sum(samples)",
        mean_variance="coalesce(avg(variance), 0)",
    )
    score_sql = (
        f"{COMPLETENESS_WEIGHT} * (1 - missing_ratio) + {UNIQUENESS_WEIGHT} * (1 - duplicate_ratio)"
        f" + {VARIANCE_WEIGHT} * least(mean_variance / {FULL_SCORE_VARIANCE}, 1)"
    )
    metrics_df = union_tables([counts_df, variances_df]).groupBy(*by).agg(*metric_exprs)
    return metrics_df.withColumn("quality_score", expr(score_sql))


def grade_quality_score(score: Column) -> Column:
    """Grade a quality score as 'good', 'fair' or 'poor'."""
    grade = when(score >= GOOD_SCORE_THRESHOLD, "good").when(
        score >= FAIR_SCORE_THRESHOLD, "fair"
    )
    return grade.when(score.isNotNull(), "poor")


def add_recommendations(scores_df: DataFrame) -> DataFrame:
    """Add `needs_filling` and `needs_deduplication` to the result of `score_quality`."""
    is_low_score = f"quality_score < {RECOMMENDATION_SCORE_THRESHOLD}"
    recommendations = aliased_exprs(
        needs_filling=f"({is_low_score} AND missing_ratio > {MISSING_RATIO_THRESHOLD}) IS TRUE",
        needs_deduplication=f"({is_low_score} AND duplicate_ratio > {DUPLICATE_RATIO_THRESHOLD}) IS TRUE",
    )
    return scores_df.select("*", *recommendations)
