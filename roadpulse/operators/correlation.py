"""Pearson correlations over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from roadpulse.functions.columns import quoted
from roadpulse.functions.statistics import pearson
from roadpulse.operators.selection import LABEL, to_double_array, drop_null_rows, melt
from roadpulse.runtime import create_local_dataframe


def correlate_with_label(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return each feature's `n_pairs`, signed correlation `r` with the label, and rank by `|r|`."""
    pairs = melt(
        drop_null_rows(df, label), columns, expr(f"double({quoted(label)}) AS other")
    )
    index_df = create_local_dataframe(
        df.sparkSession, enumerate(columns), "place int, feature string"
    )
    rank_window = Window.orderBy(F.abs("r").desc_nulls_last(), "feature")
    return _correlate(pairs, index_df, ["place"]).select(
        "feature", "n_pairs", "r", row_number().over(rank_window).alias("feature_rank")
    )


def most_correlated(
    df: DataFrame, columns: Sequence[str], top_n: int, label: str = LABEL
) -> list[Row]:
    """Return the `top_n` features most correlated with the label, in rank order.

    Each row has `feature`, `feature_rank` and `r`. If the label column is missing, the first
    `top_n` features are returned instead.
    """
    if label not in df.columns:
        first_features = enumerate(columns[:top_n], start=1)
        return [
            Row(feature=name, feature_rank=rank, r=None)
            for rank, name in first_features
        ]
    ranked = correlate_with_label(df, columns, label).select(
        "feature", "feature_rank", "r"
    )
    return ranked.orderBy("feature_rank").limit(top_n).collect()


def correlate_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the strict lower triangle of the correlation matrix, with 1-based column positions."""
    pairs = (
        df.select(to_double_array(columns).alias("all_values"))
        .selectExpr("all_values", "posexplode(all_values) AS (a, value)")
        .filter("value IS NOT NULL")
        .selectExpr("a", "value", "posexplode(slice(all_values, 1, a)) AS (b, other)")
        .filter("other IS NOT NULL")
    )
    index_df = create_local_dataframe(
        df.sparkSession,
        [(a, b, columns[a], columns[b]) for a in range(len(columns)) for b in range(a)],
        "a int, b int, column_a string, column_b string",
    )
    return _correlate(pairs, index_df, ["a", "b"]).selectExpr(
        "column_a", "column_b", "a + 1 AS place_a", "b + 1 AS place_b", "n_pairs", "r"
    )


def _correlate(pairs: DataFrame, index_df: DataFrame, keys: list[str]) -> DataFrame:
    correlations = pairs.groupBy(*keys).agg(
        count("*").alias("n_pairs"), pearson(col("value"), col("other")).alias("r")
    )
    return index_df.join(correlations, keys, "left").fillna(0, ["n_pairs"])
