"""Duplicate detection and removal. Comparisons are null-safe and strings must match exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from roadpulse.functions.columns import aliased_exprs, quoted
from roadpulse.operators.selection import drop_null_rows, columns_except
from roadpulse.operators.series import PartitionedSeries, running_min

OCCURRENCE_COUNT_COL = "_copies"


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except `row_id`, keeping the lowest `row_id`."""
    if "row_id" not in df.columns:
        return df.distinct()
    group_cols = map(quoted, columns_except(df, ["row_id"]))
    deduped_df = df.groupBy(*group_cols).agg(*aliased_exprs(row_id="min(row_id)"))
    return deduped_df.selectExpr(*map(quoted, df.columns))


def count_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row, ignoring `row_id`, with its occurrence count in `_copies`."""
    group_cols = map(quoted, columns_except(df, ["row_id"]))
    return df.groupBy(*group_cols).agg(count("*").alias(OCCURRENCE_COUNT_COL))


def add_first_occurrence_key(
    df: DataFrame, group_cols: Sequence[str], key: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the minimum `key` among rows with the same `group_cols` values."""
    return (
        PartitionedSeries.of(df, group_cols, [key])
        .running({output_col: running_min(quoted(key))})
        .rows
    )


def deduplicate_by_timestamp(readings: DataFrame) -> PartitionedSeries:
    """Return a series per user, deduplicated by timestamp and keeping the lowest `row_id`.

    Readings with a null `user_id` or `timestamp` are dropped.
    """
    valid_df = drop_null_rows(readings, "user_id", "timestamp")
    value_cols = columns_except(valid_df, ["user_id", "timestamp"])
    deduped_df = valid_df.groupBy("user_id", "timestamp").agg(
        *aliased_exprs(
            **{name: f"min_by({quoted(name)}, row_id)" for name in value_cols}
        )
    )
    return PartitionedSeries.of(deduped_df, order_by=["timestamp"], planned_on=valid_df)
