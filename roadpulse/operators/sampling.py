"""Previews and fixed-size samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, lit, xxhash64

from roadpulse.functions.columns import aliased_exprs, quoted
from roadpulse.operators.series import TIME_ORDER, PartitionedSeries

# Maximum sample size for which the sampled keys are broadcast when joining back to the input.
MAX_BROADCAST_SAMPLE = 1_000_000
DUPLICATES_PER_TASK = 100_000


def take_first_rows(
    df: DataFrame, count: int = 5, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the first `count` rows by `order_by`, nulls last, numbered from 1 in `place`."""
    sort_cols = [asc_nulls_last(quoted(name)) for name in order_by]
    row_number = F.row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(count).select(row_number.alias("place"), "*")


def sort_by_time(df: DataFrame) -> DataFrame:
    """Sort by timestamp, nulls last, so that output files are in chronological order.

    Without `row_id`, a row hash breaks ties, so rows with the same timestamp can be spread across
    several tasks.
    """
    tiebreaker = (
        col("row_id") if "row_id" in df.columns else xxhash64(*map(quoted, df.columns))
    )
    return df.orderBy(asc_nulls_last("timestamp"), tiebreaker)


def downsample_evenly(series: PartitionedSeries, count: int) -> DataFrame:
    """Downsample one series to at most `count` rows, including the first and last.

    Rows are evenly spaced by `time_index`, their position in the series.
    """
    sample_size = min(count, series.row_count)
    indices = [
        step * (series.row_count - 1) // (sample_size - 1)
        for step in range(1, sample_size)
    ]
    indexed_df = series.numbered("time_index").rows
    return indexed_df.filter(f"time_index IN ({', '.join(map(str, [0, *indices]))})")


def sample_exactly(df: DataFrame, size: int, key: str, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or all rows if there are fewer.

    Rows with the same non-null `key` must be exact duplicates, and each is sampled individually.
    The result is deterministic for a given seed, regardless of input order or partitioning.
    """
    row_count = df.count()
    if row_count <= size:
        return df
    candidates_df = _enumerate_duplicates(df, key).withColumn(
        "_draw", xxhash64(lit(seed), quoted(key), "_copy")
    )
    # Select the smallest hashes. A cutoff twelve standard deviations above their expected range
    # prunes nearly all other candidates early; the probability of leaving too few is below 1e-30.
    fraction = min((size + 12 * math.sqrt(size) + 144) / row_count, 1.0)
    cutoff = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    keys_df = (
        candidates_df.filter(col("_draw") <= cutoff)
        .orderBy("_draw", quoted(key))
        .limit(size)
    )
    counts_df = keys_df.groupBy(quoted(key)).agg(*aliased_exprs(_wins="int(count(*))"))
    distinct_df = df.join(
        broadcast(counts_df) if size <= MAX_BROADCAST_SAMPLE else counts_df, key
    ).distinct()
    sample_df = distinct_df.withColumn("_win", expr("explode(array_repeat(0, _wins))"))
    return sample_df.selectExpr(*map(quoted, df.columns))


def _enumerate_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the key and a `_copy` number for each row, splitting hot keys across tasks."""
    return (
        df.groupBy(quoted(key))
        .agg(*aliased_exprs(_copies="count(*)"))
        .withColumn(
            "_from", expr(f"explode(sequence(1L, _copies, {DUPLICATES_PER_TASK}))")
        )
        .repartition(quoted(key), "_from")
        .selectExpr(
            quoted(key),
            f"explode(sequence(_from, least(_from + {DUPLICATES_PER_TASK - 1}, _copies))) AS _copy",
        )
    )
