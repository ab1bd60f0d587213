"""Helpers for detecting hot keys (too many rows for one task) from a bounded sample."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadpulse.functions.columns import quoted
from roadpulse.runtime import get_shuffle_partitions

# Hot keys are split into slices small enough for hash partitioning to spread them evenly across
# shuffle tasks, subject to a minimum slice size and a maximum slice count.
SLICE_ROWS_SETTING = "spark.roadpulse.minSliceRows"
MIN_SLICE_ROWS = 25_000
SLICES_PER_TASK = 16
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 100


def sample_for_slicing(rows: DataFrame, row_count: int) -> tuple[DataFrame, int] | None:
    """Return a sample and the number of sampled rows per slice, or None if one slice suffices.

    The sample has at most about SAMPLES_PER_SLICE * MAX_SLICES rows, regardless of table size.
    """
    spark = rows.sparkSession
    max_slices = min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    rows_per_slice = max(min_slice_rows, math.ceil(row_count / max_slices))
    if row_count <= rows_per_slice:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    return rows.sample(samples_per_slice / rows_per_slice, seed=0), samples_per_slice


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL for a null-safe hash used to identify hot keys of any type."""
    return f"xxhash64({', '.join(['0', *map(quoted, keys)])})"
