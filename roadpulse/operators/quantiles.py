"""Exact medians, quantiles and order statistics without a global sort or collect.

Spark's built-in `percentile` holds every distinct value of a column in one task. This module uses
iterative histogram refinement instead. Each pass builds per-partition histograms, merges them in a
small shuffle, and keeps the bins that contain a target rank. The next pass refines only those bins,
until each holds a single distinct value. All columns are processed in the same passes: two or three
are typical, and each additional pass handles about 1,000 times as many rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from roadpulse.functions.columns import double_sql, aliased_exprs, quoted
from roadpulse.runtime import create_local_dataframe

# Values are binned by the leading bits of an order-preserving 64-bit sort key. The first pass uses
# a double's sign, exponent and five mantissa bits; each later pass adds BITS_PER_PASS.
FIRST_PASS_BITS = {"double": 17, "bigint": 10}
BITS_PER_PASS = 10
# Bins with at most this many rows are refined into one bin per distinct value.
RESOLVE_ROWS = 65_536
# Per-task sizing: values sorted per chunk, and columns whose merged histograms are searched.
CHUNK_VALUES = 4_000_000
COLUMNS_PER_TASK = 24

_LEAST_KEY, _GREATEST_KEY = -(2**63), 2**63 - 1
_HISTOGRAM_COLUMNS = ["place", "offset", "bin", "rows", "low", "high"]
_HISTOGRAM = ", ".join(f"{name} long" for name in _HISTOGRAM_COLUMNS)
_BIN_CONTAINS_RANK = "rank >= starts AND rank < starts + rows"

# A key range to search: (rank of its first value, min key, max key, bit shift used for binning).
BinRange = tuple[int, int, int, int]


@dataclass
class OrderStatistics:
    """A column's count of non-missing values and its values at the target ranks."""

    count: int = 0
    at_rank: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float:
        """Return a linearly interpolated quantile of the non-missing values."""
        return _interpolate(self.at_rank.__getitem__, self.count, probability)

    def filled_quantile(
        self, probability: float, fill_value: float, row_count: int
    ) -> float:
        """Return the quantile the column would have after imputation with `fill_value`.

        Imputation shifts the rank of each larger value up by the missing count, so the value at a
        rank is `fill_value` clipped to the observed values at `rank - missing_count` and `rank`.
        """
        missing_count = row_count - self.count

        def value_at(rank: int) -> float:
            lower = (
                self.at_rank[rank - missing_count]
                if rank >= missing_count
                else -math.inf
            )
            upper = self.at_rank[rank] if rank < self.count else math.inf
            return min(max(fill_value, lower), upper)

        return _interpolate(value_at, row_count, probability)


def exact_quantiles(
    rows: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple[float, ...]]:
    """Compute exact, linearly interpolated quantiles, omitting numeric columns with no values."""
    order_stats = compute_order_statistics(rows, names, probabilities)
    return {
        name: tuple(map(stats.quantile, probabilities))
        for name, stats in order_stats.items()
        if stats.count
    }


def exact_medians(rows: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Compute exact medians, omitting numeric columns with no values."""
    return {
        name: median for name, (median,) in exact_quantiles(rows, names, [0.5]).items()
    }


def compute_order_statistics(
    rows: DataFrame,
    names: Sequence[str],
    probabilities: Sequence[float],
    filled_probabilities: Sequence[float] = (),
    count_source_df: DataFrame | None = None,
) -> dict[str, OrderStatistics]:
    """Compute the order statistics that `quantile` and `filled_quantile` need, per numeric column.

    `count_source_df` is an optional DataFrame with the same row count that is cheaper to count.
    """
    if not names:
        return {}
    ranks = [
        f"{round_fn}((n - 1) * {double_sql(p)})"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    if filled_probabilities:
        row_count = (rows if count_source_df is None else count_source_df).count()
        for probability, round_fn in product(
            filled_probabilities, (math.floor, math.ceil)
        ):
            rank = round_fn((row_count - 1) * probability)
            ranks += [f"{rank}L", f"n - {row_count - rank}L"]
    cast_exprs = [
        f"double({quoted(name)}) AS value{col_idx}"
        for col_idx, name in enumerate(names)
    ]
    order_stats = find_values_at_ranks(
        rows.selectExpr(*cast_exprs), f"array({', '.join(ranks)})"
    )
    return dict(zip(names, order_stats, strict=True))


def find_values_at_ranks(df: DataFrame, ranks_sql: str) -> list[OrderStatistics]:
    """Find the values at the given zero-based, ascending ranks in each double or bigint column.

    `ranks_sql` is a SQL expression for an array of ranks. It can reference `place` (the zero-based
    column index) and `n` (the non-missing count). Only bins containing these ranks are collected.
    """
    dtypes = [data_type for _, data_type in df.dtypes]
    full_ranges = {
        col_idx: [(0, _LEAST_KEY, _GREATEST_KEY, 64 - FIRST_PASS_BITS[data_type])]
        for col_idx, data_type in enumerate(dtypes)
    }
    bins_df = _build_histogram(df, full_ranges).selectExpr(
        "*", f"explode({ranks_sql}) AS rank"
    )
    target_bins = bins_df.filter(_BIN_CONTAINS_RANK).collect()

    order_stats = [OrderStatistics() for _ in dtypes]
    for row in target_bins:
        order_stats[row.place].count = row.n
    while True:
        for row in target_bins:
            if row.low == row.high:
                value = (
                    _sort_key_to_double(row.low)
                    if dtypes[row.place] == "double"
                    else row.low
                )
                order_stats[row.place].at_rank[row.rank] = value
        unresolved_bins = {row for row in target_bins if row.low < row.high}
        if not unresolved_bins:
            return order_stats
        target_bins = (
            _refine_histogram(df, unresolved_bins).filter(_BIN_CONTAINS_RANK).collect()
        )


def _build_histogram(
    df: DataFrame, spans: Mapping[int, Collection[BinRange]]
) -> DataFrame:
    """Build a histogram over each column's key ranges in `spans`.

    Each bin has a row count (`rows`), a minimum and maximum key (`low`, `high`), a starting rank
    (`starts`) and the total row count of its key range (`n`).
    """
    names = df.columns
    pruned_df = df.drop(
        *[name for col_idx, name in enumerate(names) if col_idx not in spans]
    )
    partition_clause = "PARTITION BY place, offset"
    return (
        pruned_df.mapInArrow(
            partial(_build_partition_histograms, spans=dict(sorted(spans.items()))),
            _HISTOGRAM,
        )
        .groupBy("place", "offset", "bin")
        .agg(*aliased_exprs(rows="sum(rows)", low="min(low)", high="max(high)"))
        .repartition(math.ceil(len(spans) / COLUMNS_PER_TASK), "place", "offset")
        .selectExpr(
            "*",
            f"offset + sum(rows) OVER ({partition_clause} ORDER BY bin) - rows AS starts",
            f"sum(rows) OVER ({partition_clause}) AS n",
        )
    )


def _refine_histogram(df: DataFrame, target_bins: Collection[Row]) -> DataFrame:
    """Split the target bins into finer bins, repeated for each `rank` sought in the parent bin."""
    spans = defaultdict(set)
    for row in target_bins:
        shift = max((row.high - row.low).bit_length() - BITS_PER_PASS, 0)
        spans[row.place].add(
            (row.starts, row.low, row.high, shift * (row.rows > RESOLVE_ROWS))
        )
    ranks_df = create_local_dataframe(
        df.sparkSession,
        [(row.place, row.starts, row.rank) for row in target_bins],
        "place long, offset long, rank long",
    )
    return (
        _build_histogram(df, spans)
        .drop("n")
        .join(broadcast(ranks_df), ["place", "offset"])
    )


def _build_partition_histograms(
    batches: Iterable[pa.RecordBatch], spans: Mapping[int, Collection[BinRange]]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's histograms, holding only one chunk and the accumulated bins in memory."""
    histograms = {}
    for chunk in _iter_chunks(batches):
        for values, col_idx in zip(chunk.columns, spans, strict=True):
            keys = _to_sort_keys(values.drop_null().to_numpy())
            for offset, low, high, shift in spans[col_idx]:
                span_keys = np.sort(keys[(keys >= low) & (keys <= high)])
                if not span_keys.size:
                    continue
                bins = _merge_bins(
                    span_keys >> shift, np.ones_like(span_keys), span_keys, span_keys
                )
                if (col_idx, offset) in histograms:
                    combined = np.hstack([histograms[col_idx, offset], bins])
                    bins = _merge_bins(
                        *combined[:, np.argsort(combined[0], kind="stable")]
                    )
                histograms[col_idx, offset] = bins
    if histograms:
        arrays = [
            np.stack(np.broadcast_arrays(*span, *bins))
            for span, bins in histograms.items()
        ]
        yield pa.record_batch(list(np.hstack(arrays)), names=_HISTOGRAM_COLUMNS)


def _merge_bins(
    bins: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Merge entries that belong to the same bin. The input must be sorted by bin."""
    starts = np.append(0, np.flatnonzero(bins[1:] != bins[:-1]) + 1)
    reducers = ((np.add, rows), (np.minimum, low), (np.maximum, high))
    return np.stack(
        [bins[starts], *[ufunc.reduceat(values, starts) for ufunc, values in reducers]]
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, value_count = [], 0
    for batch in batches:
        buffer.append(batch)
        value_count += batch.num_rows * batch.num_columns
        if value_count >= CHUNK_VALUES:
            yield pa.Table.from_batches(buffer)
            buffer, value_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_sort_keys(values: np.ndarray) -> np.ndarray:
    if values.dtype == np.int64:
        return values
    return _flip_negative_bits(values[~np.isnan(values)].view(np.int64))


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    """Map the bit patterns of doubles to order-preserving integer keys, or vice versa."""
    return bits ^ ((bits >> 63) & _GREATEST_KEY)


def _interpolate(
    value_at: Callable[[int], float], count: int, probability: float
) -> float:
    rank = (count - 1) * float(probability)
    lower = value_at(math.floor(rank))
    upper = value_at(math.ceil(rank))
    return (
        lower if lower == upper else lower + (upper - lower) * (rank - math.floor(rank))
    )


def _sort_key_to_double(key: int) -> float:
    return _flip_negative_bits(np.array([key], np.int64)).view(np.float64).item()
