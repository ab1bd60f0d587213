"""Window computations that stay parallel when the partition key is skewed.

A plain window sends each series (usually one user's readings) to a single task.
`PartitionedSeries` uses a small sample to range-partition each hot series (one too long for a
single task) into slices. Windows then run per slice and are made exact in one of two ways:

- For a window of n rows, each slice gets copies of the n adjacent rows. These overlap rows are
  dropped afterwards.
- A running aggregate is combined with the prefix aggregate over all preceding slices.

The sample only affects load balancing; results do not depend on the slice boundaries. A table
without hot series uses a plain window and a single shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_first,
    explode,
    from_json,
    get,
    lag,
    last,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from roadpulse.functions.columns import column, quoted
from roadpulse.operators.skew import key_hash_sql, sample_for_slicing
from roadpulse.runtime import (
    get_broadcast_threshold,
    checkpoint,
    get_shuffle_partitions,
)

BY_USER = ("user_id",)
TIME_ORDER = ("timestamp", "row_id")

# Target (min, max) rows per task when each row is widened to hundreds of columns.
WIDE_TASK_ROW_BOUNDS = (2_000, 500_000)

# Flags rows copied from neighbouring slices only to complete window frames.
OVERLAP_FLAG_COL = "_borrowed"

_LONG_SERIES_FLAG_COL = "_in_long_series"
_SLICE_COL = "_slice"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression `value` from a series' start through the current row.

    The other fields are SQL templates: `accumulate` is the window function, `summarise` aggregates
    a whole slice, and `combine` merges a slice's local result with its prefix aggregate.
    """

    value: str
    accumulate: str
    summarise: str
    combine: str


def running_sum(value: str) -> RunningAggregate:
    """Define a cumulative sum. `value` must never be null."""
    return RunningAggregate(
        value, "sum({value})", "sum({value})", "{own} + coalesce({past}, 0)"
    )


def running_max(value: str) -> RunningAggregate:
    """Define a cumulative maximum."""
    return RunningAggregate(
        value, "max({value})", "max({value})", "greatest({own}, {past})"
    )


def running_min(value: str) -> RunningAggregate:
    """Define a cumulative minimum."""
    return RunningAggregate(
        value, "min({value})", "min({value})", "least({own}, {past})"
    )


def last_non_null(value: str) -> RunningAggregate:
    """Define a forward fill: the latest non-null value, with unbounded lookback."""
    latest_sql = "max_by({value}, IF(({value}) IS NULL, NULL, {position}))"
    return RunningAggregate(
        value, "last({value}, true)", latest_sql, "coalesce({own}, {past})"
    )


def get_partition_and_order_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the default partition and ordering columns that are present in `df`."""
    columns = set(df.columns)
    return [n for n in BY_USER if n in columns], [n for n in TIME_ORDER if n in columns]


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Limit the window frame to the last `num_rows` rows, including the current row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


@dataclass(frozen=True)
class PartitionedSeries:
    """A DataFrame partitioned into one ordered series per `by` key.

    Create instances with `PartitionedSeries.of`.
    """

    sliced_rows: DataFrame
    by: tuple[str, ...]
    order_by: tuple[str, ...]
    row_count: int
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str] = BY_USER,
        order_by: Sequence[str] = TIME_ORDER,
        planned_on: DataFrame | None = None,
    ) -> PartitionedSeries:
        """Plan the partitioning of `df`. An empty `by` treats the whole table as one series.

        Ordering is ascending with nulls last, and `order_by` should end in a unique column.
        Planning counts and samples `df`. If it is expensive to compute, checkpoint it first, or
        pass a cheaper DataFrame with a similar distribution as `planned_on`.
        """
        planning_df = df if planned_on is None else planned_on
        series = cls(df, tuple(by), tuple(order_by), planning_df.count(), is_cut=False)
        hot_key_hashes, boundaries = series._find_cuts(planning_df)
        return series._cut(hot_key_hashes, boundaries) if boundaries else series

    @property
    def rows(self) -> DataFrame:
        """The current result, without the internal slicing columns."""
        return self.sliced_rows.drop(_LONG_SERIES_FLAG_COL, _SLICE_COL)

    def stored(self) -> PartitionedSeries:
        """Checkpoint the rows of hot series so that downstream steps do not recompute them.

        Worthwhile before two or more steps, after pruning to the columns they need.
        """
        if not self.is_cut:
            return self
        # A literal flag lets Spark prune this branch's input scan when filtering for hot series.
        unsliced_df = self.sliced_rows.filter(~col(_LONG_SERIES_FLAG_COL)).withColumn(
            _LONG_SERIES_FLAG_COL, lit(False)
        )
        return replace(
            self,
            sliced_rows=unsliced_df.union(
                checkpoint(self.sliced_rows.filter(_LONG_SERIES_FLAG_COL))
            ),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> PartitionedSeries:
        """Add columns or filter rows between two window steps, which then share one shuffle."""
        return replace(self, sliced_rows=func(self.sliced_rows))

    def then_by(self, column_name: str) -> PartitionedSeries:
        """Append a tie-breaker column to the ordering. Tied rows always share a slice."""
        return replace(self, order_by=(*self.order_by, column_name))

    def windowed(
        self,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int,
        after: int = 0,
        wide: bool = False,
    ) -> PartitionedSeries:
        """Apply `func(df, window)`, which adds columns using window functions.

        A result may depend on at most `before` preceding and `after` following rows; for chained
        windows, sum their offsets. Set `wide` if `func` adds a large number of columns: tasks are
        then sized by row count rather than by their small input size in bytes.
        """
        return self.overlapping(func, before, after, wide).trimmed()

    def overlapping(
        self,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int,
        after: int = 0,
        wide: bool = False,
    ) -> PartitionedSeries:
        """Like `windowed`, but keep rows flagged by `OVERLAP_FLAG_COL` until `trimmed` is called."""
        df = self.sliced_rows
        if self.is_cut:
            df = df.withColumn(OVERLAP_FLAG_COL, lit(False))
            for overlap_size, direction in ((before, 1), (after, -1)):
                if overlap_size:
                    df = df.unionByName(self._lent_rows(overlap_size, direction))
        if wide and self._partition:
            df = df.repartition(self._wide_tasks(), *self._partition)
        return replace(self, sliced_rows=func(df, self._window()))

    def trimmed(self) -> PartitionedSeries:
        """Drop the overlap rows copied from neighbouring slices."""
        if not self.is_cut:
            return self
        return self.transform(
            lambda df: df.filter(~col(OVERLAP_FLAG_COL)).drop(OVERLAP_FLAG_COL)
        )

    def only_cut(self) -> PartitionedSeries:
        """Keep only the hot series, which have been split into slices."""
        return self.transform(
            lambda df: df.filter(_LONG_SERIES_FLAG_COL if self.is_cut else "false")
        )

    def with_previous(self, *columns: str) -> PartitionedSeries:
        """Add `previous_<name>`, the value lagged by one row, for each of the given columns."""

        def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {f"previous_{name}": lag(column(name)).over(window) for name in columns}
            )

        return self.windowed(add_lags, before=1)

    def running(
        self, aggregates: Mapping[str, RunningAggregate], include_current: bool = True
    ) -> PartitionedSeries:
        """Add one column per running aggregate, optionally excluding the current row."""
        if not aggregates:
            return self
        order_exprs = [f"{quoted(name)} NULLS LAST" for name in self.order_by]
        over_clause = _window_sql(
            self._partition,
            order_exprs,
            "CURRENT ROW" if include_current else "1 PRECEDING",
        )
        df = self.sliced_rows.withColumns(
            {
                name: F.expr(f"{agg.accumulate.format(value=agg.value)} {over_clause}")
                for name, agg in aggregates.items()
            }
        )
        prefix_df = (
            _broadcast_if_small(self._earlier_slices(list(aggregates.values())))
            if self.is_cut
            else None
        )
        return replace(self, sliced_rows=df).continued(aggregates, prefix_df)

    def past(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame | None:
        """Return the checkpointed prefix aggregates for each slice, or None if there are none."""
        if not (self.is_cut and aggregates):
            return None
        return _broadcast_if_small(
            checkpoint(self._earlier_slices(list(aggregates.values())))
        )

    def continued(
        self, aggregates: Mapping[str, RunningAggregate], prefix_df: DataFrame | None
    ) -> PartitionedSeries:
        """Merge each slice's prefix aggregates into the per-slice aggregate columns present."""
        if prefix_df is None:
            return self
        df = self.sliced_rows
        combined_df = df.join(
            prefix_df, struct(*self._partition) == col("_of"), "left"
        ).withColumns(
            {
                name: F.expr(
                    agg.combine.format(own=quoted(name), past=f"_past.col{index}")
                )
                for index, (name, agg) in enumerate(aggregates.items(), start=1)
                if name in df.columns
            }
        )
        return replace(self, sliced_rows=combined_df.drop("_of", "_past"))

    def numbered(self, output_col: str, start: int = 0) -> PartitionedSeries:
        """Add a 64-bit row number within each series, counting from `start`."""
        counted = self.running({output_col: running_sum("1")})
        return counted.transform(
            lambda df: df.withColumn(output_col, column(output_col) + (start - 1))
        )

    @property
    def _keys(self) -> list[str]:
        return [quoted(name) for name in self.by]

    @property
    def _partition(self) -> list[str]:
        return (
            [*self._keys, _LONG_SERIES_FLAG_COL, _SLICE_COL]
            if self.is_cut
            else self._keys
        )

    def _order(self, direction: int = 1) -> list[Column]:
        sort_func = asc_nulls_last if direction > 0 else desc_nulls_first
        return [sort_func(quoted(name)) for name in self.order_by]

    def _window(self, direction: int = 1) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self._order(direction))

    def _position(self) -> str:
        """Return SQL for a struct sort key: series keys, then ordering columns with nulls last."""
        exprs = self._keys
        for name in map(quoted, self.order_by):
            exprs += [f"{name} IS NULL", name]
        fields = ", ".join(f"{expr} AS p{index}" for index, expr in enumerate(exprs))
        return f"struct({fields})"

    def _wide_tasks(self) -> int:
        min_rows, max_rows = WIDE_TASK_ROW_BOUNDS
        spark = self.sliced_rows.sparkSession
        min_tasks = min(
            spark.sparkContext.defaultParallelism, self.row_count // min_rows
        )
        return max(
            min_tasks,
            min(self.row_count // max_rows + 1, get_shuffle_partitions(spark)),
        )

    def _find_cuts(self, planning_df: DataFrame) -> tuple[list[int], list[str]]:
        """Return the hot key hashes and the sorted, JSON-encoded slice boundaries."""
        sample_result = sample_for_slicing(planning_df, self.row_count)
        if sample_result is None:
            return [], []
        sample_df, samples_per_slice = sample_result
        boundaries_df = (
            sample_df.selectExpr(
                f"{key_hash_sql(self.by)} AS series", f"{self._position()} AS position"
            )
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY series ORDER BY position) AS place",
            )
            .filter(f"place % {samples_per_slice} = 0")
            .withColumn("text", to_json("position", _MICROSECOND_TIMESTAMP_OPTIONS))
        )
        sorted_boundaries_sql = "sort_array(collect_list(struct(position, text))).text"
        return tuple(
            boundaries_df.selectExpr(
                "collect_set(series)", sorted_boundaries_sql
            ).first()
        )

    def _cut(
        self, hot_key_hashes: Sequence[int], boundaries: Sequence[str]
    ) -> PartitionedSeries:
        """Flag the rows of hot series and assign each a slice index.

        The index is the number of boundaries at or before the row. It is found by binary search,
        unrolled into one projection per level so that Spark can generate code for it. Each level
        embeds only the boundaries it can compare against.
        """
        is_hot_sql = f"{key_hash_sql(self.by)} IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes)})"
        df = self.sliced_rows.selectExpr(
            "*",
            f"{is_hot_sql} AS {_LONG_SERIES_FLAG_COL}",
            f"0 AS {_SLICE_COL}",
            f"{self._position()} AS _position",
        )
        boundaries_type = ArrayType(df.schema["_position"].dataType)
        is_hot = col(_LONG_SERIES_FLAG_COL)
        slice_index = col(_SLICE_COL)
        sort_key = col("_position")
        lower_half = F.expr(f"2 * {_SLICE_COL}")
        upper_half = F.expr(f"2 * {_SLICE_COL} + 1")
        for level in reversed(range(len(boundaries).bit_length())):
            midpoints = ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)])
            midpoint = get(
                from_json(
                    lit(f"[{midpoints}]"),
                    boundaries_type,
                    _MICROSECOND_TIMESTAMP_OPTIONS,
                ),
                slice_index,
            )
            in_upper_half = is_hot & (midpoint <= sort_key)
            df = df.withColumn(
                _SLICE_COL, when(in_upper_half, upper_half).otherwise(lower_half)
            )
        # Optimizer barrier: exploding a one-element array changes no value, but stops Catalyst from
        # inlining the levels for a later join or filter, which would take exponential time.
        sliced_df = df.drop("_position").withColumn(
            _SLICE_COL, explode(array(slice_index))
        )
        return replace(self, sliced_rows=sliced_df, is_cut=True)

    def _lent_rows(self, overlap_size: int, direction: int) -> DataFrame:
        """Replicate each slice's boundary rows to the following (1) or preceding (-1) slices.

        Spark selects each slice's `overlap_size` boundary rows before the shuffle, keeping it
        small. A row is copied to every slice up to the one holding the `overlap_size`-th boundary
        row beyond it, which handles slices smaller than the overlap.
        """
        slice_index = col(_SLICE_COL)
        boundary_rows_df = (
            self.sliced_rows.filter(_LONG_SERIES_FLAG_COL)
            .withColumn("_depth", row_number().over(self._window(-direction)))
            .filter(col("_depth") <= overlap_size)
        )
        series_window = Window.partitionBy(*self._keys).orderBy(*self._order(direction))
        last_target_slice = last(slice_index).over(
            series_window.rowsBetween(Window.currentRow, overlap_size)
        )
        return (
            boundary_rows_df.withColumn("_farthest", last_target_slice)
            .filter(f"NOT _farthest <=> {_SLICE_COL}")
            .withColumn(
                _SLICE_COL, explode(sequence(slice_index + direction, "_farthest"))
            )
            .withColumn(OVERLAP_FLAG_COL, lit(True))
            .drop("_depth", "_farthest")
        )

    def _earlier_slices(self, aggregates: Sequence[RunningAggregate]) -> DataFrame:
        """Return each slice's key (`_of`) and prefix aggregates (`_past`) within its series."""
        over_clause = _window_sql(self._keys, [_SLICE_COL], "1 PRECEDING")
        summary_exprs, prefix_exprs = [], []
        for index, agg in enumerate(aggregates):
            summary_sql = agg.summarise.format(value=agg.value, position="_position")
            summary_exprs.append(F.expr(f"{summary_sql} AS _summary{index}"))
            prefix_exprs.append(
                f"{agg.accumulate.format(value=f'_summary{index}')} {over_clause}"
            )
        return (
            self.sliced_rows.filter(_LONG_SERIES_FLAG_COL)
            .withColumn("_position", F.expr(self._position()))
            .groupBy(*self._partition)
            .agg(*summary_exprs)
            .selectExpr(
                f"struct({', '.join(self._partition)}) AS _of",
                f"struct({', '.join(prefix_exprs)}) AS _past",
            )
        )


def _broadcast_if_small(per_slice_df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame with one row per slice if it is small enough.

    The number of slices is capped, but variable-length columns can be arbitrarily large.
    """
    if not re.search("string|binary|array|map", per_slice_df.schema.simpleString()):
        return broadcast(per_slice_df)
    checkpointed_df = checkpoint(per_slice_df)
    size_bytes = (
        checkpointed_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
        or 0
    )
    return checkpointed_df.hint(
        "broadcast"
        if size_bytes <= get_broadcast_threshold(per_slice_df.sparkSession)
        else "merge"
    )


def _window_sql(
    partition_exprs: Sequence[str], order_exprs: Sequence[str], frame_end: str
) -> str:
    """Build an OVER clause whose frame runs from the start of the partition to `frame_end`."""
    partition_by = (
        f"PARTITION BY {', '.join(partition_exprs)} " if partition_exprs else ""
    )
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"OVER ({partition_by}ORDER BY {', '.join(order_exprs)} {frame})"
