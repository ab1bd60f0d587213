"""A Parquet table written incrementally in numbered batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    to_date,
    unix_date,
)
from pyspark.sql.types import StructType

from roadpulse.functions.columns import aliased_exprs
from roadpulse.operators.joins import is_broadcastable
from roadpulse.operators.selection import conform_to_schema, union_tables
from roadpulse.runtime import (
    glob_paths,
    path_exists,
    remove_dir,
    create_local_dataframe,
)
from roadpulse.sources.tables import Output

# Compaction fan-in: the number of batches or segments merged into one segment of the next level.
FOLD_PARTS = 16
COMPACTION_LEVELS = 6

_MAX_TIMESTAMP_SQL = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"
# Override cluster defaults so each batch overwrites its whole directory and writes _SUCCESS.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and storage layout of a table maintained by a job.

    If `key` is set, writes are upserts on that key. If `time_column` is set, rows are clustered
    by day and user, so a batch scans only the days and users it affects.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    time_column: str | None = None


@dataclass(frozen=True)
class ScanRange:
    """A range of user IDs and epoch days to scan, optionally restricted to specific days."""

    first_user: int | None
    last_user: int | None
    first_day: int = -(2**31)
    last_day: int = 2**31 - 1
    days: frozenset[int] | None = None

    @classmethod
    def of(cls, rows: DataFrame, day: Column) -> ScanRange:
        """Return the range covering `rows`. Collects only user ID bounds and distinct days."""
        *user_bounds, days = rows.select(
            F.min("user_id"), F.max("user_id"), collect_set(day)
        ).first()
        return cls(
            *user_bounds, min(days, default=0), max(days, default=0), frozenset(days)
        )

    def onwards(self, lookback_days: int = 0) -> ScanRange:
        """Return an open-ended range for the same users, starting `lookback_days` earlier."""
        return ScanRange(
            self.first_user, self.last_user, self.first_day - lookback_days
        )

    def has_day(self, day: int) -> bool:
        """Return whether the range includes the given epoch day."""
        return self.first_day <= day <= self.last_day and (
            self.days is None or day in self.days
        )

    def condition(self) -> Column:
        """Return the range as a predicate that can be pushed down to the Parquet reader."""
        day, user = col("day"), col("user_id")
        in_day_set = lit(True) if self.days is None else day.isin(sorted(self.days))
        in_user_range = user.between(self.first_user, self.last_user)
        return in_user_range & day.between(self.first_day, self.last_day) & in_day_set


def to_epoch_day(time_column: str) -> Column:
    """Convert a date or timestamp column to days since the Unix epoch."""
    return unix_date(to_date(time_column))


class BatchTable:
    """A table in a job's output directory, stored as one directory of changes per batch.

    Writes are idempotent, so a job can safely stop at any point: a batch reads the snapshot that
    precedes it and overwrites its own directory, which becomes visible only once committed.
    Other sessions can `read` the table while the job runs.

    Batch IDs are consecutive from 0, and older batches are compacted into segments. Reads locate
    directories by batch ID, without a listing, and need fewer than FOLD_PARTS per level.
    """

    def __init__(self, output: Output, spec: TableSpec) -> None:
        self.spark = output.spark
        self.path = output.path(spec.name)
        self.layout = spec
        self.schema = StructType.fromDDL(spec.schema)
        self.columns = self.schema.names
        self._written: set[range] = set()

    def write(
        self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Write a batch that appends or upserts `rows` and deletes the `removed` rows."""
        change_dfs = [
            conform_to_schema(rows, self.schema).withColumn("removed", lit(False))
        ]
        if removed is not None:
            change_dfs.append(
                conform_to_schema(removed, self.schema).withColumn("removed", lit(True))
            )
        changes = union_tables(change_dfs).withColumn(
            "written_in", lit(batch_id).cast("long")
        )
        if time_column := self.layout.time_column:
            changes = changes.withColumn("day", to_epoch_day(time_column))
            changes = changes.sortWithinPartitions("day", "user_id", time_column)
        self._save(changes, range(batch_id, batch_id + 1))
        if batch_id and batch_id % FOLD_PARTS == 0:
            self._fold(batch_id)

    def read(
        self,
        before: int | None = None,
        scan_range: ScanRange | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch `before`.

        The optional `scan_range` and `prefilter` apply before rows are deduplicated by key, so
        they must retain a key's latest version whenever they retain an earlier one.
        """
        parts = self._parts(before)
        rows = prefilter(self._load(parts, scan_range))
        current = self._latest(rows) if len(parts) > 1 else rows
        return current.filter("NOT removed").select(*self.columns)

    def read_near(
        self,
        rows: DataFrame,
        time_column: str,
        before: int,
        earlier: int = 0,
        later: int | None = 0,
    ) -> DataFrame:
        """Read the snapshot preceding batch `before`, pruned to time ranges around `rows`.

        The result includes at least the same user's rows from `earlier` seconds before each
        `time_column` value to `later` seconds after it. `later=None` removes the upper bound.
        """
        if before == 0:
            return self.read(before)
        since = f"{time_column} - INTERVAL {earlier} SECONDS"
        until = (
            _MAX_TIMESTAMP_SQL
            if later is None
            else f"{time_column} + INTERVAL {later} SECONDS"
        )
        days = sequence(
            to_epoch_day("since"), to_epoch_day("since" if later is None else "until")
        )
        intervals = rows.select("user_id", *aliased_exprs(since=since, until=until))
        intervals = intervals.withColumn("day", explode(days))
        scan_range = ScanRange.of(intervals, col("day"))

        join_keys = ["user_id"] if later is None else ["user_id", "day"]
        bounds = intervals.groupBy(*join_keys).agg(
            *aliased_exprs(since="min(since)", until="max(until)")
        )
        bounds = bounds.hint("broadcast" if is_broadcastable(bounds) else "merge")
        in_bounds = col(self.layout.time_column).between(col("since"), col("until"))
        return self.read(
            before,
            scan_range.onwards() if later is None else scan_range,
            lambda stored: stored.join(bounds, join_keys).filter(in_bounds),
        )

    def _fold(self, before: int) -> None:
        """Compact earlier batches into a segment, excluding `before` as it may still be retried.

        Superseded directories are deleted one compaction later, so active readers can finish, and
        only if this run wrote them. Those from earlier runs are never read or listed again.
        """
        size = max(size for size in self._sizes() if before % size == 0)
        segment = range(before - size, before)
        active_parts = self._parts(before)
        if segment in active_parts:
            return
        rows = self._latest(
            self._load([part for part in active_parts if part.start in segment])
        )
        if segment.start == 0:
            rows = rows.filter("NOT removed")
        if time_column := self.layout.time_column:
            by_day = rows.withColumn("on", col("day")).orderBy(
                "on", "user_id", time_column
            )
            self._save(by_day, segment, ["on"])
        else:
            self._save(rows.hint("rebalance"), segment)
        for part in [
            inactive
            for inactive in self._written - set(active_parts)
            if inactive.stop < before
        ]:
            remove_dir(self.spark, self._folder(part))
            self._written.remove(part)

    def _parts(self, before: int | None) -> list[range]:
        """Return the fewest committed ranges covering all batches, or those preceding `before`."""
        parts, start = [], 0
        while before is None or start < before:
            aligned = (
                range(start, start + size)
                for size in self._sizes()
                if start % size == 0
            )
            candidates = (
                part for part in aligned if before is None or part.stop <= before
            )
            part = next(filter(self._is_complete, candidates), None)
            if part is None and before is None:
                break
            if part is None:
                raise FileNotFoundError(f"{self.path} lacks batch {start}")
            parts.append(part)
            start = part.stop
        return parts

    def _latest(self, rows: DataFrame) -> DataFrame:
        if not self.layout.key:
            return rows
        newest_first = Window.partitionBy(*self.layout.key).orderBy(desc("written_in"))
        ranked = rows.withColumn("age", row_number().over(newest_first))
        return ranked.filter("age = 1").drop("age")

    def _load(
        self, parts: list[range], scan_range: ScanRange | None = None
    ) -> DataFrame:
        paths = []
        for part in parts:
            if scan_range and len(part) > 1:
                day_paths = glob_paths(self.spark, f"{self._folder(part)}/on=*")
                paths += [
                    path
                    for path in day_paths
                    if scan_range.has_day(int(path.rpartition("=")[2]))
                ]
            else:
                paths.append(self._folder(part))
        schema = f"{self.layout.schema}, removed boolean, written_in long, day int"
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        rows = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return rows.filter(scan_range.condition()) if scan_range else rows

    def _save(
        self, rows: DataFrame, part: range, partition_by: list[str] | None = None
    ) -> None:
        rows.write.options(**_WRITE_OPTIONS).parquet(
            self._folder(part), "overwrite", partition_by
        )
        self._written.add(part)

    def _is_complete(self, part: range) -> bool:
        return path_exists(self.spark, f"{self._folder(part)}/_SUCCESS")

    def _folder(self, part: range) -> str:
        name = (
            f"segments/{part[0]}-{part[-1]}"
            if len(part) > 1
            else f"changes/batch={part[0]}"
        )
        return f"{self.path}/{name}"

    @staticmethod
    def _sizes() -> list[int]:
        return [FOLD_PARTS**level for level in reversed(range(COMPACTION_LEVELS))]
