"""Incremental recomputation of risk scores when readings arrive out of order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, to_date

from roadpulse.functions.columns import aliased_exprs
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.scoring import score_feed
from roadpulse.operators.selection import drop_null_rows, union_tables
from roadpulse.runtime import run_concurrently, staged
from roadpulse.settings import FeatureSettings
from roadpulse.sources.tables import Output
from roadpulse.streaming.batch_table import (
    BatchTable,
    ScanRange,
    TableSpec,
    to_epoch_day,
)

# Daily counts older than this are read only for users with too few recent readings.
RECENT_DAYS = 14

_USER_DAY_KEY = ["user_id", "drive_date"]
_READINGS = TableSpec(
    "history/readings",
    "row_id long, user_id long, timestamp timestamp_ntz, drive_date date, speed_kmh double, "
    "speed_limit long, gyro_x double, gyro_y double, gyro_z double",
    time_column="timestamp",
)
_DAY_COUNTS = TableSpec(
    "history/days",
    "user_id long, drive_date date, rows long",
    tuple(_USER_DAY_KEY),
    "drive_date",
)


class ScoreHistory:
    """Stores the scoring inputs of all ingested readings, plus daily reading counts per user.

    A new reading changes the scores of the next 50 readings, each of which depends on the 50
    before it. The daily counts identify the days those windows span, even across long gaps, so a
    batch reads and rescores only those days instead of each user's full history.
    """

    def __init__(self, output: Output, settings: FeatureSettings) -> None:
        self.settings = settings
        self.readings = BatchTable(output, _READINGS)
        self.days = BatchTable(output, _DAY_COUNTS)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch of telemetry readings and update the daily counts."""
        incoming = self._inputs(batch)

        def upsert_counts() -> None:
            counts = _count_daily_readings(incoming)
            if batch_id:
                stored = self.days.read(batch_id, _get_scan_range(incoming))
                combined = union_tables(
                    [counts, stored.join(counts, _USER_DAY_KEY, "left_semi")]
                )
                counts = combined.groupBy(*_USER_DAY_KEY).agg(
                    *aliased_exprs(rows="sum(rows)")
                )
            self.days.write(counts, batch_id)

        run_concurrently(lambda: self.readings.write(incoming, batch_id), upsert_counts)

    @contextmanager
    def rescored(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield all scored readings for each user-day where the batch adds or changes a score."""
        incoming = self._inputs(batch)
        if batch_id == 0:
            yield score_feed(incoming, self.settings)
            return
        with staged(self._days_to_read(incoming, batch_id)) as days:
            stored = self.readings.read(batch_id, _get_scan_range(days))
            with staged(
                drop_null_rows(
                    lookup_join(union_tables([stored, incoming]), days, _USER_DAY_KEY),
                    "is_stale",
                )
            ) as inputs:
                yield score_feed(inputs, self.settings).filter("is_stale")

    def _inputs(self, batch: DataFrame) -> DataFrame:
        valid = drop_null_rows(batch, "user_id", "timestamp")
        return valid.withColumn("drive_date", to_date("timestamp")).select(
            *self.readings.columns
        )

    def _days_to_read(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return the user-days whose scores may change (`is_stale`) and those they depend on."""
        incoming_counts = _count_daily_readings(incoming).withColumn(
            "is_touched", lit(True)
        )
        days = union_tables(
            [incoming_counts, self._known_days(incoming, batch_id)]
        ).groupBy(*_USER_DAY_KEY)
        days = days.agg(
            *aliased_exprs(rows="sum(rows)", is_touched="bool_or(is_touched)")
        )

        by_date = "PARTITION BY user_id ORDER BY drive_date"
        window_rows = self.settings.event_rows
        offsets = days.selectExpr(
            "*", f"sum(rows) OVER ({by_date}) AS stop", "stop - rows AS start"
        )
        gaps = offsets.selectExpr(
            *_USER_DAY_KEY,
            f"start - max(IF(is_touched, stop, NULL)) OVER ({by_date}) AS since_new",
            f"min(IF(is_touched, start, NULL)) OVER ({by_date} DESC) - stop AS until_new",
        )
        flagged = gaps.withColumn(
            "is_stale", expr(f"(since_new < {window_rows}) IS TRUE")
        )
        return flagged.filter(f"is_stale OR until_new < {window_rows}").select(
            *_USER_DAY_KEY, "is_stale"
        )

    def _known_days(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Read daily counts for the batch's users, far enough back to fill a scoring window."""
        users = incoming.groupBy("user_id").agg(
            *aliased_exprs(first_new="min(drive_date)")
        )
        scan_range = _get_scan_range(incoming).onwards(RECENT_DAYS)
        recent = self.days.read(batch_id, scan_range).join(users, "user_id")
        prior_days = recent.filter("drive_date < first_new").groupBy("user_id")
        covered_users = prior_days.agg(*aliased_exprs(n="sum(rows)")).filter(
            f"n >= {self.settings.event_rows}"
        )
        sparse_users = users.join(covered_users, "user_id", "left_anti")
        min_user_id, max_user_id = sparse_users.selectExpr(
            "min(user_id)", "max(user_id)"
        ).first()
        if min_user_id is None:
            return recent
        older = self.days.read(
            batch_id,
            ScanRange(min_user_id, max_user_id, last_day=scan_range.first_day - 1),
        )
        return union_tables([recent, older.join(sparse_users, "user_id", "left_semi")])


def _get_scan_range(df: DataFrame) -> ScanRange:
    return ScanRange.of(df, to_epoch_day("drive_date"))


def _count_daily_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*_USER_DAY_KEY).agg(*aliased_exprs(rows="count(*)"))
