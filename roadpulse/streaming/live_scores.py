"""Risk scores updated incrementally as readings arrive."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.functions.columns import aliased_exprs
from roadpulse.operators.scoring import recent_events, score_inputs
from roadpulse.runtime import run_concurrently
from roadpulse.settings import DEFAULTS, Settings
from roadpulse.sources.tables import Output, read_table
from roadpulse.streaming.batch_table import BatchTable, TableSpec
from roadpulse.streaming.feeds import read_table_stream, run_stream, with_cached_batch
from roadpulse.streaming.history import ScoreHistory

READING_SCORES = TableSpec(
    "scores",
    "row_id long, user_id long, timestamp timestamp_ntz, recent_events long, "
    "composite_risk_score double, safety_score double",
    key=("row_id",),
    time_column="timestamp",
)
DAILY_SCORES = TableSpec(
    "daily_scores",
    "user_id long, drive_date date, readings long, scored_readings long, mean_safety double, "
    "min_safety double",
    key=("user_id", "drive_date"),
)
DELIVERY_LOG = TableSpec("deliveries", "delivery long, last_row_id long, rows long")


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score streaming readings, producing the same results as the batch job.

    Each reading is scored on arrival and rescored if a late reading precedes it in event time.
    """
    output = Output(spark, output_dir)
    history = ScoreHistory(output, settings.features)
    scores = BatchTable(output, READING_SCORES)

    def write_scores(batch: DataFrame, batch_id: int) -> None:
        with history.rescored(batch, batch_id) as scored:
            scores.write(
                scored.withColumn("recent_events", recent_events(scored)), batch_id
            )

    @with_cached_batch
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            lambda: write_scores(batch, batch_id), lambda: history.add(batch, batch_id)
        )

    readings = score_inputs(
        read_table_stream(spark, data_dir, "telemetry", settings.stream)
    )
    run_stream(readings, apply_batch, output, settings.stream)
    return scores.read()


def refresh_daily_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally update daily user scores with the readings added since the last run.

    The backlog is processed in `deliveries` batches of ascending `row_id`, so an interrupted run
    loses only the batch in progress.
    """
    table = DailyScores(Output(spark, output_dir), settings)
    next_batch_id, high_watermark = table.progress()
    backlog = read_table(spark, data_dir, "telemetry")
    if high_watermark is not None:
        backlog = backlog.filter(col("row_id") > high_watermark)
    min_id, max_id = backlog.selectExpr("min(row_id)", "max(row_id)").first()
    if min_id is not None:
        bounds = [
            min_id + (max_id + 1 - min_id) * step // deliveries
            for step in range(deliveries + 1)
        ]
        for offset, (start, end) in enumerate(pairwise(bounds)):
            table.apply(
                backlog.filter(col("row_id").between(start, end - 1)),
                next_batch_id + offset,
            )
    return table.scores.read()


class DailyScores:
    """Daily safety scores per user, with a commit log of the applied batches (deliveries)."""

    def __init__(self, output: Output, settings: Settings = DEFAULTS) -> None:
        self.history = ScoreHistory(output, settings.features)
        self.scores = BatchTable(output, DAILY_SCORES)
        self.ledger = BatchTable(output, DELIVERY_LOG)

    def progress(self) -> tuple[int, int | None]:
        """Return the next batch ID and the highest committed `row_id`."""
        return tuple(
            self.ledger.read().selectExpr("count(*)", "max(last_row_id)").first()
        )

    def apply(self, delivery: DataFrame, batch_id: int) -> None:
        """Upsert scores for the days affected by `delivery`. Batch IDs must be consecutive from 0.

        Committed batches are skipped. The commit log is written last, so an interrupted batch
        can safely be retried.
        """
        expected_id, _ = self.progress()
        if batch_id > expected_id:
            raise ValueError(
                f"delivery {expected_id} must be applied before delivery {batch_id}"
            )
        if batch_id < expected_id:
            return

        def write_scores() -> None:
            with self.history.rescored(delivery, batch_id) as scored:
                self.scores.write(_aggregate_daily_scores(scored), batch_id)

        run_concurrently(write_scores, lambda: self.history.add(delivery, batch_id))
        log_exprs = aliased_exprs(
            delivery=str(batch_id), last_row_id="max(row_id)", rows="count(*)"
        )
        self.ledger.write(delivery.agg(*log_exprs), batch_id)


def _aggregate_daily_scores(scored: DataFrame) -> DataFrame:
    return scored.groupBy("user_id", "drive_date").agg(
        *aliased_exprs(
            readings="count(*)",
            scored_readings="count(safety_score)",
            mean_safety="avg(safety_score)",
            min_safety="min(safety_score)",
        )
    )
