"""Tests that streaming jobs match batch results across input splits, restarts and replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadpulse.runtime import create_local_dataframe
from roadpulse.settings import FeatureSettings, Settings, StreamSettings
from roadpulse.sources.tables import Output, read_table
from roadpulse.streaming import (
    activity,
    batch_table,
    intake,
    live_scores,
    live_scores_sql,
)
from roadpulse.streaming.batch_table import BatchTable, TableSpec
from roadpulse.streaming.history import ScoreHistory
from tests.helpers import assert_matches_sql, values, write_table
from tests.statements import STREAM_STATEMENTS

ONE_FILE_PER_BATCH = Settings(stream=StreamSettings(files_per_batch=1))
STREAMING_JOBS = [
    job for job in STREAM_STATEMENTS if job is not live_scores.refresh_daily_scores
]
NUM_FEED_PARTS = 3


def write_feed_part(source_dir, feed_dir, part, interleaved):
    """Write one part of each feed: a contiguous third, or every third row to simulate late data."""
    for name in ("telemetry", "gps_tracks", "speed_records"):
        table = pq.read_table(f"{source_dir}/{name}.parquet").sort_by("row_id")
        size = table.num_rows // NUM_FEED_PARTS + 1
        rows = (
            table[part::NUM_FEED_PARTS]
            if interleaved
            else table.slice(part * size, size)
        )
        part_path = Path(feed_dir) / f"{name}.parquet" / f"{part}.parquet"
        part_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, part_path)
        os.utime(part_path, (1_700_000_000 + part,) * 2)


def inject_failure_after_write(monkeypatch, batch, table=""):
    """Raise after the given batch is written, simulating a crash before the job commits."""
    original_write = BatchTable.write

    def write_then_fail(self, rows, batch_id, removed=None):
        original_write(self, rows, batch_id, removed)
        if batch_id == batch and self.path.endswith(table):
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(BatchTable, "write", write_then_fail)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_matches_batch_after_late_data_and_restart(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(batch_table, "FOLD_PARTS", 2)
    feed = str(tmp_path / "feed")
    output = tmp_path / "output"
    for part in range(NUM_FEED_PARTS):
        write_feed_part(
            odd_dir, feed, part, interleaved=job is not intake.stream_late_readings
        )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        inject_failure_after_write(patch, batch=1)
        job(spark, feed, output, ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, feed, output, ONE_FILE_PER_BATCH), odd_dir, STREAM_STATEMENTS[job]
    )


@pytest.mark.parametrize(
    "job",
    [
        intake.stream_late_readings,
        activity.stream_trip_sessions,
        activity.stream_locate_speeding,
        live_scores.stream_risk_scores,
    ],
)
def test_matches_batch_after_each_incremental_run(
    spark, odd_dir, as_if_large, tmp_path, job
):
    feed = str(tmp_path / "feed")
    for part in range(NUM_FEED_PARTS):
        write_feed_part(odd_dir, feed, part, interleaved=False)
        assert_matches_sql(
            job(spark, feed, tmp_path / "output"), feed, STREAM_STATEMENTS[job]
        )


def test_running_stream_processes_new_files(spark, odd_dir, tmp_path):
    feed = str(tmp_path / "feed")
    job = activity.stream_driver_status
    write_feed_part(odd_dir, feed, 0, interleaved=True)
    write_feed_part(odd_dir, tmp_path / "later", 1, interleaved=True)
    settings = Settings(stream=StreamSettings(trigger_interval="200 milliseconds"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, feed, tmp_path / "output", settings)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            new_file = "gps_tracks.parquet/1.parquet"
            os.link(tmp_path / "later" / new_file, tmp_path / "feed" / new_file)
            # The first call may return based on a listing taken just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    assert_matches_sql(future.result(), feed, STREAM_STATEMENTS[job])


def test_invalid_readings_are_quarantined_with_all_failure_reasons(spark, tmp_path):
    now = datetime(2024, 1, 1)
    readings = [
        {
            "row_id": 1,
            "user_id": 5,
            "timestamp": now,
            "speed_kmh": 300.0,
            "latitude": -90.0,
        },
        {"row_id": 2, "user_id": 5, "timestamp": now, "speed_kmh": -1.0},
        {"row_id": 3, "longitude": 181.0},
    ]
    feed = write_table(tmp_path, "telemetry", readings)
    assert intake.stream_ingest_readings(spark, feed, tmp_path / "output").count() == 1
    quarantine = BatchTable(
        Output(spark, tmp_path / "output"), intake.QUARANTINE
    ).read()
    assert values(quarantine, "reason") == [
        "bad_speed",
        "no_user,bad_longitude,no_timestamp",
    ]


def test_late_reading_updates_only_affected_days(spark, tmp_path):
    on_time_readings = [
        {
            "row_id": day,
            "user_id": 1,
            "timestamp": datetime(2024, 1, 1) + timedelta(days=day),
        }
        | {"speed_kmh": 40.0, "speed_limit": 50}
        for day in range(200)
    ]
    late_reading = on_time_readings[100] | {"row_id": 200, "speed_kmh": 20.0}
    feed = write_table(tmp_path, "telemetry", [*on_time_readings, late_reading])
    readings = read_table(spark, feed, "telemetry")
    table = live_scores.DailyScores(Output(spark, tmp_path / "output"))
    table.apply(readings.filter("row_id < 200"), 0)
    table.apply(readings.filter("row_id = 200"), 1)
    assert_matches_sql(table.scores.read(), feed, live_scores_sql.DAILY_SCORES)
    assert (
        pq.read_table(tmp_path / "output/daily_scores/changes/batch=1").num_rows == 51
    )


def test_daily_scores_resume_after_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        inject_failure_after_write(patch, batch=1, table="daily_scores")
        live_scores.refresh_daily_scores(spark, odd_dir, tmp_path)
    for _ in range(2):
        scores = live_scores.refresh_daily_scores(spark, odd_dir, tmp_path)
        assert_matches_sql(scores, odd_dir, live_scores_sql.DAILY_SCORES)


def test_batch_updates_only_affected_users_and_is_idempotent(spark, odd_dir, tmp_path):
    readings = read_table(spark, odd_dir, "telemetry")
    table = live_scores.DailyScores(Output(spark, tmp_path))
    table.apply(readings.filter("user_id != 11"), 0)
    for _ in range(2):
        table.apply(readings.filter("user_id = 11"), 1)
    assert_matches_sql(table.scores.read(), odd_dir, live_scores_sql.DAILY_SCORES)
    assert pq.read_table(tmp_path / "daily_scores/changes/batch=1")[
        "user_id"
    ].to_pylist() == [11]
    with pytest.raises(ValueError, match="must be applied before"):
        table.apply(readings, 5)


@pytest.mark.parametrize("time_column", [None, "at"])
def test_batch_table_upserts_deletes_and_compacts(
    spark, tmp_path, monkeypatch, time_column
):
    monkeypatch.setattr(batch_table, "FOLD_PARTS", 3)
    spec = TableSpec(
        "table", "user_id long, v string, at timestamp_ntz", ("user_id",), time_column
    )
    table = BatchTable(Output(spark, tmp_path), spec)

    def make_df(*records):
        df = create_local_dataframe(spark, records, "user_id long, v string")
        return df.selectExpr("*", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS at")

    def read_snapshot(before=None):
        return {row.user_id: row.v for row in table.read(before).collect()}

    assert read_snapshot() == {}
    table.write(make_df(), 0)
    table.write(make_df((1, "a"), (2, "b")), 1)
    table.write(make_df((2, "c"), (3, "d")), 2, removed=make_df((1, "a")))
    table.write(make_df((3, "lost")), 3)
    table.write(make_df((4, "e")), 3)
    (tmp_path / "table/changes/batch=4").mkdir()
    assert read_snapshot() == {2: "c", 3: "d", 4: "e"}
    assert read_snapshot(before=2) == {1: "a", 2: "b"}
    assert all("changes/batch=1" not in file for file in table.read().inputFiles())

    reopened = BatchTable(Output(spark, tmp_path), spec)
    for batch_id in (4, 5, 6):
        reopened.write(
            make_df(), batch_id, removed=make_df((2, "c")) if batch_id == 4 else None
        )
    assert read_snapshot() == {3: "d", 4: "e"}
    assert (tmp_path / "table/changes/batch=1").exists()


def test_directory_count_and_files_read_stay_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "FOLD_PARTS", 3)
    spec = TableSpec("table", "user_id long, at timestamp_ntz", time_column="at")
    table = BatchTable(Output(spark, tmp_path), spec)

    def make_df(*days):
        records = [(7, datetime(2024, 1, 1) + timedelta(days=day)) for day in days]
        return create_local_dataframe(spark, records, spec.schema).coalesce(1)

    for day in range(40):
        table.write(make_df(day), day)
        # Three directories per compaction level (1, 3, 9, 27 batches), including superseded ones.
        assert len(list(tmp_path.glob("table/*/*"))) <= 12
        if day % 9 == 3:
            nearby_rows = table.read_near(make_df(0, day - 1), "at", before=day)
            assert len(nearby_rows.inputFiles()) == nearby_rows.count() == 2
    assert table.read().count() == 40


def test_files_read_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "FOLD_PARTS", 2)
    readings = spark.range(6_000, numPartitions=1).selectExpr(
        "id AS row_id",
        "7L AS user_id",
        "TIMESTAMP_NTZ '2024-06-01' - make_dt_interval(int(id DIV 60)) AS timestamp",
        *[
            f"50L AS {name}"
            for name in ("speed_kmh", "speed_limit", "gyro_x", "gyro_y", "gyro_z")
        ],
    )
    original_load, files_read = BatchTable._load, []

    def load_and_count_files(*args):
        df = original_load(*args)
        files_read[-1] += len(df.inputFiles())
        return df

    for days in (25, 100):
        history = ScoreHistory(Output(spark, tmp_path / str(days)), FeatureSettings())
        for batch_id, cond in enumerate(
            [f"row_id BETWEEN 1 AND {60 * days}", "false", "false"]
        ):
            history.add(readings.filter(cond), batch_id)
        files_read.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "_load", load_and_count_files)
            with history.rescored(readings.filter("row_id = 0"), 3) as scored:
                assert scored.count() == 60
    assert files_read[0] == files_read[1] < 25


def test_backlog_is_processed_in_size_limited_batches(spark, odd_dir, tmp_path):
    for part in range(NUM_FEED_PARTS):
        write_feed_part(odd_dir, tmp_path / "feed", part, interleaved=False)
    settings = Settings(stream=StreamSettings(bytes_per_batch=1_000))
    activity.stream_driver_status(spark, f"{tmp_path}/feed", tmp_path, settings)
    assert len(list(tmp_path.glob("driver_status/changes/*"))) == NUM_FEED_PARTS
