"""Tests that slicing long series changes their partitioning without changing the results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    last,
    row_number,
)

from roadpulse.operators import skew
from roadpulse.operators.series import (
    PartitionedSeries,
    last_non_null,
    running_max,
    running_min,
    running_sum,
)
from roadpulse.plans import events, feeds, routes
from roadpulse.runtime import create_local_dataframe
from tests.helpers import assert_tables_equal, get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    records = [
        (
            row_id,
            rng.choice([1, 1, 1, None, None, 2, rng.randint(3, 60)]),
            rng.choice([None, 5, rng.randint(0, 200)]),
            rng.choice([None] * 30 + [rng.randint(-99, 99)]),
        )
        for row_id in range(1500)
    ]
    return create_local_dataframe(
        spark, records, "row_id long, user_id long, timestamp int, value int"
    )


def make_reference_window(partition_by):
    return Window.partitionBy(*partition_by).orderBy(
        asc_nulls_last("timestamp"), "row_id"
    )


def neighbours(rows, window):
    return rows.withColumn(
        "seen", collect_list("row_id").over(window.rowsBetween(-37, 12))
    )


def to_comparable_arrow(rows):
    return rows.withColumn("seen", col("seen").cast("string")).toArrow()


@pytest.mark.parametrize("by", [("user_id",), ()])
def test_window_frames_span_multiple_small_slices(rows, as_if_large, by):
    series = PartitionedSeries.of(rows, by)
    assert series.is_cut
    sliced_df = series.windowed(neighbours, before=37, after=12).rows
    assert_tables_equal(
        to_comparable_arrow(sliced_df),
        to_comparable_arrow(neighbours(rows, make_reference_window(by))),
    )


def test_windows_handle_empty_slices(rows, as_if_large):
    sparse_df = rows.filter("value IS NOT NULL")
    sliced_df = (
        PartitionedSeries.of(sparse_df, planned_on=rows)
        .windowed(neighbours, before=37, after=12)
        .rows
    )
    assert_tables_equal(
        to_comparable_arrow(sliced_df),
        to_comparable_arrow(neighbours(sparse_df, make_reference_window(["user_id"]))),
    )


@pytest.mark.parametrize("by", [("user_id",), ()])
def test_running_aggregates_accumulate_across_slices(rows, as_if_large, by):
    aggregates = {
        "known": last_non_null("value"),
        "high": running_max("value"),
        "low": running_min("value"),
        "ids": running_sum("row_id"),
    }
    window = make_reference_window(by)
    expected_df = rows.withColumns(
        {
            "known": last("value", True).over(window),
            "high": F.max("value").over(window),
            "low": F.min("value").over(window),
            "ids": F.sum("row_id").over(window),
            "place": row_number().over(window).cast("long") - 1,
        }
    )
    actual_df = (
        PartitionedSeries.of(rows, by).running(aggregates).numbered("place").rows
    )
    assert_tables_equal(actual_df.toArrow(), expected_df.toArrow())


def test_skewed_user_is_split_across_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "id AS row_id",
        "IF(id % 3 = 0, 0, id % 1000) AS user_id",
        "int(NULL) AS timestamp",
    )

    def add_partition_size(rows, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumn("together", count("*").over(unbounded_window))

    sizes_df = PartitionedSeries.of(df).windowed(add_partition_size, before=50).rows
    n_rows, max_partition_size = sizes_df.agg(count("*"), F.max("together")).first()
    assert n_rows == 600_000
    assert max_partition_size < 40_000


def test_lag_and_row_numbers_are_correct_at_max_slice_count(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "SLICES_PER_TASK", skew.MAX_SLICES)
    df = spark.range(400_000).selectExpr("id AS row_id", "id DIV 3 AS timestamp")
    series = PartitionedSeries.of(df, by=()).with_previous("row_id").numbered("place")
    correct_df = series.rows.filter(
        "place = row_id AND coalesce(previous_row_id, -1) = row_id - 1"
    )
    assert correct_df.count() == 400_000


def test_short_series_use_one_shuffle(rows):
    series = PartitionedSeries.of(rows).with_previous("value").numbered("place")
    assert not series.is_cut
    assert get_physical_plan(series.rows).count("Exchange") == 1


def test_series_handles_empty_input(rows):
    assert (
        PartitionedSeries.of(rows.limit(0), by=()).numbered("place").rows.count() == 0
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (events.harsh_event_episodes, 1),
        (routes.trip_summaries, 1),
        (feeds.track_sequence, 2),
    ],
)
def test_chained_transformations_do_not_rescan_source(
    spark, odd_dir, as_if_large, job, scans
):
    assert get_physical_plan(job(spark, odd_dir)).count("FileScan") <= scans
