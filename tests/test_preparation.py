"""Tests for encoding, scaling, splitting and sampling."""

import math
from collections import Counter

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from roadpulse.operators.fitted import create_state_table
from roadpulse.operators.sampling import downsample_evenly, sample_exactly
from roadpulse.operators.scaling import Scaler
from roadpulse.operators.series import PartitionedSeries
from roadpulse.plans import exploration, exploration_sql, splits
from roadpulse.runtime import create_local_dataframe
from roadpulse.sources.tables import read_source_table, read_table
from tests.helpers import run_sql, values

CLASS_SIZES = st.lists(st.integers(1, 10**12), min_size=1, max_size=6)


def weather(spark, *categories):
    return create_local_dataframe(
        spark, enumerate(categories), "row_id long, weather string"
    )


def make_labelled_rows(spark, n_rows=2000, n_positives=300):
    return spark.range(n_rows).selectExpr("id", f"bigint(id < {n_positives}) AS target")


@pytest.mark.parametrize(
    ("method", "expected"),
    [("standard", (12.666667, 12.801910)), ("robust", (6, 22)), ("min_max", (1, 30))],
)
def test_scaler_fits_expected_parameters(spark, method, expected):
    records = [(x, 0.1, None) for x in (1, 2, 4, 8, 30, 31)]
    scaler = Scaler.fit(
        create_local_dataframe(spark, records, "x long, same double, none double"),
        method=method,
    )
    assert scaler.parameters == {
        "x": pytest.approx(expected),
        "same": (0.1, 1),
        "none": (None, None),
    }


def test_unfitted_or_unknown_scaler_raises(spark):
    with pytest.raises(ValueError, match="no robust scaler"):
        Scaler.from_state(create_state_table(spark, []), "robust")
    with pytest.raises(ValueError, match="unknown scaling method"):
        Scaler.fit(make_labelled_rows(spark), method="other")


def test_duplicates_do_not_leak_across_splits(spark, odd_dir, tmp_path):
    assignments = splits.split_train_val_test(spark, odd_dir, tmp_path).collect()
    expected_ids = run_sql(
        odd_dir, "SELECT DISTINCT id FROM driver_train WHERE target IS NOT NULL"
    )
    assert sorted(row.id for row in assignments) == sorted(
        expected_ids["id"].to_pylist()
    )
    test_df = spark.read.parquet(f"{tmp_path}/features/split=test")
    assert len(test_df.columns) == 46
    assert {row.id for row in test_df.collect()} == {
        row.id for row in assignments if row.split == "test"
    }


def test_split_with_zero_validation_fraction(spark, odd_dir):
    sizes = Counter(
        row.split for row in splits.split_train_test(spark, odd_dir).collect()
    )
    assert set(sizes) == {"train", "test"} and sizes["test"] == math.ceil(
        sizes.total() / 5
    )


def test_folds_are_balanced(spark, odd_dir):
    folds = splits.stratified_folds(spark, odd_dir).collect()
    for classes in ([0], [1], [0, 1]):
        sizes = Counter(row.fold for row in folds if row.target in classes)
        assert (
            set(sizes) == set(range(5))
            and max(sizes.values()) - min(sizes.values()) <= 1
        )


def test_duplicate_rows_are_sampled_independently(spark):
    ids_df = spark.range(450_000).selectExpr("IF(id % 3 = 0, -1, id) AS id")
    df = ids_df.selectExpr("id", "-id AS x")
    sample = sorted(sample_exactly(df, 5000, "id", seed=42).collect())
    unique_ids = [row.id for row in sample if row.id >= 0]
    assert len(sample) == 5000 and len(set(unique_ids)) == len(unique_ids)
    assert all(row.x == -row.id for row in sample)
    assert len(unique_ids) / 5000 == pytest.approx(2 / 3, abs=0.03)
    assert sum(unique_ids) / len(unique_ids) == pytest.approx(225_000, rel=0.05)
    assert (
        sorted(sample_exactly(df.repartition(5), 5000, "id", seed=42).collect())
        == sample
    )


def test_driver_sample_is_subset_of_source_table(spark, odd_dir):
    sample_df = exploration.sample_drivers(spark, odd_dir, size=100)
    assert sample_df.count() == 100
    assert sample_df.exceptAll(
        read_source_table(spark, odd_dir, "driver_train")
    ).isEmpty()


@pytest.mark.parametrize("size", [800, 5000])
def test_sampled_correlations_are_close_to_exact_values(spark, sample_dir, size):
    exact = (
        run_sql(sample_dir, exploration_sql.LABEL_CORRELATIONS)
        .to_pandas()
        .set_index("feature")
    )
    estimates = exploration.sampled_target_correlations(
        spark, sample_dir, size=size
    ).collect()
    assert len(estimates) == 45
    for row in estimates:
        if row.r is not None:
            tolerance = 5 / math.sqrt(row.n_pairs) if row.sample_rows == size else 1e-9
            assert row.r == pytest.approx(exact.r[row.feature], abs=tolerance)


@pytest.mark.parametrize(
    ("rows", "count", "kept"), [(10, 4, [0, 3, 6, 9]), (1, 5, [0]), (0, 5, [])]
)
def test_downsampling_selects_evenly_spaced_rows(spark, rows, count, kept):
    series = PartitionedSeries.of(spark.range(rows), by=(), order_by=["id"])
    assert values(downsample_evenly(series, count), "id", order_by="id") == kept
