"""Tests for reports on synthetic inputs and for the error bounds of approximate reports."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from roadpulse.operators.correlation import most_correlated
from roadpulse.operators.distributions import check_normality, histograms
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.quality import score_quality, add_recommendations
from roadpulse.operators.validation import validate_table
from roadpulse.operators.zones import TILE_CELLS, label_connected_components
from roadpulse.plans import exploration, routes, routes_sql
from roadpulse.runtime import create_local_dataframe
from tests.helpers import get_physical_plan, run_sql, values


def test_quality_score(spark):
    df = create_local_dataframe(spark, zip([1, 1, 3, None]), "x long")
    result = add_recommendations(score_quality(df)).first()
    assert result.quality_score == pytest.approx(56.5)
    assert result.needs_filling and result.needs_deduplication
    assert score_quality(df.limit(0)).first().quality_score is None


def test_validation_rejects_missing_label_and_high_cardinality_strings(spark):
    df = spark.range(10).selectExpr("string(id) AS plate", "string(id % 2) AS fuel")
    failures_df = (
        validate_table(df, "driving")
        .where("NOT passed")
        .select("rule", "column_name", "observed")
    )
    assert set(map(tuple, failures_df.collect())) == {
        ("label", "*", 1),
        ("cardinality", "plate", 10),
    }
    valid_df = df.selectExpr("fuel", "int(plate) AS accident")
    assert all(row.is_valid for row in validate_table(valid_df, "driving").collect())


def test_histogram_handles_constant_column(spark):
    histogram_df = histograms(
        create_local_dataframe(spark, [(7,), (7,)], "x long"), ["x"], bins=2
    )
    assert values(histogram_df, "n_values", "bin") == [0, 2]
    assert values(histogram_df, "bin_low", "bin") == [6.5, 7.0]


def test_normality_p_values_are_calibrated(spark):
    columns = [f"x{i}" for i in range(60)]
    df = spark.range(0, 400, 1, 2).selectExpr(
        *[f"randn({1000 * seed}) AS {name}" for seed, name in enumerate(columns)],
        "exp(x0) AS skewed",
    )
    results = {
        row.column_name: row for row in check_normality(df, df.columns).collect()
    }
    assert results.pop("skewed").non_normal
    assert np.mean([row.p_value for row in results.values()]) == pytest.approx(
        0.5, abs=0.12
    )


def test_most_correlated_falls_back_to_first_features_without_label(spark):
    df = create_local_dataframe(spark, [], "a long, b long, c long")
    assert [
        correlation.feature for correlation in most_correlated(df, df.columns, 2)
    ] == ["a", "b"]


def test_lookup_join_broadcasts_small_tables_and_salts_large_tables(spark, request):
    df = spark.range(100).selectExpr("id % 3 AS k", "id")
    lookup_df = spark.range(2).selectExpr("id AS k", "1 AS v")
    broadcast_join_df = lookup_join(df, lookup_df, ["k"])
    request.getfixturevalue("as_if_large")
    salted_join_df = lookup_join(df, lookup_df, ["k"])
    assert "SortMergeJoin" not in get_physical_plan(broadcast_join_df)
    assert re.search(
        r"SortMergeJoin \[k#\w+, _salt#", get_physical_plan(salted_join_df)
    )
    assert set(salted_join_df.collect()) == set(broadcast_join_df.collect())


@pytest.mark.parametrize("tile_cells", [TILE_CELLS, (4, 16, TILE_CELLS[-1])])
def test_connected_components_match_flood_fill(spark, tile_cells):
    rng = random.Random(3)
    random_cells = {(rng.randint(-25, 25), rng.randint(-25, 25)) for _ in range(1100)}
    long_chain = {(100 + step % 2, step) for step in range(-3000, 3000)}
    cells = sorted(random_cells | long_chain)
    cell_ids = dict(zip(cells, rng.sample(range(10**6), len(cells))))

    expected = {}
    for start in sorted(cell_ids, key=cell_ids.get):
        frontier = [start]
        while frontier:
            lat, lon = cell = frontier.pop()
            if cell in cell_ids and cell not in expected:
                expected[cell] = cell_ids[start]
                frontier += [
                    (lat + d_lat, lon + d_lon)
                    for d_lat in (-1, 0, 1)
                    for d_lon in (-1, 0, 1)
                ]

    cells_df = create_local_dataframe(
        spark,
        [(*c, i) for c, i in cell_ids.items()],
        "cell_lat int, cell_lon int, zone_id long",
    )
    zones = label_connected_components(cells_df, tile_cells).collect()
    assert {(row.cell_lat, row.cell_lon): row.zone_id for row in zones} == expected


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = pd.read_parquet(f"{data_dir}/telemetry.parquet")
    monthly_groups = readings.groupby(readings.timestamp.dt.strftime("%Y-%m"))
    readings_by_period = dict(list(monthly_groups)) | {"all": readings}
    estimates = exploration.approx_sensor_quantiles(spark, data_dir).collect()
    assert {row.period for row in estimates} == set(readings_by_period)
    for row in estimates:
        non_null_values = readings_by_period[row.period][row.column_name].dropna()
        assert row.n == len(non_null_values)
        assert row.upper_fence == pytest.approx(row.p75 + 1.5 * (row.p75 - row.p25))
        for probability, estimate in zip(
            (0.25, 0.5, 0.75, 0.95), (row.p25, row.p50, row.p75, row.p95)
        ):
            assert (non_null_values < estimate).sum() <= (
                probability + 0.001
            ) * row.n + 1
            assert (non_null_values <= estimate).sum() >= (
                probability - 0.001
            ) * row.n - 1


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_active_drivers_are_close_to_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = run_sql(data_dir, routes_sql.EXACT_ACTIVE_USERS).to_pandas()
    expected = exact.set_index(
        ["period", "cell_lat", "cell_lon", "fixes"]
    ).drivers.to_dict()
    estimates = {
        row[:4]: row.drivers
        for row in routes.approx_active_drivers(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)
