"""Tests for exact quantiles against sort-based reference results."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.operators import quantiles
from roadpulse.operators.quantiles import (
    exact_medians,
    exact_quantiles,
    compute_order_statistics,
    find_values_at_ranks,
)
from roadpulse.runtime import create_local_dataframe

QUANTILE_PROBABILITIES = [0, 0.25, 0.5, 0.95, 1]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=60))
def test_quantiles_match_numpy_for_arbitrary_doubles(spark, numbers):
    df = create_local_dataframe(spark, [(number,) for number in numbers], "x double")
    actual = exact_quantiles(df, ["x"], QUANTILE_PROBABILITIES)["x"]
    assert actual == pytest.approx(
        tuple(np.quantile(numbers, QUANTILE_PROBABILITIES)), rel=1e-9, abs=1e-300
    )


def test_multi_pass_quantiles_handle_clustered_and_repeated_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "RESOLVE_ROWS", 2)
    monkeypatch.setattr(quantiles, "BITS_PER_PASS", 5)
    monkeypatch.setattr(quantiles, "CHUNK_VALUES", 100)
    rng = np.random.default_rng(0)
    clustered = np.append(41.25 + rng.normal(0, 1e-9, 24_998), [-1e200, 1e200])
    repeated = np.where(rng.random(25_000) < 0.4, 0.0, rng.normal(0, 1, 25_000))
    df = create_local_dataframe(
        spark, zip(clustered, repeated), "`a.b` double, `c d` double"
    )
    actual = exact_quantiles(df.repartition(2), ["a.b", "c d"], QUANTILE_PROBABILITIES)
    assert actual["a.b"] == pytest.approx(
        tuple(np.quantile(clustered, QUANTILE_PROBABILITIES)), rel=1e-15
    )
    assert actual["c d"] == pytest.approx(
        tuple(np.quantile(repeated, QUANTILE_PROBABILITIES)), rel=1e-15
    )


@pytest.mark.parametrize("gaps", [0, 3, 40])
def test_filled_quantile_matches_numpy_on_imputed_data(spark, gaps):
    non_null_values = [-4.0, 1.0, 2.0, 2.0, 5.0, 9.0, 30.0]
    df = create_local_dataframe(spark, zip(non_null_values + [None] * gaps), "x double")
    order_stats = compute_order_statistics(df, ["x"], [], QUANTILE_PROBABILITIES)["x"]
    for fill_value in (-9, 2, 7, 99):
        actual = [
            order_stats.filled_quantile(p, fill_value, len(non_null_values) + gaps)
            for p in QUANTILE_PROBABILITIES
        ]
        assert actual == pytest.approx(
            np.quantile(non_null_values + [fill_value] * gaps, QUANTILE_PROBABILITIES)
        )


def test_medians_handle_missing_and_infinite_values(spark):
    records = [
        (1, None, math.inf),
        (2, math.nan, math.inf),
        (None, None, 1.0),
        (8, None, None),
    ]
    df = create_local_dataframe(
        spark, records, "whole long, nothing double, endless double"
    )
    assert exact_medians(df, df.columns) == {"whole": 2.0, "endless": math.inf}
    assert exact_medians(df.limit(0), df.columns) == {}


def test_rank_lookup_preserves_int64_precision(spark):
    numbers = [2**63 - 1, 2**63 - 2, 2**63 - 3, -(2**63), 0]
    (actual,) = find_values_at_ranks(
        create_local_dataframe(spark, zip(numbers), "x long"), "sequence(0, n - 1)"
    )
    assert actual.at_rank == dict(enumerate(sorted(numbers)))
