"""Tests for features and scores against hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from roadpulse.functions.clock import calendar_features
from roadpulse.functions.speed import speed_category
from roadpulse.operators.features import derive_features
from roadpulse.plans import scoring
from roadpulse.runtime import create_local_dataframe
from roadpulse.sources.tables import read_table
from tests.helpers import get_physical_plan, values


def numbered(spark, records, schema):
    return create_local_dataframe(
        spark, [(i, *r) for i, r in enumerate(records)], f"row_id long, {schema}"
    )


def test_speed_categories_include_upper_bound(spark):
    df = numbered(
        spark, zip([-1.0, 0.0, 30.0, 30.01, 300.0, 301.0, None]), "speed double"
    )
    categories = values(df.withColumn("band", speed_category(col("speed"))), "band")
    assert categories == [
        None,
        "very_slow",
        "very_slow",
        "slow",
        "very_fast",
        None,
        None,
    ]


def test_calendar_features(spark):
    timestamps = [
        datetime(2024, 1, 1, 6, 59),
        datetime(2024, 6, 8, 7),
        datetime(2024, 6, 9, 19),
        None,
    ]
    features = calendar_features(col("at"))
    df = numbered(spark, zip(timestamps), "at timestamp_ntz").withColumns(features)
    assert [tuple(row) for row in df.orderBy("row_id").select(*features).collect()] == [
        (6, 0, 1, "night", 0, 0),
        (7, 5, 6, "morning", 1, 1),
        (19, 6, 6, "evening", 1, 1),
        (None, None, None, None, 0, 0),
    ]


def test_distance_handles_null_coordinates_and_antimeridian_crossing(spark):
    track = [
        (0.0, 0.0),
        (0.0, 1.0),
        (None, 1.0),
        (0.0, 179.5),
        (0.0, -179.5),
        (0.0, 0.5),
    ]
    features_df = derive_features(
        numbered(spark, track, "latitude double, longitude double"), rolling=()
    )
    metres_per_degree = 111_194.926645
    assert values(features_df, "distance_moved") == pytest.approx(
        [0, metres_per_degree, 0, 0, metres_per_degree, 180 * metres_per_degree]
    )


def test_scoring_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(scoring.score_motion_readings(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
