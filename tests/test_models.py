"""Tests that evaluate models on held-out data or against a NumPy reference implementation."""

import math
import random
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from roadpulse.models.routes import RouteModel, build_trip_steps
from roadpulse.plans import patterns
from roadpulse.runtime import create_local_dataframe
from roadpulse.settings import (
    BoostingSettings,
    ForestSettings,
    NetworkSettings,
    SearchSettings,
    Settings,
)
from roadpulse.sources.tables import Output, read_table
from tests.helpers import write_table

SMALL_MODEL_SETTINGS = Settings(
    boosting=BoostingSettings(max_trees=4, max_depth=2, min_leaf_rows=2),
    forest=ForestSettings(trees=10, max_depth=3),
    network=NetworkSettings(
        hidden_units=(16, 8), max_epochs=4, batch_rows=16, learning_rate=0.01
    ),
    search=SearchSettings(max_trials=7, wave_trials=2),
)
FEW_TREES_SETTINGS = Settings(boosting=BoostingSettings(max_trees=20))


def roc_auc(predictions):
    ranks = predictions.probability.rank()
    n_positives = int(predictions.target.sum())
    u_statistic = (
        ranks[predictions.target == 1].sum() - n_positives * (n_positives + 1) / 2
    )
    return u_statistic / (n_positives * (len(predictions) - n_positives))


def read_distinct_drivers(data_dir, table_name="driver_train"):
    return (
        pd.read_parquet(f"{data_dir}/{table_name}.parquet")
        .drop_duplicates("id")
        .set_index("id")
    )


def standardise_features(features):
    imputed = features.astype(float).fillna(features.astype(float).median())
    scaled = (imputed - imputed.mean()) / imputed.std(ddof=0)
    return scaled.where(np.broadcast_to(imputed.nunique() > 1, imputed.shape), 0.0)


def make_noisy_drivers(spark, n_drivers, seed):
    """Generate synthetic drivers with features a, b and c, labelled risky if a + b + noise > 0."""
    rng = np.random.default_rng(seed)
    features = pd.DataFrame(rng.normal(size=(n_drivers, 3)), columns=["a", "b", "c"])
    target = (features.a + features.b + rng.normal(0, 0.6, n_drivers) > 0).astype(int)
    records = features.assign(target=target).itertuples(name=None)
    return create_local_dataframe(
        spark, records, "id long, a double, b double, c double, target long"
    )


def get_top_feature_correlations(drivers):
    correlations = (
        standardise_features(drivers.drop(columns="target"))
        .join(drivers.target)
        .corr()
        .target
    )
    return correlations[correlations.drop("target").abs().nlargest(3).index]


def test_principal_components_match_eigendecomposition(spark, odd_dir, tmp_path):
    x = standardise_features(read_distinct_drivers(odd_dir).drop(columns="target"))
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, ddof=0))
    components = patterns.principal_components(spark, odd_dir, tmp_path).toPandas()
    scores = pd.read_parquet(tmp_path / "component_scores").set_index("id").loc[x.index]
    assert len(components) == 225
    for k, component in components.groupby("component"):
        axis = eigenvectors[:, -k] * np.sign(
            eigenvectors[np.abs(eigenvectors[:, -k]).argmax(), -k]
        )
        assert np.allclose(
            component.set_index("feature").loading[x.columns], axis, atol=1e-7
        )
        assert np.allclose(component.eigenvalue, eigenvalues[-k])
        assert np.allclose(
            component.explained_share, eigenvalues[-k] / eigenvalues.sum()
        )
        assert np.allclose(scores[f"component_{k}"], x @ axis)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_users_are_assigned_to_nearest_centroid(spark, request, folder):
    users = patterns.driving_style_clusters(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    points = standardise_features(users.loc[:, "mean_speed":"night_share"])
    centroids = points.groupby(users.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == users.cluster).all()
    assert np.allclose(distances.min(axis=1), users.distance)


def make_commute_trip(user_id, rng, speed=55.0, detour=0.0, jump=0.0):
    """Generate synthetic GPS fixes for a 20-minute eastbound trip along a fixed base route."""
    return [
        {
            "row_id": 100 * user_id + minute,
            "user_id": user_id,
            "timestamp": datetime(2024, 5, 1, 8) + timedelta(minutes=minute),
            "latitude": 10.005
            + detour * minute
            + jump * (minute == 9)
            + rng.gauss(0, 0.001),
            "longitude": 20 + 0.008 * minute + rng.gauss(0, 0.001),
            "speed_kmh": rng.gauss(speed, 6),
        }
        for minute in range(20)
    ]


def test_detects_anomalous_trips_with_correct_reason(spark, tmp_path):
    rng = random.Random(5)
    gps_fixes = [
        fix for user_id in range(4, 120) for fix in make_commute_trip(user_id, rng)
    ]
    gps_fixes += make_commute_trip(1, rng, detour=0.004) + make_commute_trip(
        2, rng, speed=130
    )
    gps_fixes += make_commute_trip(3, rng, jump=2.0)
    data_dir = write_table(tmp_path, "gps_tracks", gps_fixes)
    trips = patterns.route_anomaly_model(spark, data_dir, tmp_path / "out").toPandas()
    top_anomalies = (
        trips.nlargest(3, "anomaly_score").set_index("user_id").main_reason.to_dict()
    )
    assert (
        top_anomalies == {1: "path", 2: "speed", 3: "jump"}
        and trips.is_anomaly.sum() <= 6
    )

    model = RouteModel.load(Output(spark, tmp_path / "out/model"))
    write_table(
        tmp_path,
        "gps_tracks",
        make_commute_trip(200, rng) + make_commute_trip(201, rng, detour=-0.004),
    )
    new_scores_df = model.score(
        build_trip_steps(read_table(spark, data_dir, "gps_tracks"), 300)
    )
    assert {row.user_id: row.is_anomaly for row in new_scores_df.collect()} == {
        200: False,
        201: True,
    }


def test_edge_case_trips_have_finite_anomaly_scores(spark, odd_dir, as_if_large):
    assert np.isfinite(
        patterns.route_anomaly_model(spark, odd_dir).toPandas().anomaly_score
    ).all()
