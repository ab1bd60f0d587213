"""Unsupervised learning jobs: PCA, driving style clustering and route anomaly detection."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr

from roadpulse.functions.clock import is_night
from roadpulse.functions.columns import flag
from roadpulse.functions.motion import angular_velocity
from roadpulse.models.inputs import Preparation, into_shards
from roadpulse.models.routes import RouteModel, build_trip_steps
from roadpulse.operators.features import add_speed_change, harsh_event, to_user_series
from roadpulse.operators.fitted import create_state_table
from roadpulse.operators.scaling import Scaler
from roadpulse.operators.selection import drop_null_rows, numeric_columns
from roadpulse.runtime import checkpoint, run_concurrently, create_local_dataframe
from roadpulse.settings import DEFAULTS, FeatureSettings, Settings
from roadpulse.sources.tables import Output, read_table

# K-means converges once no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 1e-3
MAX_CLUSTERING_ITERATIONS = 300
MAX_CLUSTERING_ATTEMPTS = 4


def principal_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Run PCA on the imputed, standardised driver features.

    Returns the feature loadings per component, signed so that the loading with the largest
    magnitude is positive. Also writes each driver's component scores.
    """
    drivers = checkpoint(read_table(spark, data_dir, "driver_train").distinct())
    preprocessor = Preparation.fit(drivers, numeric_columns(drivers))
    features_df = drivers.select("id", preprocessor.vector().alias("features"))
    model, (row_count, norms) = run_concurrently(
        lambda: PCA(k=count, inputCol="features", outputCol="scores").fit(features_df),
        features_df.select(F.count("*"), Summarizer.normL2(col("features"))).first,
    )
    total_variance = norms.dot(norms) / row_count
    loadings = model.pc.toArray()
    signs = np.sign(loadings[np.abs(loadings).argmax(axis=0), range(count)]).tolist()

    projected = model.transform(features_df).withColumn(
        "scores", vector_to_array(col("scores"))
    )
    score_exprs = [
        f"scores[{pc_idx}] * {sign} AS component_{pc_idx + 1}"
        for pc_idx, sign in enumerate(signs)
    ]
    loading_rows = [
        (
            pc_idx + 1,
            name,
            signs[pc_idx] * loadings[feature_idx, pc_idx],
            ratio * total_variance,
            ratio,
        )
        for pc_idx, ratio in enumerate(model.explainedVariance.toArray())
        for feature_idx, name in enumerate(preprocessor.names)
    ]
    schema = "component int, feature string, loading double, eigenvalue double, explained_share double"
    tables = {
        "loadings": create_local_dataframe(spark, loading_rows, schema).coalesce(1),
        "component_scores": projected.selectExpr("id", *score_exprs),
        "fitted_state": create_state_table(spark, preprocessor.records()),
    }
    return Output(spark, output_dir).save_all(tables)["loadings"]


def driving_style_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    styles: int = 4,
) -> DataFrame:
    """Cluster users into driving styles with k-means on five standardised behaviour features.

    `distance` is the Euclidean distance from a user to their cluster centroid. Writes the
    centroids and the fitted scaler.
    """
    habits = _aggregate_driving_habits(
        read_table(spark, data_dir, "telemetry"), settings.features
    )
    users = checkpoint(into_shards(checkpoint(habits), "user_id"))
    feature_cols = numeric_columns(users)
    scaler = Scaler.fit(users, feature_cols)
    features_df = users.withColumn(
        "point", expr(f"array({', '.join(scaler.expressions().values())})")
    )
    features_df = features_df.withColumn("features", array_to_vector(col("point")))
    clustered = _fit_k_means(features_df, styles, settings.split.seed).transform(
        features_df
    )

    means_sql = ", ".join(f"avg(point[{i}])" for i in range(len(feature_cols)))
    tables = {
        "centres": clustered.groupBy("cluster").agg(
            expr(f"array({means_sql}) AS centre")
        ),
        "fitted_state": create_state_table(spark, scaler.records()),
    }
    centroids = Output(spark, output_dir).save_all(tables)["centres"]
    squared_distance = " + ".join(
        f"pow(point[{i}] - centre[{i}], 2)" for i in range(len(feature_cols))
    )
    return clustered.join(broadcast(centroids), "cluster").selectExpr(
        "user_id", *feature_cols, "cluster", f"sqrt({squared_distance}) AS distance"
    )


def route_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a route anomaly model and compute an anomaly score for each trip.

    Anomalous trips are labelled with their main reason: 'path', 'speed' or 'jump' (in position).
    Writes the model and the scored trips.
    """
    fixes = read_table(spark, data_dir, "gps_tracks")
    model, trips = RouteModel.fit(
        checkpoint(build_trip_steps(fixes, settings.features.trip_gap_seconds))
    )
    output = Output(spark, output_dir)
    scored, _ = run_concurrently(
        lambda: output.save("trip_scores", trips),
        lambda: model.save(Output(spark, output.path("model"))),
    )
    return scored


def _fit_k_means(df: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialisation steps if a cluster is empty."""
    kmeans = KMeans(
        k=n_clusters,
        tol=CENTRE_TOLERANCE,
        maxIter=MAX_CLUSTERING_ITERATIONS,
        predictionCol="cluster",
    )
    for attempt in range(MAX_CLUSTERING_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt)
            .setInitSteps(2 + n_clusters * attempt)
            .fit(df)
        )
        if np.count_nonzero(model.summary.clusterSizes) == n_clusters:
            break
    return model


def _aggregate_driving_habits(
    readings: DataFrame, settings: FeatureSettings
) -> DataFrame:
    harsh_event_col = harsh_event(col("speed_change"), settings)
    per_user = add_speed_change(to_user_series(readings)).rows.groupBy("user_id")
    habits = per_user.agg(
        avg("speed_kmh").alias("mean_speed"),
        avg(flag(harsh_event_col.isNotNull())).alias("harsh_share"),
        avg(flag(expr("speed_kmh > speed_limit"))).alias("speeding_share"),
        avg(flag(angular_velocity() > settings.sharp_turn)).alias("turn_share"),
        avg(is_night(col("timestamp"))).alias("night_share"),
    )
    return drop_null_rows(habits, "mean_speed")
