"""Exploratory analysis jobs: feature distributions, correlations and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.functions.clock import month_label
from roadpulse.functions.motion import ACC_AXES, total_acceleration
from roadpulse.operators.correlation import (
    correlate_pairs,
    correlate_with_label,
    most_correlated,
)
from roadpulse.operators.distributions import (
    check_normality,
    describe,
    describe_shapes,
    estimate_quantiles,
    histograms,
)
from roadpulse.operators.profiling import profile_classes
from roadpulse.operators.sampling import sample_exactly
from roadpulse.operators.selection import LABEL, numeric_columns
from roadpulse.runtime import create_local_dataframe, repartition_small_scan
from roadpulse.settings import DEFAULTS, Settings
from roadpulse.sources.catalog import run_table_reports
from roadpulse.sources.tables import read_source_table, read_table

SAMPLE_ROWS = 5000


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label distribution and class imbalance of both labelled tables."""
    return run_table_reports(
        spark, data_dir, dict.fromkeys(("driver_train", "telemetry"), profile_classes)
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of features and sensor axes."""
    reports = {
        "driver_train": lambda df: describe(df, numeric_columns(df)),
        "gps_tracks": lambda df: describe(df, ["latitude", "longitude"]),
        "accelerometer_data": lambda df: describe(df, ACC_AXES),
    }
    return run_table_reports(spark, data_dir, reports)


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of all driver features, GPS speed and total acceleration."""

    def build_acceleration_histogram(df: DataFrame) -> DataFrame:
        totals = df.select(total_acceleration().alias("total_acceleration"))
        return histograms(totals, totals.columns, bins)

    reports = {
        "driver_train": lambda df: histograms(df, numeric_columns(df), bins),
        "gps_tracks": lambda df: histograms(df, ["speed_kmh"], bins),
        "accelerometer_data": build_acceleration_histogram,
    }
    return run_table_reports(spark, data_dir, reports).withColumnRenamed(
        "column_name", "feature"
    )


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each driver feature for normality to identify those that need a transformation."""
    drivers = read_table(spark, data_dir, "driver_train")
    results = check_normality(drivers, numeric_columns(drivers))
    return results.withColumnRenamed("column_name", "feature")


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all driver features by absolute correlation with the label."""
    drivers = read_table(spark, data_dir, "driver_train")
    return correlate_with_label(drivers, numeric_columns(drivers))


def top_correlation_matrix(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Compute pairwise correlations among the label and the features most correlated with it."""
    drivers = read_table(spark, data_dir, "driver_train")
    top_features = most_correlated(drivers, numeric_columns(drivers), count)
    return correlate_pairs(
        repartition_small_scan(drivers), [*[row.feature for row in top_features], LABEL]
    )


def top_feature_distributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 8
) -> DataFrame:
    """Describe the shape and upper outliers of the features most correlated with the label."""
    drivers = read_table(spark, data_dir, "driver_train")
    top_features = most_correlated(drivers, numeric_columns(drivers), count)
    feature_names = [row.feature for row in top_features]
    shape_stats = describe_shapes(
        drivers, feature_names, settings.cleaning.iqr_multiplier
    )
    rankings = create_local_dataframe(
        spark, top_features, "feature string, feature_rank int, r double"
    )
    return rankings.join(
        shape_stats.withColumnRenamed("column_name", "feature"), "feature"
    )


def sample_drivers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    size: int = SAMPLE_ROWS,
) -> DataFrame:
    """Draw a reproducible random sample of exactly `size` unmodified, labelled driver records."""
    drivers = read_source_table(spark, data_dir, "driver_train")
    return sample_exactly(drivers, size, "id", settings.split.seed)


def sampled_target_correlations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    size: int = SAMPLE_ROWS,
) -> DataFrame:
    """Estimate each feature's correlation with the label from a reproducible sample."""
    drivers = read_table(spark, data_dir, "driver_train")
    sample = sample_exactly(drivers, size, "id", settings.split.seed)
    estimates = correlate_with_label(sample, numeric_columns(drivers))
    sample_rows_sql = f"{min(size, drivers.count())}L AS sample_rows"
    return estimates.selectExpr("feature", sample_rows_sql, "n_pairs", "r")


def approx_sensor_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quartiles, p95 and IQR fences of each measure, per month and overall ('all')."""
    readings = read_table(spark, data_dir, "telemetry")
    with_period = readings.withColumn("period", month_label(col("timestamp")))
    multiplier = settings.cleaning.iqr_multiplier
    return estimate_quantiles(
        with_period, numeric_columns(readings), "period", multiplier
    )
