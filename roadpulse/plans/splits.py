"""Jobs that assign labelled rows to stratified splits or cross-validation folds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.selection import (
    LABEL,
    split_features_and_label,
    drop_null_rows,
)
from roadpulse.operators.splitting import assign_folds, assign_splits, count_splits
from roadpulse.runtime import checkpoint
from roadpulse.settings import DEFAULTS, Settings
from roadpulse.sources.tables import Output, read_table


def split_train_val_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the labelled drivers 60/20/20 and write features and labels partitioned by split.

    Records are deduplicated first to prevent leakage between splits.
    """
    drivers = checkpoint(
        drop_null_rows(read_table(spark, data_dir, "driver_train"), LABEL).distinct()
    )
    return _save_splits(
        assign_splits(drivers, "id", settings.split), "id", Output(spark, output_dir)
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the labelled readings 80/20 into train and test and write them partitioned by split."""
    split_settings = replace(settings.split, validation_share=0.0)
    readings = assign_splits(
        read_table(spark, data_dir, "telemetry"), "row_id", split_settings
    )
    return _save_splits(readings, "row_id", Output(spark, output_dir))


def split_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the three splits of the labelled readings and return the saved splits' class counts."""
    readings = read_table(spark, data_dir, "telemetry")
    split_df = assign_splits(readings, "row_id", settings.split, min_class_rows=1)
    return count_splits(
        Output(spark, output_dir).save("readings", split_df, partition_by=["split"])
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign the labelled drivers to stratified folds of equal size."""
    labels = drop_null_rows(read_table(spark, data_dir, "driver_train"), LABEL).select(
        "id", LABEL
    )
    return assign_folds(checkpoint(labels.distinct()), "id", settings.split)


def _save_splits(rows: DataFrame, key: str, output: Output) -> DataFrame:
    features, labels = split_features_and_label(rows, [key, "split"])
    saved_tables = output.save_all(
        {"features": features, "labels": labels}, partition_by=["split"]
    )
    return saved_tables["labels"].select(key, LABEL, "split")
