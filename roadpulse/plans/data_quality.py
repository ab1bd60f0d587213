"""Jobs that profile, validate and grade the raw sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from roadpulse.functions.columns import aliased_exprs
from roadpulse.operators.profiling import (
    profile_columns,
    profile_missing,
    profile_table,
)
from roadpulse.operators.quality import (
    grade_quality_score,
    score_quality,
    add_recommendations,
)
from roadpulse.operators.repeats import add_first_occurrence_key
from roadpulse.operators.selection import (
    LABEL,
    columns_except,
    union_tables,
    union_named_tables,
)
from roadpulse.operators.validation import (
    WHOLE_TABLE,
    validate_training_table,
    reading_error_flags,
    validate_table,
)
from roadpulse.runtime import create_local_dataframe
from roadpulse.settings import DEFAULTS, Settings
from roadpulse.sources.catalog import SOURCES, load_catalog, run_table_reports
from roadpulse.sources.schemas import SENSOR_TABLES
from roadpulse.sources.tables import Output, read_table

PROFILED_TABLES = ("telemetry", *SOURCES)


def load_and_validate_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the five sources, validate each against the rules for its kind, and report every rule.

    An unreadable source is skipped and fails the 'readable' rule. In addition to the report, the
    job writes each source's shape, missing value count, column types and label counts.
    """

    def validate_source(name: str, df: DataFrame) -> DataFrame:
        return validate_table(
            df, "sensor" if name in SENSOR_TABLES else "driving", settings.validation
        )

    catalog = load_catalog(spark, data_dir, summarise=validate_source)
    unreadable_df = create_local_dataframe(
        spark,
        [(name, "readable", WHOLE_TABLE, 1, False, False) for name in catalog.skipped],
        "dataset string, rule string, column_name string, observed long, passed boolean, "
        "is_valid boolean",
    )
    column_types = [
        (name, *field) for name, df in catalog.tables.items() for field in df.dtypes
    ]
    output_tables = {
        "validation_report": union_tables(
            [union_named_tables(catalog.summaries), unreadable_df]
        ),
        "column_types": create_local_dataframe(
            spark, column_types, "dataset string, column_name string, type string"
        ),
    }
    labelled_tables = {
        name: df for name, df in catalog.tables.items() if LABEL in df.columns
    }
    if labelled_tables:
        output_tables["target_counts"] = (
            union_named_tables(labelled_tables).groupBy("dataset", LABEL).count()
        )
    output = Output(spark, output_dir)
    report_df = output.save_all(output_tables)["validation_report"]
    per_source = report_df.filter("rule = 'missing'").groupBy("dataset", "n_rows")
    shapes_df = per_source.agg(
        *aliased_exprs(n_columns="count(*)", missing_cells="sum(observed)")
    )
    output.save("source_shapes", shapes_df)
    return report_df


def validate_driving_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that training tables have a label and no high-cardinality string column."""
    table_names = ("telemetry", "speed_records")
    validators = dict.fromkeys(
        table_names, lambda df: validate_training_table(df, settings.validation)
    )
    return run_table_reports(spark, data_dir, validators)


def quarantine_invalid_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine invalid or duplicate telemetry readings, flagging every failed rule.

    A single pass writes each reading, with all its columns, to the `verdict=sound` or
    `verdict=quarantine` partition. Returns the keys and error flags of the quarantined readings.
    """
    readings_df = read_table(spark, data_dir, "telemetry")
    with_first_id_df = add_first_occurrence_key(
        readings_df, columns_except(readings_df, ["row_id"]), "row_id", "first_row_id"
    )
    error_flags = reading_error_flags(settings.validation) | {
        "is_repeat": expr("first_row_id < row_id")
    }
    flagged_df = with_first_id_df.withColumns(error_flags).withColumns(
        {
            "first_row_id": expr("nullif(first_row_id, row_id)"),
            "verdict": expr(f"IF({' OR '.join(error_flags)}, 'quarantine', 'sound')"),
        }
    )
    saved_df = Output(spark, output_dir).save(
        "readings", flagged_df, partition_by=["verdict"]
    )
    quarantined_df = saved_df.filter("verdict = 'quarantine'")
    return quarantined_df.select(
        "row_id", "user_id", "timestamp", *error_flags, "first_row_id"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every table: type, missing values, distinct values and size."""
    profilers = dict.fromkeys(
        PROFILED_TABLES, lambda df: profile_columns(df.drop("row_id"))
    )
    return run_table_reports(spark, data_dir, profilers)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that have missing values, without the cost of counting distinct values."""
    return run_table_reports(
        spark, data_dir, dict.fromkeys(PROFILED_TABLES, profile_missing)
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's shape, column types, missing value count and logical size."""
    profilers = dict.fromkeys(SOURCES, lambda df: profile_table(df.drop("row_id")))
    return run_table_reports(spark, data_dir, profilers)


def driver_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's accelerometer data quality, and recommend imputation or deduplication."""
    accelerometer_df = read_table(spark, data_dir, "accelerometer_data").filter(
        "user_id IS NOT NULL"
    )
    return add_recommendations(score_quality(accelerometer_df, by=["user_id"])).drop(
        "features"
    )


def quality_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source's overall data quality, and recommend imputation or deduplication."""
    return add_recommendations(_score_sources(spark, data_dir))


def export_analysis_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    analysis_date: str | None = None,
) -> DataFrame:
    """Score, grade and rank the five sources, and export the summary as one JSON document.

    `analysis_date` defaults to today. Returns the document as read back, one row per source.
    """
    scores_df = _score_sources(spark, data_dir).drop("mean_variance")
    rank_sql = "row_number() OVER (ORDER BY quality_score DESC NULLS LAST, dataset)"
    ranked_df = scores_df.withColumns(
        {
            "quality_score_raw": expr("100 * quality_score"),
            "grade": grade_quality_score(col("quality_score")),
            "quality_rank": expr(rank_sql),
        }
    )
    sorted_entries_sql = (
        "array_sort(collect_list(entry), (a, b) -> a.quality_rank - b.quality_rank)"
    )
    summary_df = ranked_df.withColumn("entry", struct(*ranked_df.columns)).agg(
        lit(str(analysis_date or date.today())).alias("analysis_date"),
        *aliased_exprs(
            total_datasets="count(*)",
            total_samples="sum(samples)",
            total_features="sum(features)",
            data_quality=f"struct(avg(quality_score) AS overall_score, {sorted_entries_sql} AS datasets)",
        ),
    )

    path = Output(spark, output_dir).path("analysis_summary.json")
    summary_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    saved_df = spark.read.json(path, schema=summary_df.schema)
    return saved_df.selectExpr(
        "inline(data_quality.datasets)",
        "total_datasets",
        "total_samples",
        "total_features",
        "data_quality.overall_score",
    ).withColumn("overall_grade", grade_quality_score(col("overall_score")))


def _score_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = load_catalog(spark, data_dir, summarise=lambda _, df: score_quality(df))
    return union_named_tables(catalog.summaries)
