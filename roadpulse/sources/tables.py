"""Read raw tables and write job output, as Parquet or CSV with headers."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.operators.selection import LABEL, WIDE_TABLE_COLUMNS, nan_to_null
from roadpulse.runtime import new_temp_path, map_concurrently, path_exists
from roadpulse.sources.csv_files import read_csv, with_row_ids, cast_columns, write_csv
from roadpulse.sources.schemas import DRIVER_KINDS, SCHEMAS, SENSOR_TABLES

# Spark config keys that specify the source names of the user ID and label columns.
COLUMN_CONFIG_KEYS = {
    "user_id": "spark.roadpulse.userColumn",
    LABEL: "spark.roadpulse.labelColumn",
}

# Relative CSV paths for data directories that store driver records and sensor feeds separately.
_CSV_SUBFOLDER_PATHS = {
    **{table: [f"raw/{kind}.csv"] for kind, table in DRIVER_KINDS.items()},
    **{table: [f"external/{table}.csv"] for table in SENSOR_TABLES},
}

# Output suffixes that imply a type-preserving format. All are written as Parquet.
_TYPED_SUFFIXES = (".parquet", ".pkl", ".pickle")

# Wide tables are mostly unique doubles, so dictionary encoding costs time and saves no space. Row
# groups are kept small because a task buffers one in memory per open file.
_WIDE_TABLE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 32 << 20,
    "compression": "zstd",
}
_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table and convert NaN to null, so missing values have one representation."""
    return nan_to_null(read_source_table(spark, data_dir, name))


def read_source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet`, falling back to CSV. Raise if neither exists.

    Columns configured through COLUMN_CONFIG_KEYS are renamed to `user_id` and `target`. A sensor
    feed without `row_id` gets one in file order, used to break timestamp ties or to order rows
    when there is no timestamp.
    """
    relative_paths = [
        f"{name}.parquet",
        f"{name}.csv",
        *_CSV_SUBFOLDER_PATHS.get(name, ()),
    ]
    candidate_paths = [
        f"{data_dir}/{relative_path}" for relative_path in relative_paths
    ]
    path = next((path for path in candidate_paths if path_exists(spark, path)), None)
    if path is None:
        raise FileNotFoundError(f"{data_dir} holds none of {relative_paths}")
    is_csv = path.endswith(".csv")
    df = read_csv(spark, path) if is_csv else spark.read.parquet(path)

    is_sensor_feed = name in SENSOR_TABLES or {"timestamp", "speed_kmh", "speed"} & set(
        df.columns
    )
    if is_sensor_feed and "row_id" not in df.columns:
        df = with_row_ids(df)
    for canonical_name, config_key in COLUMN_CONFIG_KEYS.items():
        if (
            source_name := spark.conf.get(config_key, canonical_name)
        ) != canonical_name and source_name in df.columns:
            df = df.drop(canonical_name).withColumnRenamed(source_name, canonical_name)
    if is_csv:
        schema = SCHEMAS.get(name, ())
        df = cast_columns(
            df, {field.name: field.dataType.simpleString() for field in schema}
        )
    if dict(df.dtypes).get("timestamp", "timestamp_ntz") != "timestamp_ntz":
        df = df.withColumn("timestamp", col("timestamp").cast("timestamp_ntz"))
    return df


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `path` with a Parquet table and return a DataFrame that reads it."""
    is_wide = len(df.columns) >= WIDE_TABLE_COLUMNS
    writer = df.write.options(**_WIDE_TABLE_OPTIONS) if is_wide else df.write
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily allow each task to write to `folders` partition directories concurrently.

    Otherwise Spark sorts each task's rows by partition, which spills wide tables to disk.
    """
    previous_limit = spark.conf.get(_MAX_WRITERS_CONFIG_KEY)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_WRITERS_CONFIG_KEY, max(int(previous_limit), folders + 1))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONFIG_KEY, previous_limit)


class Output:
    """Output directory for a job's tables. Writing an existing table overwrites it.

    Defaults to a unique path under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_temp_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the output path for the named table."""
        return f"{self.folder}/{name}"

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it."""
        return write_parquet(df, self.path(name), partition_by)

    def save_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Write Parquet tables concurrently and return DataFrames that read them, keyed by name."""
        saved_dfs = map_concurrently(
            lambda name: self.save(name, tables[name], partition_by), tables
        )
        return dict(zip(tables, saved_dfs, strict=True))

    def export(self, file_name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet for Parquet or pickle suffixes, and as CSV otherwise."""
        stem, suffix = posixpath.splitext(file_name)
        if suffix in _TYPED_SUFFIXES:
            return self.save(f"{stem}.parquet", df)
        return write_csv(df, self.path(f"{stem}.csv"))
