"""Catalog of the five raw source tables, keyed by name."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.selection import has_columns, union_named_tables
from roadpulse.runtime import checkpoint, map_concurrently
from roadpulse.sources.schemas import DRIVER_TABLES, SENSOR_TABLES
from roadpulse.sources.tables import read_table

SOURCES = (*DRIVER_TABLES, *SENSOR_TABLES)

# Spark error conditions that indicate a missing, corrupt or malformed source.
_READ_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA|PATH_NOT_FOUND"
    "|MALFORMED_RECORD_IN_PARSING|CAST_INVALID_INPUT|PARQUET_TYPE_|COLUMN_ALREADY_EXISTS"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Catalog:
    """Loaded tables, error messages for skipped sources, and optional per-source summaries."""

    tables: Mapping[str, DataFrame]
    skipped: Mapping[str, str]
    summaries: Mapping[str, DataFrame]

    def gps_table(self) -> DataFrame:
        """Return the first source with "gps" in its name and both coordinate columns."""
        for name, df in self.tables.items():
            if "gps" in name.lower() and has_columns(df, "latitude", "longitude"):
                return df
        raise LookupError(f"no GPS source was loaded; skipped: {dict(self.skipped)}")

    def accelerometer_table(self) -> DataFrame:
        """Return the first source with "accelerometer" in its name or any `acc_` column."""
        for name, df in self.tables.items():
            if "accelerometer" in name.lower() or any(
                c.startswith("acc_") for c in df.columns
            ):
                return df
        raise LookupError(
            f"no accelerometer source was loaded; skipped: {dict(self.skipped)}"
        )

    def register_views(self) -> None:
        """Register each source as a temporary view of the same name."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = SOURCES,
    summarise: Callable[[str, DataFrame], DataFrame] | None = None,
) -> Catalog:
    """Load the sources, logging and skipping unreadable ones. Raise if none can be read.

    Corrupt data is only detected when a file is scanned. `summarise` builds a small summary from a
    source's name and DataFrame. It runs eagerly, so sources that fail during its scan are skipped too.
    """
    tables, skipped, summaries = {}, {}, {}

    def try_load_source(name: str) -> None:
        try:
            df = read_table(spark, data_dir, name)
            if summarise:
                summaries[name] = checkpoint(summarise(name, df))
            tables[name] = df
        except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
            if not isinstance(
                error, FileNotFoundError
            ) and not _READ_ERROR_PATTERN.search(str(error)):
                raise
            cause = (
                error.java_exception.getMessage()
                if isinstance(error, Py4JJavaError)
                else error
            )
            skipped[name] = str(cause).partition("\n")[0]
            logger.warning("skipping source %s: %s", name, skipped[name])

    map_concurrently(try_load_source, names)
    if not tables:
        raise FileNotFoundError(f"no source could be read from {data_dir}: {skipped}")
    return Catalog(
        {name: tables[name] for name in names if name in tables}, skipped, summaries
    )


def run_table_reports(
    spark: SparkSession,
    data_dir: str,
    reports: Mapping[str, Callable[[DataFrame], DataFrame]],
    name_column: str = "dataset",
) -> DataFrame:
    """Run each table's report concurrently and union the results, tagged with the table name."""
    results = map_concurrently(
        lambda name: reports[name](read_table(spark, data_dir, name)), reports
    )
    return union_named_tables(dict(zip(reports, results, strict=True)), name_column)
