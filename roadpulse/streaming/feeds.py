"""Helpers for reading tables as streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.selection import nan_to_null
from roadpulse.runtime import path_exists
from roadpulse.settings import StreamSettings
from roadpulse.sources.schemas import SCHEMAS
from roadpulse.sources.tables import Output

BatchHandler = Callable[[DataFrame, int], None]


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, settings: StreamSettings
) -> DataFrame:
    """Stream a table's Parquet files, oldest first, using its declared schema."""
    if not path_exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet does not exist")
    reader = spark.readStream.schema(SCHEMAS[name])
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", settings.bytes_per_batch)
    # Use a glob so the table can be either a single file or a directory.
    return nan_to_null(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))


def with_cached_batch(apply_batch: BatchHandler) -> BatchHandler:
    """Cache each micro-batch for the duration of a handler that reads it multiple times."""

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        try:
            apply_batch(batch.persist(), batch_id)
        finally:
            batch.unpersist()

    return wrapper


def run_stream(
    stream: DataFrame,
    apply_batch: BatchHandler,
    output: Output,
    settings: StreamSettings,
    output_mode: str = "append",
) -> None:
    """Call `apply_batch` with each micro-batch and its ID, blocking until the query terminates.

    Progress is checkpointed in the output directory. A later run resumes from the checkpoint and
    replays any uncommitted batch with the same ID and rows.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(apply_batch)
    if settings.trigger_interval:
        writer = writer.trigger(processingTime=settings.trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", output.path("progress")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
