"""Spark session setup, shared storage, and helpers for materializing intermediate results."""

from __future__ import annotations

import gc
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import roadpulse

# Pickle the few executor-side functions by value, so this package does not need to be installed
# on the executors.
cloudpickle.register_pickle_by_value(roadpulse)

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES_SETTING = "spark.roadpulse.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_CONCURRENT_ACTIONS = 8
# More GC-tracked objects than this means the worker imported libraries since the last gc.freeze().
MAX_TRACKED_OBJECTS = 10_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "roadpulse",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with AQE enabled. `master` defaults to the `spark-submit` value."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="roadpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/roadpulse/{prefix}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists on any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_path_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def remove_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Stage `rows` as a temporary Parquet table in the shared directory for a `with` block.

    Suited to wide tables that are read repeatedly, since each scan benefits from column pruning.
    A unique staging directory is created on entry and deleted on exit.
    """
    spark = rows.sparkSession
    staging_dir = new_temp_path(spark, "staged")
    try:
        writer = rows.write.option("parquet.enable.dictionary", False)
        writer.parquet(staging_dir, partitionBy=partition_by)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        remove_dir(spark, staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk in columnar format for the duration of a `with` block.

    Unlike `staged`, this preserves partitioning and ordering. Lost partitions are recomputed.
    """
    try:
        rows.persist(StorageLevel.DISK_ONLY).count()
        yield rows
    finally:
        rows.unpersist(blocking=True)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would otherwise use at most half of them.

    Intended for expensive per-row work. Larger scans are returned without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES)))


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side records, using Arrow to avoid launching tasks."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so straggler tasks do not block other actions."""
    spark = SparkSession.active()

    def run_in_session(item: Item) -> Result:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(lambda action: action(), actions)


class PrePickledFunction:
    """Wrapper that pickles a function once for reuse across thousands of short jobs."""

    def __init__(self, func: Callable[..., Any]) -> None:
        self._function = func
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args: Any) -> Any:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def freeze_gc() -> None:
    """Exclude objects from imported libraries from garbage collection. Call inside a task.

    Python workers run GC after every task, and scanning those objects each time can take longer
    than a short task itself.
    """
    if len(gc.get_objects()) > MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()
