"""Helpers for reading corpus tables, joining results back to them, and running Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, StringType

from roadpulse.functions.columns import column, total
from roadpulse.llm.arrays import run_offsets, slices_by_size
from roadpulse.runtime import get_broadcast_threshold, get_path_size_bytes

MIN_SPLIT_BYTES = 4 << 20
OUTPUT_BATCH_ROWS = 10_000
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet`, repartitioning across all cores if it is too small to be split."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = get_path_size_bytes(spark, path) < parallelism * MIN_SPLIT_BYTES
    return df.repartition(parallelism) if is_small else df


def sanitize_utf8(col_name: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(column(col_name).cast("string"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid column name collisions in operators."""
    return docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by lowest hash of `key`, independent of partitioning."""
    key_hash = shiftrightunsigned(xxhash64(key), 1)
    n_rows = df.count()
    # Pre-filter so that each task does not send `max_rows` rows to the final sort.
    fraction = (2 * max_rows + 100) / max(n_rows, 1)
    return df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash).limit(max_rows)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_join_hint(df: DataFrame) -> DataFrame:
    """Estimate a materialized table's size and hint a broadcast join if small, else sort-merge."""
    sizes = [lit(8 * (len(df.columns) + 1)).cast("long")]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(zeroifnull(octet_length(column(field.name))))
        elif isinstance(field.dataType, ArrayType):
            item_bytes = 1 if isinstance(field.dataType.elementType, BooleanType) else 8
            sizes.append(
                zeroifnull(array_size(column(field.name))).cast("long") * item_bytes
            )
    threshold = get_broadcast_threshold(df.sparkSession)
    is_small = (df.select(F.sum(total(sizes))).first()[0] or 0) <= threshold
    return df.hint("broadcast" if is_small else "merge")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, **keys: Column
) -> tuple[DataFrame, str]:
    """Left-join the single non-key column of `decisions`; return the result and that column's alias.

    `keys` maps each join key of `decisions` to the matching expression on `docs`.
    """
    aliases = {name: unique_column_name(docs, f"_{name}") for name in decisions.columns}
    (decision_col,) = (aliases[name] for name in aliases if name not in keys)
    condition = [expr == col(aliases[name]) for name, expr in keys.items()]
    joined = docs.join(
        with_join_hint(decisions).toDF(*aliases.values()), condition, "left"
    )
    return joined.drop(*(aliases[name] for name in keys)), decision_col


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python, unless the session already sets it.

    With Spark's 64 MB default, every running task holds several times that much off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def map_texts(
    make_transform: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    slice_bytes: int,
) -> Callable[..., Column]:
    """Build an Arrow UDF that processes about `slice_bytes` of its first (text) column at a time.

    `make_transform` runs once per task and returns a function that maps column slices to results.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices_by_size(columns[0], slice_bytes):
                yield transform(*(values[row_slice] for values in columns))
            _release_memory()

    use_small_batches(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_groups(
    df: DataFrame,
    key: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group by an integer key and apply `transform` to each group. Callers must bound group size.

    Unlike `applyInArrow`, this transfers many small groups in a single batch.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from coalesce_batches(
            map(transform, _iter_groups(batches, key)), OUTPUT_BATCH_ROWS
        )
        _release_memory()

    use_small_batches(df.sparkSession)
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_rows`. The last may be smaller."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _release_memory() -> None:
    """Release unused memory from both pools, or reused workers would retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        offsets = run_offsets(keys).tolist()
        for start, end in zip(offsets, offsets[1:]):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)
