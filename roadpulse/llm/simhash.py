"""Near-duplicate document detection using SimHash fingerprints and Golay-code join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from roadpulse.llm.arrays import run_offsets
from roadpulse.llm.buckets import Buckets, Entries, map_buckets
from roadpulse.llm.components import (
    UnionFind,
    merge_similar_components,
    connected_components,
    relabel_components,
)
from roadpulse.llm.frames import (
    select_id_and_text,
    map_texts,
    sanitize_utf8,
    join_decisions,
)
from roadpulse.llm.golay import MAX_ERRORS, fuzzy_keys
from roadpulse.operators.joins import lookup_join
from roadpulse.runtime import checkpoint, staged

HASH_SEED = 42
FINGERPRINTS_PER_TASK = 200_000
KEY_BATCH_SIZE = 2_000
BUCKET_CAPACITY = 256
OVERFLOW_NEIGHBOURS = 8
TILE_BUCKETS = 8


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives.
    `component_id` is the smallest `doc_id` in the row's connected component. Buckets with more than
    `bucket_capacity` fingerprints are split across tasks without affecting the result.

    Long texts are not truncated. Null and blank texts have fingerprint zero and are matched like
    any other. Duplicate rows are preserved. A row with a null id can connect other rows but never
    supplies the component label; if isolated, its `component_id` is null. Empty input gives an
    empty result. Other columns are ignored, regardless of name.
    """
    hashed = select_id_and_text(docs).select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    with _with_components(hashed, max_distance, bucket_capacity) as clustered:
        component_stats = clustered.groupBy("component").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
        labeled = lookup_join(
            clustered,
            checkpoint(component_stats.filter("n > 1").drop("n")),
            ["component"],
        )
        component_id = coalesce("first", "doc_id").alias("component_id")
        return checkpoint(labeled.select("doc_id", "fingerprint", component_id))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each `near_duplicate_groups` component to the one row with the smallest id.

    Null ids sort last. Rows that share an id are clustered independently by their text. Within a
    component, ties on id are broken by the lowest text hash, and remaining ties arbitrarily.
    All columns pass through unchanged, regardless of name.
    """
    # Use hashes as join keys because, unlike the raw values, they are never null.
    join_keys = {"id_hash": xxhash64("doc_id"), "version": xxhash64("text")}
    columns = join_keys | {"fingerprint": fingerprint(sanitize_utf8(), shingle_words)}
    hashed = docs.select("doc_id", "text").withColumns(columns).drop("text")
    with _with_components(hashed, max_distance, BUCKET_CAPACITY) as clustered:
        duplicates = checkpoint(_find_duplicate_rows(clustered))

    joined, keep_one_col = join_decisions(docs, duplicates, **join_keys)
    deduplicated = joined.filter(isnull(keep_one_col))
    if not duplicates.filter("one_stays").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(col(keep_one_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(keep_one_col)


@contextmanager
def _with_components(
    hashed: DataFrame, max_distance: int, bucket_capacity: int
) -> Iterator[DataFrame]:
    """Stage the rows for a `with` block and yield them with each fingerprint's `component`."""
    if not 0 <= max_distance <= MAX_ERRORS:
        raise ValueError(f"max_distance must be from 0 to {MAX_ERRORS}")
    with staged(hashed) as fingerprints:
        components = cluster_fingerprints(fingerprints, max_distance, bucket_capacity)
        yield relabel_components(
            fingerprints.withColumn("component", col("fingerprint")), components
        )


def _find_duplicate_rows(clustered: DataFrame) -> DataFrame:
    """Return the distinct (`id_hash`, `version`) keys that have rows to drop.

    `one_stays` is true if one row with that key must be retained.
    """
    sort_key = struct(isnull("doc_id"), "doc_id", "version")
    component_stats = clustered.groupBy("component").agg(
        count("*").alias("n"), F.min(sort_key).alias("first")
    )
    representatives = component_stats.filter("n > 1").select(
        "component", xxhash64("first").alias("first")
    )
    duplicates = lookup_join(
        clustered, checkpoint(representatives), ["component"]
    ).filter("first IS NOT NULL")
    is_representative = (xxhash64(sort_key) == col("first")).alias("one_stays")
    key_counts = duplicates.groupBy("id_hash", "version", is_representative).count()
    return key_counts.filter("count > 1 OR NOT one_stays").drop("count")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash, setting each bit that is set in over half of its shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle is hashed with
    XXH64 after joining its words with spaces. A text shorter than `shingle_words` is one shingle.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(raw or b"", shingle_words) for raw in encoded], pa.int64()
        )

    return map_texts(lambda: hash_batch, "long", 4 << 20)(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_capacity: int
) -> DataFrame:
    """Return the `component` of each distinct fingerprint (as `id`) that has a near match."""

    def generate_bucket_keys(batch: pa.RecordBatch) -> Iterator[Entries]:
        values = batch["fingerprint"].to_numpy()
        for start in range(0, len(values), KEY_BATCH_SIZE):
            yield fuzzy_keys(values[start : start + KEY_BATCH_SIZE])

    def make_matcher(tile: pa.RecordBatch) -> Callable[[int], np.ndarray]:
        values = tile["id"].to_numpy()
        return (
            lambda position: _hamming_distance(values, values[position]) <= max_distance
        )

    # Size partitions by row count, not bytes: the keys are far larger than the input fingerprints.
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, fingerprints.count() // FINGERPRINTS_PER_TASK)
    distinct = fingerprints.select("fingerprint").distinct().repartition(num_partitions)
    verify = partial(_verify_candidates, max_distance=max_distance)
    schema = "a long, b long, is_link boolean"
    with staged(
        map_buckets(distinct, generate_bucket_keys, bucket_capacity, verify, schema)
    ) as results:
        components = connected_components(results.filter("is_link").distinct())
        overflow = results.filter("NOT is_link").selectExpr("a AS key", "b AS id")
        if overflow.isEmpty():
            return components
        items = overflow.select("id").distinct().withColumn("weight", lit(1))
        tile_weight = TILE_BUCKETS * bucket_capacity
        return merge_similar_components(
            components, overflow, items, make_matcher, tile_weight
        )


def _verify_candidates(buckets: Buckets, max_distance: int) -> pa.RecordBatch:
    """Return spanning edges for verified matches, plus the entries of oversized buckets.

    Entries in oversized buckets are compared here with only the next `OVERFLOW_NEIGHBOURS` entries.
    """
    offsets = run_offsets(buckets.keys)
    sizes = np.diff(offsets)
    remaining = np.repeat(offsets[1:], sizes) - np.arange(1, offsets[-1] + 1)
    lookahead = np.where(
        buckets.is_crowded, np.minimum(remaining, OVERFLOW_NEIGHBOURS), remaining
    )
    has_candidates = np.repeat(sizes > 1, sizes)
    values = buckets.ids[has_candidates]
    lookahead = lookahead[has_candidates]

    union_find = UnionFind(values)
    positions = np.arange(len(values))
    for step in range(1, lookahead.max(initial=0) + 1):
        positions = positions[lookahead[positions] >= step]
        matches = positions[
            _hamming_distance(values[positions], values[positions + step])
            <= max_distance
        ]
        union_find.unite(matches, matches + step)

    links = union_find.links()
    overflow = pa.record_batch({"a": buckets.keys, "b": buckets.ids}).filter(
        buckets.is_crowded
    )
    is_link = np.repeat([True, False], [len(links), len(overflow)])
    return pa.concat_batches([links, overflow]).append_column(
        "is_link", pa.array(is_link)
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
