"""Approximate nearest neighbour search by inner product, using an IVF index and adaptive scan."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    mode,
    pmod,
    sequence,
    xxhash64,
)

from roadpulse.llm.arrays import lengths_to_offsets
from roadpulse.llm.dimension_scan import DimensionScan, Vectors, normalize_vectors
from roadpulse.llm.frames import bounded_sample, map_groups
from roadpulse.operators.joins import lookup_join
from roadpulse.runtime import checkpoint, create_local_dataframe, staged

log = logging.getLogger(__name__)

SAMPLE_ROWS_PER_LIST = 16
KMEANS_ITERATIONS = 8
BATCH_ROWS = 1_024
# The first pass scans the nearest 1/N of the probed lists to set each query's score threshold for
# the remaining lists.
FIRST_PASS_DIVISOR = 8

_HIT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Target recall and limits on the data held in memory per machine.

    Centroids are fitted on `fit_rows` vectors, and the probe count is tuned on `tuning_queries`
    queries. A task compares about `tile_rows` queries with as many vectors at a time.
    """

    recall: float = 0.97
    fit_rows: int = 32_768
    tuning_queries: int = 256
    tile_rows: int = 8_192


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate top `k` vectors by inner product for each query.

    Both inputs have `vec_id` and `embedding`. The result has `query_id`, a 1-based `rank`, `vec_id`
    and the exact `score` in double precision. A query never matches its own id, and gets all
    candidates if there are fewer than `k`. Ties are broken by the smaller `vec_id`. Recall against
    brute force on the tuning queries is logged.

    Rows are dropped if their id is null, or their vector is null, is zero, has null or non-finite
    values, or does not have the most common dimension. For duplicate ids, the greatest vector is
    kept. If either input has no valid rows, the result is empty. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    dimensions = vectors.select(mode(F.size("embedding"), deterministic=True)).first()[
        0
    ]
    queries = checkpoint(_deduplicate_vectors(queries, dimensions))
    if queries.isEmpty():
        schema = "query_id long, rank int, vec_id long, score double"
        return create_local_dataframe(vectors.sparkSession, [], schema)

    index = VectorIndex.build(
        _deduplicate_vectors(vectors, dimensions), config.fit_rows
    )
    sample = _to_vectors(
        bounded_sample(queries, "vec_id", config.tuning_queries).toArrow()
    )
    ground_truth = index.brute_force(sample, k).toArrow()
    n_probes = index.probes_to_find(ground_truth, sample, config.recall)
    neighbours = checkpoint(
        index.contenders(k).search(queries, k, n_probes, config.tile_rows)
    )

    if len(ground_truth):
        expected = broadcast(neighbours.sparkSession.createDataFrame(ground_truth))
        recall = neighbours.join(
            expected, ["query_id", "vec_id"], "semi"
        ).count() / len(ground_truth)
        log.info(
            "probed %d of %d lists for a recall of %.3f",
            n_probes,
            len(index.centres),
            recall,
        )
    return neighbours.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class VectorIndex:
    """Inverted file (IVF) index assigning each vector to a `list` by centroid cosine similarity."""

    entries: DataFrame
    centres: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, fit_rows: int) -> VectorIndex:
        """Fit about sqrt(n) centroids for n vectors and assign each vector to the nearest one."""
        with staged(vectors) as stored:
            sample = _to_vectors(
                bounded_sample(stored, "vec_id", fit_rows).toArrow()
            ).values
            # Deduplicate the sample, since identical initial centroids would leave lists empty.
            sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
            n_lists = min(
                math.isqrt(stored.count()),
                math.ceil(len(sample) / SAMPLE_ROWS_PER_LIST),
            )
            centroids = _fit_centroids(normalize_vectors(sample)[0], n_lists)

            def assign_lists(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in _parts(batches):
                    nearest = _centroid_similarity(
                        _to_vectors(batch).values, centroids
                    ).argmax(axis=1)
                    yield batch.append_column("list", pa.array(nearest))

            entries = checkpoint(
                stored.mapInArrow(assign_lists, f"{stored.schema.toDDL()}, list long")
            )
        return cls(entries, centroids)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of vectors in each list."""
        sizes = np.zeros(len(self.centres), np.int64)
        for list_id, size in self.entries.groupBy("list").count().collect():
            sizes[list_id] = size
        return sizes

    def contenders(self, k: int) -> VectorIndex:
        """Return the index without duplicate vectors that cannot be in any query's top `k`.

        Identical vectors tie, and ties are broken by the smaller id, so only the first `k` copies
        can be returned, plus one more if the query is among them. Pruning the rest preserves the
        true neighbours and avoids an all-pairs comparison within large groups of duplicates.
        """
        group_keys = ["list", "digest"]
        hashed = self.entries.withColumn("digest", xxhash64("embedding"))
        # Spark pushes the row number limit down to each task, before the ids are shuffled.
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy("vec_id")
        )
        ranked = hashed.select(
            *group_keys, col("vec_id").alias("last_id"), row_number.alias("place")
        )
        cutoffs = checkpoint(ranked.filter(col("place") == k + 1).drop("place"))
        if cutoffs.isEmpty():
            return self
        pruned = lookup_join(hashed, cutoffs, group_keys).filter(
            "last_id IS NULL OR vec_id <= last_id"
        )
        return VectorIndex(pruned.select(*self.entries.columns), self.centres)

    def brute_force(self, queries: Vectors, k: int) -> DataFrame:
        """Return the exact neighbours of a small set of queries, with each neighbour's `list`."""

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _parts(batches):
                batch = batch.sort_by("vec_id")
                ids, values = _to_vectors(batch)
                scores = queries.values.astype(np.float64) @ values.T
                top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                hits = {
                    "query_id": np.repeat(queries.ids, top_indices.shape[1]),
                    "vec_id": ids[top_indices].ravel(),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                    "list": batch["list"].take(top_indices.ravel()),
                }
                yield pa.record_batch(hits)

        hits = self.entries.mapInArrow(scan, f"{_HIT_SCHEMA}, list long")
        return _rank_top_k(hits.filter("query_id != vec_id"), k)

    def probes_to_find(
        self, ground_truth: pa.Table, queries: Vectors, recall: float
    ) -> int:
        """Return the number of lists to probe to reach the target recall on these queries."""
        list_ranks = _rank_lists_by_similarity(queries.values, self.centres).argsort(
            axis=1
        )
        ranks_by_query = dict(zip(queries.ids.tolist(), list_ranks))
        probe_counts = [
            ranks_by_query[hit["query_id"]][hit["list"]] + 1
            for hit in ground_truth.to_pylist()
        ]
        return int(np.quantile(probe_counts or [1], recall, method="higher"))

    def search(
        self, queries: DataFrame, k: int, n_probes: int, tile_rows: int
    ) -> DataFrame:
        """Scan each query's nearest lists, then scan its other probed lists for higher scores."""
        centroids, sizes = self.centres, self.sizes

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _parts(batches):
                order = _rank_lists_by_similarity(_to_vectors(batch).values, centroids)
                min_lists = (np.cumsum(sizes[order], axis=1) <= k).sum(
                    axis=1, keepdims=True
                ) + 1
                ranks = np.arange(len(centroids))
                is_near = ranks < np.maximum(
                    min_lists, math.ceil(n_probes / FIRST_PASS_DIVISOR)
                )
                for name, mask in (
                    ("near", is_near),
                    ("far", ~is_near & (ranks < n_probes)),
                ):
                    lists = pa.ListArray.from_arrays(
                        lengths_to_offsets(mask.sum(axis=1)), order[mask]
                    )
                    batch = batch.append_column(name, lists)
                yield batch

        schema = f"{queries.schema.toDDL()}, near array<long>, far array<long>"
        routes = checkpoint(queries.mapInArrow(route_queries, schema))
        scan = DimensionScan(_random_rotation(centroids.shape[1]), k)

        def probe(routed_queries: DataFrame, lists_col: str) -> DataFrame:
            probes = routed_queries.select(
                "vec_id", "embedding", "floor", explode(lists_col).alias("list")
            )
            return self._scan_lists(probes.fillna(-math.inf, "floor"), scan, tile_rows)

        first_pass = checkpoint(
            _rank_top_k(probe(routes.withColumn("floor", lit(-math.inf)), "near"), k)
        )
        thresholds = first_pass.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        second_pass = probe(
            routes.join(thresholds.hint("merge"), "vec_id", "left"), "far"
        )
        return _rank_top_k(first_pass.drop("rank").union(second_pass), k)

    def _scan_lists(
        self, probes: DataFrame, scan: DimensionScan, tile_rows: int
    ) -> DataFrame:
        """Compare every query chunk with every vector chunk within each probed list."""

        def scan_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
            is_query = tile["floor"].is_valid()
            query_rows = tile.filter(is_query)
            vector_rows = tile.filter(pc.invert(is_query))
            queries = _to_vectors(query_rows, len(scan.rotation))
            candidates = _to_vectors(vector_rows.sort_by("vec_id"), len(scan.rotation))
            hits = scan.search(queries, query_rows["floor"].to_numpy(), candidates)
            columns = [
                queries.ids[hits.queries],
                candidates.ids[hits.candidates],
                hits.scores,
            ]
            return pa.record_batch(columns, ["query_id", "vec_id", "score"])

        def assign_tiles(
            df: DataFrame, query_chunk: Column, vector_chunk: Column
        ) -> DataFrame:
            # `chunks` is safe to broadcast because it has at most one row per list.
            chunked = df.join(broadcast(chunks), "list").select(
                *df.columns, query_chunk.alias("i"), vector_chunk.alias("j")
            )
            return chunked.withColumn("tile", xxhash64("list", "i", "j")).drop(
                "list", "i", "j"
            )

        counts = [
            (
                list_id,
                math.ceil(n_queries / tile_rows),
                math.ceil(self.sizes[list_id] / tile_rows),
            )
            for list_id, n_queries in probes.groupBy("list").count().collect()
            if self.sizes[list_id]
        ]
        chunks = create_local_dataframe(
            probes.sparkSession, counts, "list long, asking long, listed long"
        )
        tiles = assign_tiles(
            probes, _hash_chunk_id("asking"), _explode_chunk_ids("listed")
        ).unionByName(
            assign_tiles(
                self.entries, _explode_chunk_ids("asking"), _hash_chunk_id("listed")
            ),
            allowMissingColumns=True,
        )
        return map_groups(tiles, "tile", scan_tile, _HIT_SCHEMA)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    dtype = "float" if dict(df.dtypes)["embedding"] == "array<float>" else "double"
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{dtype}>")
    )
    # Spark orders NaN above infinity, so the upper bound check also rejects NaN.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = F.size(array_compact("embedding")) == F.size("embedding")
    return typed.filter(
        isnotnull("vec_id") & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def _deduplicate_vectors(df: DataFrame, dimensions: int | None) -> DataFrame:
    valid_vectors = df.filter(F.size("embedding") == dimensions)
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(window)).filter(col("rank") <= k)


def _hash_chunk_id(count_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(count_col))


def _explode_chunk_ids(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def _to_vectors(rows: pa.Table | pa.RecordBatch, dimensions: int = -1) -> Vectors:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return Vectors(rows["vec_id"].to_numpy(), values.reshape(len(rows), dimensions))


def _centroid_similarity(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return normalize_vectors(vectors)[0] @ centroids.T


def _rank_lists_by_similarity(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-_centroid_similarity(vectors, centroids), axis=1, kind="stable")


def _fit_centroids(unit_vectors: np.ndarray, n_lists: int) -> np.ndarray:
    """Run spherical k-means, initialized with the first vectors of a randomly ordered sample."""
    centroids = unit_vectors[:n_lists].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) / BATCH_ROWS)
        ):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_used = sums.any(axis=1)
        centroids[is_used] = normalize_vectors(sums[is_used])[0]
    return centroids


def _random_rotation(dimensions: int) -> np.ndarray:
    noise = np.random.default_rng(0).standard_normal((dimensions, dimensions))
    return np.linalg.qr(noise)[0].astype(np.float32)
