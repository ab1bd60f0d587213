"""Distributed union-find, plus an exact search for edges missed by a cheaper first pass."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm.frames import coalesce_batches, map_groups
from roadpulse.operators.joins import lookup_join
from roadpulse.runtime import checkpoint, staged

EDGES_PER_TASK = 250_000
EDGE_SCHEMA = "a long, b long"

# Takes a tile's items and returns a function mapping an item index to a mask of similar items.
Matcher = Callable[[pa.RecordBatch], Callable[[int], np.ndarray]]


class UnionFind:
    """In-memory union-find over the ids in one task. The root of each set is its smallest id."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._nodes = np.unique(ids, return_inverse=True)
        self._parent = np.arange(len(self._ids))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge sets pairwise. `left` and `right` are indices into the original `ids` array."""
        left = self._parent[self._nodes[left]]
        right = self._parent[self._nodes[right]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._parent[self._parent], self._parent
            ):
                self._parent = grandparents
            left = self._parent[left]
            right = self._parent[right]

    def members(self) -> pa.RecordBatch:
        """Return each id with its root as `component`."""
        return pa.record_batch({"id": self._ids, "component": self._ids[self._parent]})

    def links(self) -> pa.RecordBatch:
        """Return a spanning forest with one edge from each non-root id to its root."""
        roots = self._ids[self._parent]
        non_roots = np.flatnonzero(self._ids != roots)
        return pa.record_batch({"a": self._ids[non_roots], "b": roots[non_roots]})


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each vertex `id` in the edge list (`a`, `b`) with the smallest id in its component.

    Each task runs union-find on about `links_per_task` edges. An id assigned to multiple local
    roots adds edges between those roots, and the resulting contracted graph is solved recursively.
    """
    return _contract_graph(edges, links_per_task, level=0)


def _contract_graph(edges: DataFrame, links_per_task: int, level: int) -> DataFrame:
    def find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, 2 * links_per_task):
            union_find = UnionFind(
                np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
            )
            union_find.unite(*np.arange(2 * len(batch)).reshape(2, -1))
            yield union_find.members()

    schema = "id long, component long"
    with staged(edges.select("a", "b")) as staged_edges:
        n_partitions = math.ceil(staged_edges.count() / links_per_task)
        if n_partitions <= 1:
            return checkpoint(
                staged_edges.coalesce(1).mapInArrow(find_local_roots, schema)
            )
        # Partition each edge by one endpoint, rehashed at every level so that long chains shrink by
        # a constant factor. Range partitioning splits a high-degree vertex's edges across tasks.
        endpoint_hash = least(xxhash64(lit(level), "a"), xxhash64(lit(level), "b"))
        partitioned_edges = staged_edges.repartitionByRange(
            n_partitions, endpoint_hash, "a", "b"
        )
        with staged(partitioned_edges.mapInArrow(find_local_roots, schema)) as roots:
            min_roots = checkpoint(
                roots.groupBy("id").agg(F.min("component").alias("component"))
            )
            root_edges = lookup_join(
                roots.toDF("id", "a"), min_roots.toDF("id", "b"), ["id"]
            )
            root_edges = root_edges.filter("a != b").select("a", "b").distinct()
            return checkpoint(
                relabel_components(
                    min_roots, _contract_graph(root_edges, links_per_task, level + 1)
                )
            )


def relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap `component` using the id-to-component mapping. Unmapped labels are left unchanged."""
    joined_df = lookup_join(df, components.toDF("component", "merged"), ["component"])
    return joined_df.withColumn("component", coalesce("merged", "component")).select(
        *df.columns
    )


def merge_similar_components(
    components: DataFrame,
    members: DataFrame,
    items: DataFrame,
    matcher: Matcher,
    tile_weight: int,
) -> DataFrame:
    """Merge components that have a pair of similar members (`key`, `id`) in the same bucket.

    `items` contains each member's `id`, `weight` and any columns `matcher` needs. A bucket's largest
    component by weight is not compared with itself, so a large, already connected duplicate cluster
    needs no internal comparisons. The remaining pairs are compared in tiles weighing about twice
    `tile_weight`, each of which emits only a spanning forest of its matches.
    """
    # Items cannot be split, so cap each item's weight at one chunk.
    weight = least("weight", lit(tile_weight)).alias("weight")
    weights = relabel_components(
        items.select("id", col("id").alias("component"), weight), components
    )
    with staged(members.join(weights, "id")) as labelled:
        weight_totals = labelled.groupBy("key", "component").agg(
            F.sum("weight").alias("weight")
        )
        buckets = weight_totals.groupBy("key").agg(
            F.max(struct("weight", "component"))["component"].alias("heaviest"),
            ceil(F.max("weight") / tile_weight).alias("inner_chunks"),
            ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias(
                "outer_chunks"
            ),
        )
        mixed_buckets = checkpoint(buckets.filter("outer_chunks > 0"))
        if mixed_buckets.isEmpty():
            return components
        candidates = lookup_join(labelled, mixed_buckets, ["key"]).filter(
            "heaviest IS NOT NULL"
        )
        tiles = _build_tiles(candidates.drop("weight").join(items, "id"), items.columns)
        edges = map_groups(
            tiles, "tile", lambda tile: _find_tile_edges(tile, matcher), EDGE_SCHEMA
        )
        return connected_components(edges.union(components.toDF("a", "b")))


def _build_tiles(df: DataFrame, item_cols: list[str]) -> DataFrame:
    """Build a tile per pair of chunks in a bucket, skipping pairs within its largest component."""
    is_outer = col("component") != col("heaviest")
    n_outer = col("outer_chunks")
    n_inner = col("inner_chunks")
    id_hash = xxhash64("id")
    chunk = when(is_outer, pmod(id_hash, n_outer)).otherwise(
        n_outer + pmod(id_hash, n_inner)
    )
    partners = sequence(
        lit(0).cast("long"), n_outer + when(is_outer, n_inner).otherwise(0) - 1
    )
    paired = df.withColumn("partner", explode(partners)).filter(col("partner") != chunk)
    tile_id = xxhash64("key", least(chunk, "partner"), greatest(chunk, "partner"))
    return paired.select(
        tile_id.alias("tile"), is_outer.alias("is_outer"), "component", *item_cols
    )


def _find_tile_edges(tile: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    components = tile["component"].to_numpy()
    similar_to = matcher(tile)
    union_find = UnionFind(components)
    for index in np.flatnonzero(tile["is_outer"].to_numpy(zero_copy_only=False)):
        matches = np.flatnonzero(similar_to(index) & (components != components[index]))
        if len(matches):
            union_find.unite(np.full_like(matches, index), matches)
    return union_find.links()
