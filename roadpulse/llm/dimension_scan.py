"""Top-k vector search that scans dimensions in blocks and prunes unlikely candidates early.

Based on ADSampling (Gao and Long, SIGMOD 2023). After a random rotation, the fraction of a squared
distance contributed by the first d of D dimensions follows Beta(d / 2, (D - d) / 2). This gives a
hypothesis test for whether a candidate is close enough to enter the query's top k.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

QUERY_BATCH_SIZE = 256
INITIAL_CANDIDATE_BATCH_SIZE = 64
MAX_CANDIDATE_BATCH_SIZE = 1_024
SCORING_BATCH_VALUES = 1 << 20
# Tolerance for float32 rounding error in squared distances between unit vectors.
ROUNDING_TOLERANCE = 1e-4


class Vectors(NamedTuple):
    """Vector ids and a matrix with one row per id."""

    ids: np.ndarray
    values: np.ndarray


class Hits(NamedTuple):
    """Search results as parallel arrays of query indices, candidate indices and scores."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray

    def joined(self, *others: Hits) -> Hits:
        """Concatenate these hits with `others`."""
        return Hits(*map(np.concatenate, zip(self, *others)))

    def best(self, k: int) -> tuple[Hits, np.ndarray]:
        """Return each query's top `k` hits and 0-based ranks, breaking ties by candidate order."""
        order = np.lexsort((self.candidates, -self.scores, self.queries))
        queries = self.queries[order]
        ranks = np.arange(len(order)) - np.searchsorted(queries, queries)
        return Hits(*(arr[order[ranks < k]] for arr in self)), ranks[ranks < k]


NO_HITS = Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors as float32, along with their original norms."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return (scaled / norms).astype(np.float32), (norms * max_abs).ravel()


@dataclass(frozen=True)
class DimensionScan:
    """Top-k maximum inner product search over the vectors in one task.

    A candidate is pruned once its partial distance is more than `deviations` standard deviations
    above the value expected for a candidate exactly at the top-k threshold.
    """

    rotation: np.ndarray
    k: int
    block_columns: int = 16
    deviations: float = 2.5

    def search(
        self, query_set: Vectors, min_scores: np.ndarray, candidate_set: Vectors
    ) -> Hits:
        """Return each query's top-k hits that meet its minimum score, excluding its own id."""
        (query_ids, queries), (ids, vectors) = query_set, candidate_set
        (query_blocks, query_norms), (blocks, norms) = map(
            self._blocks, (queries, vectors)
        )
        results = []
        for query_start in range(0, len(queries), QUERY_BATCH_SIZE):
            rows = slice(query_start, query_start + QUERY_BATCH_SIZE)
            hits, cutoffs, start = NO_HITS, min_scores[rows].copy(), 0
            while start < len(vectors):
                # Start with small batches so score cutoffs rise before most candidates are scanned.
                columns = slice(
                    start,
                    start
                    + min(
                        MAX_CANDIDATE_BATCH_SIZE,
                        max(INITIAL_CANDIDATE_BATCH_SIZE, start),
                    ),
                )
                min_cosines = (cutoffs / query_norms[rows])[:, None] / norms[columns]
                radii = 2 + ROUNDING_TOLERANCE - 2 * min_cosines
                radii[query_ids[rows, None] == ids[columns]] = -1.0
                block_pairs = [
                    (q[rows], v[columns]) for q, v in zip(query_blocks, blocks)
                ]
                left, right = self._survivors(block_pairs, radii)
                scores = _inner_products(queries[rows], vectors[columns], left, right)
                new_hits = (
                    arr[scores >= cutoffs[left]]
                    for arr in (left, right + start, scores)
                )
                hits, ranks = hits.joined(Hits(*new_hits)).best(self.k)
                cutoffs[hits.queries[ranks == self.k - 1]] = hits.scores[
                    ranks == self.k - 1
                ]
                start = columns.stop
            results.append(hits._replace(queries=hits.queries + query_start))
        return NO_HITS.joined(*results)

    def _blocks(self, vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the rotated unit vectors split into column blocks, and the original norms."""
        normalized, norms = normalize_vectors(vectors)
        starts = range(0, len(self.rotation), self.block_columns)
        return [
            normalized @ self.rotation[:, i : i + self.block_columns] for i in starts
        ], norms

    def _survivors(
        self, blocks: list[tuple[np.ndarray, np.ndarray]], radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of pairs whose squared distance is estimated to be within `radii`."""
        active = np.arange(radii.size)
        bounds = radii.ravel()
        distances = np.zeros(radii.size, np.float32)
        scanned_dims = 0
        n_dims = len(self.rotation)
        for queries, vectors in blocks:
            if 10 * len(active) > radii.size:
                # While many pairs remain, a dense matrix product is cheaper than gathering rows.
                squared_norms = np.add.outer(
                    (queries**2).sum(axis=1), (vectors**2).sum(axis=1)
                )
                distances += (squared_norms - 2 * queries @ vectors.T).ravel()[active]
            else:
                left, right = np.divmod(active, radii.shape[1])
                distances += ((queries[left] - vectors[right]) ** 2).sum(axis=1)
            scanned_dims += queries.shape[1]
            mean = scanned_dims / n_dims
            max_fraction = mean + self.deviations * np.sqrt(
                mean * (1 - mean) / (n_dims / 2 + 1)
            )
            unpruned = np.flatnonzero(distances <= min(max_fraction, 1.0) * bounds)
            active = active[unpruned]
            bounds = bounds[unpruned]
            distances = distances[unpruned]
        return np.divmod(active, radii.shape[1])


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left))
    batch_size = max(1, SCORING_BATCH_VALUES // queries.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (
            queries[left[batch]].astype(np.float64) * vectors[right[batch]]
        ).sum(axis=1)
    return scores
