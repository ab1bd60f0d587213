"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from roadpulse.llm import dimension_scan, jobs
from roadpulse.llm.dimension_scan import DimensionScan, Vectors
from roadpulse.llm.nearest_neighbours import (
    SearchConfig,
    VectorIndex,
    nearest_neighbours,
)
from roadpulse.runtime import create_local_dataframe


def make_embeddings(spark, records):
    return create_local_dataframe(
        spark, records, "vec_id long, embedding array<double>"
    )


def compute_recall(rows, vectors, query_ids, k):
    """Assert that ranks and scores are correct, then return recall@k."""
    true_positives = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id), key=lambda row: row.rank
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[r.vec_id] for r in neighbours], 1e-12
        )
        true_positives += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return true_positives / (k * len(query_ids))


def test_recall_on_sample_vectors(spark, sample_dir):
    embedding_rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    neighbours_df = jobs.similar_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(neighbours_df.collect(), vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )


def test_recall_with_varying_norms_duplicate_skew_and_small_tiles(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 40))
    vectors = centroids[rng.integers(0, 12, 3_000)] + rng.normal(size=(3_000, 40))
    vectors = np.round(vectors * rng.lognormal(3, 0.4, (3_000, 1)))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    config = SearchConfig(fit_rows=500, tuning_queries=60, tile_rows=200)
    rows = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), 10, config
    ).collect()
    assert compute_recall(rows, vectors, range(0, 3_000, 10), 10) >= 0.9


def test_indexes_all_duplicate_vectors_but_searches_only_lowest_ids(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::3] = 10.0
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(embeddings_df, fit_rows=600)
    assert index.sizes.all() and index.sizes.sum() == 600
    assert index.contenders(3).sizes.sum() == 400 + 4

    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (3, 300)"), 3
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 6, 9, 0, 3, 6]


def test_prunes_most_candidates_before_scoring(monkeypatch):
    scored_counts = []
    inner_products = dimension_scan._inner_products
    monkeypatch.setattr(
        dimension_scan,
        "_inner_products",
        lambda *args: scored_counts.append(len(args[2])) or inner_products(*args),
    )
    values = np.random.default_rng(1).normal(size=(5_000, 64))
    candidates = Vectors(np.arange(5_000), values)
    queries = Vectors(np.arange(50), values[:50])
    scan = DimensionScan(np.eye(64, dtype=np.float32), 10)
    hits = scan.search(queries, np.full(50, -np.inf), candidates)
    ground_truth = np.argsort(-(values[:50] @ values.T))[:, 1:11]
    assert (ground_truth[hits.queries] == hits.candidates[:, None]).any(
        axis=1
    ).mean() > 0.97
    assert sum(scored_counts) < 0.05 * 50 * 5_000


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0],
    ]
    embeddings_df = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [7.0, 7.0])]
    )
    embeddings_df = embeddings_df.selectExpr("*", "'mine' AS list", "'mine' AS score")
    rows = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    ).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_returns_no_neighbours_for_empty_inputs_or_single_vector(spark):
    empty_df = make_embeddings(spark, [])
    single_vector_df = make_embeddings(spark, [(0, [1.0])])
    for vectors, queries in (
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ):
        assert nearest_neighbours(vectors, queries).isEmpty()
