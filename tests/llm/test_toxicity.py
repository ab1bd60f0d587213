"""Tests for the toxicity classifier, evaluated on held-out documents."""

import zlib

import numpy as np

from roadpulse.llm import jobs
from roadpulse.llm.toxicity import ToxicityModel, TrainingConfig, fit_toxicity
from roadpulse.runtime import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    make_words,
)


def make_labels(spark, records):
    return create_local_dataframe(spark, records, "doc_id long, toxic int")


def test_classifies_held_out_sample_documents(spark, large_sample_dir):
    labels = collect_by_doc_id(
        spark.read.parquet(f"{large_sample_dir}/labels.parquet"), "toxic"
    )
    rows = jobs.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.5).mean() > 0.75
    assert (clean_scores >= 0.5).mean() < 0.01


def test_skip_grams_separate_classes_that_unigrams_cannot(spark):
    # Synthetic labelling rule: a text is toxic if "you" comes two words before "turnip".
    phrases = ("turnip {} you", "you {} turnip")
    texts = [
        " ".join(
            [
                *make_words(n, 4),
                phrases[n % 2].format(*make_words(f"gap {n}", 1)),
                *make_words(-n - 999, 4),
            ]
        )
        for n in range(400)
    ]
    docs = make_documents(spark, texts)
    labels = make_labels(spark, [(n, n % 2) for n in range(300)])
    model = fit_toxicity(docs, labels, TrainingConfig(max_rows=250))
    scores = collect_by_doc_id(
        ToxicityModel.from_table(model.to_table(spark)).score(docs), "score"
    )
    assert all((scores[n] >= 0.5) == n % 2 for n in range(300, 400))
    assert len(model.features) < 100

    retrained_model = fit_toxicity(
        docs.repartition(3), labels.union(labels), TrainingConfig(max_rows=250)
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    labels = make_labels(
        spark, [(1, 0), (2, None), (4, 0), (5, 1), (5, 0), (None, 1), (99, 1)]
    )
    rows = fit_toxicity(docs, labels).score(docs).collect()
    scores = collect_by_doc_id(rows, "score")
    assert len(rows) == 8 and all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[1] == scores[2] == scores[3] and scores[4] == scores[6] < 0.5 < scores[5]
    )
    assert_conflicting_columns_preserved(rows)


def test_predicts_non_toxic_when_trained_without_labels(spark):
    model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert model.score(make_documents(spark, [])).isEmpty()
    assert model.score(make_documents(spark, ["anything"])).first().score < 0.5
