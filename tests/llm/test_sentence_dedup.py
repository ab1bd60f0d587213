"""Tests that deduplication removes sentences covered by a previously seen span."""

import random

from roadpulse.llm.sentence_dedup import drop_repeated_sentences
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    make_paragraph,
    make_sentence,
)


def test_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    sentences_per_doc = [
        [make_sentence(rng.randrange(9)) for _ in range(rng.randrange(14))]
        for _ in range(150)
    ]
    seen_spans, expected = set(), {}
    for doc_id, sentences in enumerate(sentences_per_doc):
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            duplicate_indices |= (
                {start, start + 1, start + 2} if span in seen_spans else set()
            )
            seen_spans.add(span)
        expected[doc_id] = " ".join(
            sentence
            for n, sentence in enumerate(sentences)
            if n not in duplicate_indices
        )
    deduplicated_df = drop_repeated_sentences(
        make_documents(spark, map(" ".join, sentences_per_doc))
    )
    assert collect_by_doc_id(deduplicated_df, "text") == expected


def test_removes_only_long_duplicate_spans_ignoring_case_and_whitespace(spark):
    passage = make_paragraph("passage", 3)
    long_sentence = make_sentence("long", 30)
    opening = make_sentence("opening")
    closing = make_sentence("closing")
    texts = [
        f"{passage} Yes. No. Maybe.\n{long_sentence}",
        f"{opening} {passage.upper().replace(' ', '  ')}\n{closing}",
        f"{make_sentence(1)} Yes. No. Maybe. {make_sentence(2)}",
        f"{make_sentence(3)} {long_sentence} {make_sentence(4)}",
        make_paragraph("passage", 2),
    ]
    rows = drop_repeated_sentences(make_documents(spark, texts)).collect()
    deduplicated_texts = {
        1: f"{opening}\n{closing}",
        3: f"{make_sentence(3)} {make_sentence(4)}",
    }
    assert (
        collect_by_doc_id(rows, "text") == dict(enumerate(texts)) | deduplicated_texts
    )
    (span,) = collect_by_doc_id(rows, "removed_spans")[3]
    assert (texts[3][span.start : span.end], span.sentences) == (f"{long_sentence} ", 1)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = drop_repeated_sentences(docs).collect()
    assert len(rows) == 8
    assert collect_by_doc_id(rows, "text") == collect_by_doc_id(docs, "text") | {6: ""}
    assert_conflicting_columns_preserved(rows)


def test_handles_inputs_with_no_spans(spark):
    assert drop_repeated_sentences(make_documents(spark, [])).isEmpty()
    short_docs = make_documents(spark, ["Hi.", ""])
    assert collect_by_doc_id(drop_repeated_sentences(short_docs), "text") == {
        0: "Hi.",
        1: "",
    }
