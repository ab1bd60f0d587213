"""Tests that token IDs match the SentencePiece library and decode back to the original text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from roadpulse.llm import jobs
from roadpulse.llm.tokenization import Codec, decode, encode, load_model, read_model
from roadpulse.runtime import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    make_paragraph,
)

FRAGMENTS = st.sampled_from(
    ["the", "ing", "a", "ss", " ", "   ", "\n", "=", "é", "語", "😀", "<s>"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=30).map("".join)


@pytest.fixture(scope="module")
def coders():
    return Codec(**read_model(load_model())), SentencePieceProcessor(
        model_proto=load_model()
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encoding_matches_sentencepiece_and_round_trips(coders, texts):
    codec, reference = coders
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encodes_very_long_words(coders):
    codec, reference = coders
    texts = ["ab" * 3_000, " " * 1_001]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("has_bytes", [True, False])
def test_unigram_model_selects_highest_scoring_segmentation(has_bytes):
    # Build a synthetic unigram model from the same vocabulary, with artificial scores.
    model = sentencepiece_model_pb2.ModelProto.FromString(load_model())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = has_bytes
    model.normalizer_spec.remove_extra_whitespaces = not has_bytes
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -((piece_id + 1) ** 0.25)
        if piece.type == piece.BYTE and not has_bytes:
            piece.type = piece.CONTROL
    serialized_model = model.SerializeToString()
    texts = [make_paragraph(n, 2) for n in range(50)] + [
        "  spaced   out ",
        "𝒳𝒴 and 𝒵",
        "𝒳",
        "",
    ]
    expected = SentencePieceProcessor(model_proto=serialized_model).encode(texts)
    assert (
        Codec(**read_model(serialized_model)).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_matches_sentencepiece_on_sample_corpus(spark, sample_dir, coders):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    rows = jobs.document_tokens(spark, sample_dir).collect()
    assert collect_by_doc_id(rows, "token_ids") == {
        n: coders[1].encode(text) for n, text in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_edge_case_rows_round_trip(spark):
    docs = make_edge_case_documents(spark)
    model = load_model()
    rows = decode(encode(docs, model).drop("text"), model).collect()
    assert len(rows) == 8 and collect_by_doc_id(rows, "text") == collect_by_doc_id(
        docs, "text"
    )
    assert [collect_by_doc_id(rows, "token_ids")[n] for n in (1, 2)] == [None, []]
    assert_conflicting_columns_preserved(rows)
    assert encode(make_documents(spark, []), model).isEmpty()


def test_decodes_special_and_invalid_token_ids(spark, coders):
    hello_ids = coders[1].encode("hello")
    sequences = [[1, *hello_ids, 2], [3 + 0xE8, 3 + 0xAA], [0], [None], [10**6]]
    tokens_df = create_local_dataframe(
        spark, enumerate(sequences), "doc_id long, token_ids array<int>"
    )
    expected = [coders[1].decode(ids) for ids in [*sequences[:3], [0], [0]]]
    assert collect_by_doc_id(decode(tokens_df, load_model()), "text") == dict(
        enumerate(expected)
    )
