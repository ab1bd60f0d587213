"""Tests that output columns overwrite same-named input columns, regardless of case or type."""

import pytest

from roadpulse.llm.decontamination import flag_contaminated
from roadpulse.llm.licenses import scan_licenses
from roadpulse.llm.line_dedup import drop_similar_lines
from roadpulse.llm.sentence_dedup import drop_repeated_sentences
from roadpulse.llm.sharding import assign_shards
from roadpulse.llm.simhash import near_duplicate_groups
from roadpulse.llm.tokenization import encode, load_model
from roadpulse.llm.toxicity import fit_toxicity
from tests.llm.corpus import make_documents, make_paragraph


def flag_itself(docs):
    return flag_contaminated(docs, docs.selectExpr("7 AS item_id", "*"))


def score_as_harmless(docs):
    return fit_toxicity(docs, docs.selectExpr("0 AS toxic", "*")).score(docs)


def place_in_one_shard(docs):
    return assign_shards(docs, [3], slots=7)


def encode_and_verify(docs):
    return encode(docs, load_model(), verify=True)


@pytest.mark.parametrize(
    "operator, expected",
    [
        (flag_itself, {"contaminated": True, "item_ids": [7]}),
        (drop_repeated_sentences, {"removed_spans": []}),
        (score_as_harmless, {"score": pytest.approx(0.25, abs=0.25)}),
        (drop_similar_lines, {"removed_lines": 0}),
        (near_duplicate_groups, {"component_id": 0}),
        (place_in_one_shard, {"shard": 3}),
        (scan_licenses, {"license": None, "licenses": []}),
        (encode_and_verify, {"round_trip": True}),
    ],
)
def test_output_columns_overwrite_conflicting_input_columns(spark, operator, expected):
    conflicting_exprs = [f"'mine' AS {name.upper()}" for name in expected]
    result = operator(
        make_documents(spark, [make_paragraph(0, 3)]).selectExpr(
            "*", *conflicting_exprs
        )
    )
    assert [row.asDict() for row in result.select(*expected).collect()] == [expected]
