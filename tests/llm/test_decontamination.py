"""Tests for detecting verbatim and rewritten benchmark items. The questions are synthetic."""

from roadpulse.llm import jobs
from roadpulse.llm.decontamination import find_benchmark_matches, flag_contaminated
from roadpulse.llm.templates import with_template
from roadpulse.runtime import create_local_dataframe
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    make_paragraph,
)

QUESTION_TEMPLATE = (
    "{0} carries {2} {3} of flour to the old mill, and {1} carries twice as much. "
    "How much more flour than {0} does {1} bring to the miller?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", "12", "kg")


def items(spark, *texts):
    return create_local_dataframe(spark, enumerate(texts), "item_id long, text string")


def test_numbers_names_and_units_become_placeholders(spark):
    (row,) = with_template(
        make_documents(spark, ["The fare for Zoë is $1,200.50, or ten %!"])
    ).collect()
    assert (
        " ".join(row.template)
        == "the fare for <name> is <unit> <number> or <number> <unit>"
    )


def test_rewritten_questions_match_only_with_consistent_slots(spark, as_if_large):
    rewritten = QUESTION_TEMPLATE.format("Priya", "Tom", "seven", "pounds")
    texts = [
        f"{make_paragraph(0, 3)} {ORIGINAL_QUESTION} {make_paragraph(1, 3)}",
        ORIGINAL_QUESTION.upper().replace(" ", "\n"),
        ORIGINAL_QUESTION.replace("old", "very new"),
        rewritten,
        f"{rewritten} {QUESTION_TEMPLATE.format('Tom', 'Ana', '3.5', 'tons')}",
        rewritten.replace("than Priya does Tom", "than Carl does Dora"),
        QUESTION_TEMPLATE.format("Tom", "Tom", "9", "g"),
        f"{make_paragraph(2, 3)} of flour to the old mill {make_paragraph(3, 3)}",
        " ".join(map(str, range(100, 140))),
    ]
    benchmark = items(
        spark, ORIGINAL_QUESTION, " ".join(map(str, range(20))), None, "too short"
    )
    matches = find_benchmark_matches(make_documents(spark, texts), benchmark)
    assert collect_by_doc_id(matches, "is_rewritten") == {
        0: False,
        1: False,
        2: False,
        3: True,
        4: True,
    }
    assert not any(
        name in get_physical_plan(matches) for name in ("Python", "Arrow", "NestedLoop")
    )


def test_finds_all_verbatim_items_in_sample_corpus(spark, sample_dir):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    benchmark = spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    item_ids_by_doc = collect_by_doc_id(
        jobs.contaminated_documents(spark, sample_dir), "item_ids"
    )
    verbatim_pairs = {
        (n, item.item_id) for n in texts for item in benchmark if item.text in texts[n]
    }
    reported_pairs = {
        (doc_id, item_id) for doc_id in texts for item_id in item_ids_by_doc[doc_id]
    }
    assert verbatim_pairs and verbatim_pairs <= reported_pairs
    assert len(reported_pairs) <= 1.1 * len(verbatim_pairs)


def test_handles_edge_case_rows(spark):
    suffix = make_paragraph("long", 4_000)[-200:]
    benchmark = items(
        spark, suffix, make_paragraph("repeated", 2), make_paragraph("nameless", 2)
    )
    rows = flag_contaminated(
        make_edge_case_documents(spark), benchmark.union(benchmark)
    ).collect()
    assert len(rows) == 8
    assert collect_by_doc_id([row for row in rows if row.contaminated], "item_ids") == {
        4: [0],
        5: [1],
        6: [0],
    }
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_inputs(spark):
    assert flag_contaminated(
        make_documents(spark, []), items(spark, ORIGINAL_QUESTION)
    ).isEmpty()
    assert (
        flag_contaminated(make_documents(spark, [ORIGINAL_QUESTION]), items(spark))
        .first()
        .item_ids
        == []
    )
