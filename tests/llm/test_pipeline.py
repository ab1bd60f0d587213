"""Tests that each corpus pipeline stage removes exactly the content it targets."""

import pytest

import corpus_pipeline
from roadpulse.llm.tokenization import decode, load_model
from roadpulse.runtime import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    make_paragraph,
)


def write_data_dir(spark, data_dir, docs, labels=(), benchmark=()):
    tables = {
        "documents": docs,
        "labels": create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, enumerate(benchmark), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean = {n: make_paragraph(n, 12) for n in range(40)}
    # "Mouldy turnip" is a synthetic stand-in for toxic language.
    toxic = {n: f"{make_paragraph(n, 3)} mouldy turnip" for n in range(100, 130)}
    unlabelled = {
        200: f"{make_paragraph(200, 4)}\n{clean[0]}",
        201: clean[1],
        202: clean[2].replace(". ", ".\n"),
        203: f"{make_paragraph(203, 4)} {make_paragraph('item', 3)}",
    }
    docs = make_documents(spark, (clean | toxic | unlabelled).items())
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    labels = [(n, int(n in toxic)) for n in [*clean, *toxic]]
    data_dir = write_data_dir(
        spark, tmp_path, docs, labels, [make_paragraph("item", 3)]
    )
    tokens = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    remaining_ids = set(clean | toxic | unlabelled)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic, {201}, {202}, {203}]
    ):
        stage_df = spark.read.parquet(f"{data_dir}/out/{name}.parquet")
        remaining_ids = remaining_ids - set(removed_ids)
        assert stage_df.dtypes == docs.dtypes
        assert (
            set(collect_by_doc_id(stage_df.filter("n_chars = length(text)"), "text"))
            == remaining_ids
        )
    assert collect_by_doc_id(decode(tokens, load_model()), "text") == clean | {
        200: make_paragraph(200, 4)
    }


@pytest.mark.parametrize("n_rows, ids", [(8, [None, 1, 4, 5]), (0, [])])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, n_rows, ids):
    data_dir = write_data_dir(
        spark, tmp_path, make_edge_case_documents(spark).limit(n_rows)
    )
    rows = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == ids
    assert_conflicting_columns_preserved(rows)
