"""Corpus pipeline: toxicity filtering, line dedup, near dedup, decontamination and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing
`labels` and `benchmark`. All stages but the last preserve the input columns, regardless of their
names. Texts are never truncated, and empty input produces empty output. Duplicate rows are kept or
dropped together, except in near dedup, which keeps only one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, when

from roadpulse.llm.decontamination import drop_contaminated
from roadpulse.llm.frames import read_corpus, unique_column_name
from roadpulse.llm.line_dedup import drop_similar_lines
from roadpulse.llm.simhash import drop_near_duplicates
from roadpulse.llm.tokenization import encode, load_model
from roadpulse.llm.toxicity import fit_toxicity, is_held_out
from roadpulse.sources.tables import Output, read_source_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Keep all if there are no labels."""
    labels = read_source_table(spark, sf_dir, "labels").filter(~is_held_out())
    score_col = unique_column_name(docs, "_score")
    return (
        fit_toxicity(docs, labels)
        .score(docs, score_col)
        .filter(col(score_col) < 0.5)
        .drop(score_col)
    )


def remove_similar_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank as a result.

    `n_chars` is updated for modified texts. Documents that were already null or blank are kept.
    """
    removed_col = unique_column_name(docs, "_removed")
    is_changed = col(removed_col) > 0
    deduped_df = drop_similar_lines(docs, count_as=removed_col)
    filtered_df = deduped_df.filter(~is_changed | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
        filtered_df = filtered_df.withColumn("n_chars", n_chars)
    return filtered_df.drop(removed_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null text or id are kept."""
    return drop_contaminated(docs, read_source_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trip`, all null for a null text."""
    encoded_df = encode(docs, load_model(), verify=True)
    return encoded_df.withColumn("n_tokens", array_size("token_ids")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_similar_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, each reading the Parquet output of the previous stage.

    Tables are written to `output_dir`, where they must not already exist, or by default to a new
    shared directory.
    """
    output = Output(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(output.path(f"{name}.parquet"))
        docs = spark.read.parquet(output.path(f"{name}.parquet"))
    return docs
