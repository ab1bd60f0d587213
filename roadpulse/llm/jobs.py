"""Jobs that each apply one corpus operator to full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lower, lpad, size

from roadpulse.llm.decontamination import flag_contaminated
from roadpulse.llm.frames import read_corpus
from roadpulse.llm.html_extraction import extract_main_text
from roadpulse.llm.licenses import builtin_licenses, read_licenses, scan_licenses
from roadpulse.llm.line_dedup import drop_similar_lines
from roadpulse.llm.nearest_neighbours import nearest_neighbours
from roadpulse.llm.sentence_dedup import drop_repeated_sentences
from roadpulse.llm.sharding import write_shards
from roadpulse.llm.simhash import near_duplicate_groups
from roadpulse.llm.tokenization import encode, load_model
from roadpulse.llm.toxicity import fit_toxicity, is_held_out
from roadpulse.sources.tables import Output, read_source_table


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item IDs."""
    benchmark = read_source_table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(read_corpus(spark, data_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "item_ids")


def without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that duplicate an earlier span in the corpus."""
    deduplicated = drop_repeated_sentences(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "aggregate(removed_spans, 0, (n, span) -> n + span.sentences) AS removed_sentences",
        "removed_spans",
    )


def without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return drop_similar_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write documents to balanced shards in a new directory and return their shard assignments."""
    path = Output(spark, output_dir).path("shards")
    sharded = write_shards(
        read_source_table(spark, data_dir, "documents"), path, range(shards)
    )
    return sharded.select("doc_id", "shard")


def document_licenses(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """List the licenses that each document matches or declares.

    `license_dir` may contain additional license texts, one per file.
    """
    catalogue = builtin_licenses(spark)
    if license_dir:
        catalogue = catalogue.union(read_licenses(spark, license_dir))
    scanned = scan_licenses(read_corpus(spark, data_dir), catalogue)
    return scanned.withColumn("has_license", size("licenses") > 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with an 80/20 train/holdout split by ID, and score every document."""
    docs = read_corpus(spark, data_dir)
    labels = read_source_table(spark, data_dir, "labels")
    scored = fit_toxicity(docs, labels.filter(~is_held_out())).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document with a SentencePiece model and verify the decode round trip."""
    encoded = encode(read_corpus(spark, data_dir), load_model(model_path), verify=True)
    n_tokens = array_size("token_ids").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trip")


def similar_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 20, neighbours: int = 20
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose ID is divisible by `query_every`."""
    vectors = read_source_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return nearest_neighbours(vectors, queries, neighbours)
