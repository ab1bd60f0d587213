"""Tests that the Bloom filter has no false negatives and a low false positive rate."""

from pyspark.sql.functions import col, xxhash64

from roadpulse.llm.bloom import bloom_prefilter


def test_no_false_negatives_and_few_false_positives_with_five_million_keys(spark):
    df = spark.range(6_000_000).withColumn("key", xxhash64("id"))
    is_member = col("id") < 5_000_000
    counts_df = (
        bloom_prefilter(df, df.filter(is_member), "key").groupBy(is_member).count()
    )
    counts = dict(counts_df.collect())
    assert counts[True] == 5_000_000
    assert counts[False] < 0.015 * 1_000_000
