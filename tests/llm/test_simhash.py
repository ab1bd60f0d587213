"""Tests for SimHash fingerprints and clusters against a brute-force reference implementation."""

import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from roadpulse.llm import jobs
from roadpulse.llm.golay import fuzzy_keys, nearby_indices
from roadpulse.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from roadpulse.runtime import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_documents,
    brute_force_connected_components,
    make_edge_case_documents,
    make_words,
)


def plain_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def are_close(one, other):
    return (one ^ other).bit_count() <= 4


def test_word_has_one_or_six_nearby_golay_codewords():
    indices = nearby_indices(np.random.default_rng(0).integers(0, 1 << 23, 5_000))
    assert {
        len({index for index in row if index >= 0}) for row in indices.tolist()
    } == {1, 6}


def test_close_fingerprints_share_key_for_any_bit_flip_distribution():
    rng = random.Random(0)
    segments = (range(21), range(21, 42), range(42, 64))
    for flip_counts in (
        counts for counts in product(range(5), repeat=3) if 0 < sum(counts) <= 4
    ):
        for _ in range(30):
            fingerprint = rng.getrandbits(64)
            flip_mask = sum(
                1 << bit
                for positions in map(rng.sample, segments, flip_counts)
                for bit in positions
            )
            keys, key_sources = fuzzy_keys(
                np.array([fingerprint, fingerprint ^ flip_mask], np.uint64).view(
                    np.int64
                )
            )
            assert set(keys[key_sources == key_sources[0]]) & set(
                keys[key_sources != key_sources[0]]
            ), flip_counts


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    ids = sorted(texts)
    fingerprints = [plain_simhash(texts[doc_id]) for doc_id in ids]
    components = brute_force_connected_components(fingerprints, are_close)
    expected = [
        (ids[n], f"{fingerprints[n]:016x}", ids[root])
        for n, root in enumerate(components)
    ]
    assert (
        sorted(map(tuple, jobs.simhash_groups(spark, sample_dir).collect())) == expected
    )
    assert len(set(components)) < len(set(fingerprints))


def test_clusters_match_brute_force_when_buckets_overflow(spark, as_if_large):
    rng = random.Random(3)
    similar_fingerprints = [
        12345 ^ sum(1 << bit for bit in rng.sample(range(21), 5)) for _ in range(90)
    ]
    fingerprints = sorted(
        {*similar_fingerprints, *(rng.getrandbits(62) for _ in range(60))}
    )
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    cluster_by_fingerprint = dict(
        cluster_fingerprints(
            fingerprints_df, max_distance=4, bucket_capacity=2
        ).collect()
    )
    expected = [
        fingerprints[root]
        for root in brute_force_connected_components(fingerprints, are_close)
    ]
    assert [
        cluster_by_fingerprint.get(value, value) for value in fingerprints
    ] == expected


def test_fingerprints_match_reference_for_short_texts_case_and_whitespace(spark):
    texts = ["One  two", "one\ttwo\n", "É b", "é b", "a\xa0b", "a b c d e", "a " * 9]
    fingerprints = collect_by_doc_id(
        near_duplicate_groups(make_documents(spark, texts)), "fingerprint"
    )
    assert [fingerprints[n] % 2**64 for n in range(len(texts))] == list(
        map(plain_simhash, texts)
    )


def test_handles_edge_case_rows(spark):
    rows = (
        drop_near_duplicates(make_edge_case_documents(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in rows] == [None, 1, 4, 5]
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input_and_rejects_excessive_max_distance(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(make_documents(spark, []), max_distance=5)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark, as_if_large):
    first, second, third, fourth = (" ".join(make_words(seed, 30)) for seed in range(4))
    shared_id_rows = [(1, first), (2, first), (2, second), (3, second)]
    duplicate_rows = [(4, third)] * 300 + [(4, third.upper())] + [(5, third)] * 300
    null_id_rows = [(None, first), (None, fourth), (None, fourth)]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, shared_id_rows + duplicate_rows + null_id_rows)
    )
    rows = [
        (row.doc_id, row.text.lower())
        for row in deduplicated_df.orderBy("doc_id").collect()
    ]
    assert rows == [(None, fourth), (1, first), (2, second), (4, third)]
