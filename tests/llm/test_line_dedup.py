"""Tests that deduplication keeps one line per near-duplicate cluster, matching brute force."""

import random

import pyarrow as pa

from roadpulse.llm.line_dedup import LineSimilarity, drop_similar_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_documents,
    brute_force_connected_components,
    make_edge_case_documents,
    make_sentence,
)


def shingles(line):
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def add_typos(line, num_typos, rng):
    """Return a synthetic near-duplicate of the line with random characters replaced."""
    chars = list(line)
    for position in rng.sample(range(len(line)), num_typos):
        chars[position] = rng.choice("XYZéß語")
    return "".join(chars)


def test_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    lines = [
        add_typos(make_sentence("hot", 25), rng.randrange(7), rng) for _ in range(120)
    ]
    lines += [
        add_typos(make_sentence(n % 60, 20), rng.randrange(4), rng) for n in range(200)
    ]
    lines += ["ab", "ab", "abc", "x"] * 2
    rng.shuffle(lines)
    components = brute_force_connected_components(
        list(map(shingles, lines)), lambda *pair: jaccard(*pair) >= 0.8
    )
    line_ranges = [range(start, start + 4) for start in range(0, len(lines), 4)]
    docs = make_documents(
        spark, ["\n".join(lines[n] for n in line_range) for line_range in line_ranges]
    )
    retained_lines = [
        [lines[n] for n in line_range if components[n] == n]
        for line_range in line_ranges
    ]
    expected = [
        (n, "\n".join(doc_lines), 4 - len(doc_lines))
        for n, doc_lines in enumerate(retained_lines)
    ]
    assert sorted(map(tuple, drop_similar_lines(docs).collect())) == expected


def test_lsh_bands_have_high_recall_at_similarity_threshold():
    rng = random.Random(1)
    lines = [make_sentence(n, 20) for n in range(1_000)]
    near_duplicates = [add_typos(line, 3, rng) for line in lines]
    keys, duplicate_keys = (
        LineSimilarity().band_keys(pa.array(batch))
        for batch in (lines, near_duplicates)
    )
    assert (
        sum(jaccard(shingles(a), shingles(b)) for a, b in zip(lines, near_duplicates))
        / 1_000
        < 0.82
    )
    assert (keys == duplicate_keys).any(axis=0).mean() > 0.98


def test_preserves_blank_lines_and_ignores_surrounding_whitespace(spark):
    texts = ["first line\n\n  first line \r\n\nsecond line\n", "\nsecond line\nthird"]
    assert collect_by_doc_id(
        drop_similar_lines(make_documents(spark, texts)), "text"
    ) == {
        0: "first line\n\n\nsecond line\n",
        1: "\nthird",
    }


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = drop_similar_lines(docs).collect()
    assert len(rows) == 8
    assert collect_by_doc_id(rows, "text") == collect_by_doc_id(docs, "text") | {6: ""}
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert drop_similar_lines(make_documents(spark, [])).isEmpty()
