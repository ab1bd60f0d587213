"""Small synthetic corpora for tests."""

import random
from itertools import combinations

from roadpulse.runtime import create_local_dataframe

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "component",
    "line",
    "words",
    "_doc_id",
    "_mask",
    "_keys",
    "_slot",
    "a.b",
)


def make_words(seed, count):
    """Generate synthetic words that are unlikely to repeat across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(count)]


def make_sentence(seed, num_words=8):
    """Generate a sentence of synthetic words."""
    return " ".join(make_words(seed, num_words)).capitalize() + "."


def make_paragraph(seed, num_sentences):
    """Generate a single-line paragraph of synthetic sentences."""
    return " ".join(make_sentence(f"{seed}/{i}") for i in range(num_sentences))


def make_documents(spark, texts):
    """Create a documents DataFrame from (id, text) pairs, or from texts with IDs starting at 0."""
    records = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, records, "doc_id long, text string")


def make_edge_case_documents(spark):
    """Create documents with nulls, blank and long texts, duplicates and conflicting columns."""
    long_text = make_paragraph("long", 4_000)
    duplicate_text = make_paragraph("repeated", 5)
    texts = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, long_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, long_text),
        (None, make_paragraph("nameless", 5)),
    ]
    conflicting_exprs = [f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    null_exprs = [
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    ]
    return make_documents(spark, texts).selectExpr("*", *null_exprs, *conflicting_exprs)


def collect_by_doc_id(rows, column):
    """Collect a column into a dict keyed by `doc_id`."""
    return {
        row.doc_id: row[column]
        for row in (rows if isinstance(rows, list) else rows.collect())
    }


def assert_conflicting_columns_preserved(rows):
    """Assert that the conflicting columns from `make_edge_case_documents` are unchanged."""
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def brute_force_connected_components(items, has_edge):
    """Return the smallest index in each item's connected component."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
