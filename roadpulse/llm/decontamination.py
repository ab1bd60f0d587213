"""Detect benchmark items in documents, verbatim or with substituted numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from roadpulse.functions.columns import total
from roadpulse.llm.bloom import bloom_prefilter
from roadpulse.llm.frames import select_id_and_text, sanitize_utf8, join_decisions
from roadpulse.llm.templates import NAME, is_placeholder, with_template
from roadpulse.runtime import checkpoint


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_share: float = 0.5,
) -> DataFrame:
    """Return one row for each matching pair of document and benchmark item (`item_id`, `text`).

    Both sides are normalized to templates, split into sliding windows (n-grams) of `window` words,
    and joined on the window hash. Windows with the same offset between item and document form one
    occurrence. Verbatim matches always count. Other matches count only if the occurrence fills its
    placeholder slots consistently: each item value always maps to the same document value, and
    distinct names remain distinct. A document matches an item if the counted windows cover at least
    `min_words` of the item's words, or at least a `min_share` fraction of them.

    The output columns are `doc_id`, `item_id`, `matched_words`, `matched_share`, and
    `is_rewritten`, which indicates whether any slot value was substituted.

    Texts are never truncated. Null texts, rows with a null id, and texts or items shorter than one
    window never match. Rows with the same id are treated as one document or item. The result is
    empty if either input is empty. Other columns are ignored, regardless of their names.
    """
    item_windows = checkpoint(_benchmark_windows(benchmark, window))
    doc_windows = _explode_windows(select_id_and_text(docs).dropna(), window)
    candidates = bloom_prefilter(doc_windows, item_windows, "key").select(
        "doc_id", "key", "start", _slice_window("words", window).alias("found")
    )
    # Spark underestimates the size of the exploded windows, so hint a sort-merge join to prevent a
    # broadcast. Adaptive query execution splits partitions skewed by frequently quoted windows.
    valid_hits = _filter_valid_matches(
        candidates.join(item_windows.hint("merge"), "key")
    )

    matches = valid_hits.groupBy("doc_id", "item_id", "item_words").agg(
        _count_covered_words("item_start", window).alias("matched_words"),
        bool_or(~col("is_verbatim")).alias("is_rewritten"),
    )
    coverage = col("matched_words") / col("item_words")
    return matches.filter(
        (col("matched_words") >= min_words) | (coverage >= min_share)
    ).select(
        "doc_id",
        "item_id",
        "matched_words",
        coverage.alias("matched_share"),
        "is_rewritten",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add a `contaminated` flag and the sorted `item_ids` found by `find_benchmark_matches`.

    Existing columns with these names are overwritten. All other columns pass through.
    """
    joined_df, items_col = _join_matched_items(
        docs, find_benchmark_matches(docs, benchmark, **options)
    )
    new_cols = {
        "contaminated": isnotnull(items_col),
        "item_ids": coalesce(items_col, array()),
    }
    return joined_df.withColumns(new_cols).drop(items_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents for which `find_benchmark_matches` finds a match."""
    joined_df, items_col = _join_matched_items(
        docs, find_benchmark_matches(docs, benchmark, **options)
    )
    return joined_df.filter(isnull(items_col)).drop(items_col)


def _join_matched_items(docs: DataFrame, matches: DataFrame) -> tuple[DataFrame, str]:
    doc_items = matches.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("items")
    )
    return join_decisions(docs, checkpoint(doc_items), doc_id=col("doc_id"))


def _explode_windows(texts: DataFrame, window: int) -> DataFrame:
    """Explode texts into one row per window, with its `start`, `key` and the full-text arrays.

    A window made up mostly of placeholders would match any list of numbers or names, so its key is
    the hash of its words rather than its template.
    """
    last_start = size("template") - window
    starts = explode(when(last_start >= 0, sequence(lit(0), last_start)))
    template, words = (
        [col(name)[col("start") + offset] for offset in range(window)]
        for name in ("template", "words")
    )
    n_slots = total(is_placeholder(token).cast("int") for token in template)
    key = when(2 * n_slots <= window, xxhash64(*template)).otherwise(xxhash64(*words))
    return with_template(texts).withColumn("start", starts).withColumn("key", key)


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows, both original and lowercased to match case variants."""
    case_variants = explode(array(sanitize_utf8(), lower(sanitize_utf8()))).alias(
        "text"
    )
    windows = _explode_windows(
        benchmark.select("item_id", case_variants).dropna(), window
    )
    slices = [_slice_window(name, window).alias(name) for name in ("template", "words")]
    deduped_df = windows.groupBy("item_id", "key", *slices).agg(
        F.min("start").alias("item_start")
    )
    item_words = _count_covered_words("item_start", window).alias("item_words")
    return deduped_df.join(
        deduped_df.groupBy("item_id").agg(item_words).hint("merge"), "item_id"
    )


def _slice_window(array_col: str, window: int) -> Column:
    return F.slice(array_col, col("start") + 1, window)


def _filter_valid_matches(hits: DataFrame) -> DataFrame:
    """Keep window matches that are verbatim or part of an occurrence with consistent slots."""
    slots = F.filter(
        arrays_zip("template", "words", "found"),
        lambda x: is_placeholder(x["template"]),
    )
    hit = struct("item_start", (col("words") == col("found")).alias("is_verbatim"))
    offset = col("start") - col("item_start")
    # The collected sets are bounded, since an occurrence has no more windows than its item.
    occurrences = hits.groupBy("doc_id", "item_id", "item_words", offset).agg(
        collect_set(hit).alias("hits"), flatten(collect_set(slots)).alias("slots")
    )
    name_slots = F.filter("slots", lambda slot: slot["template"] == NAME)
    is_consistent = _is_consistent_mapping(
        col("slots"), "words", "found"
    ) & _is_consistent_mapping(name_slots, "found", "words")
    verbatim_hits = F.filter("hits", lambda x: x["is_verbatim"])
    valid_hits = inline(when(is_consistent, col("hits")).otherwise(verbatim_hits))
    return occurrences.select("doc_id", "item_id", "item_words", valid_hits)


def _is_consistent_mapping(slots: Column, source: str, target: str) -> Column:
    """Check that each `source` value in `slots` maps to exactly one `target` value."""
    pairs = transform(slots, lambda slot: concat_ws(" ", slot[source], slot[target]))
    return size(array_distinct(pairs)) == size(array_distinct(slots[source]))


def _count_covered_words(start_col: str, window: int) -> Column:
    """Build an aggregate that counts the distinct word positions covered by a group's windows."""
    positions = transform(
        collect_set(start_col), lambda pos: sequence(pos, pos + window - 1)
    )
    return size(array_distinct(flatten(positions)))
