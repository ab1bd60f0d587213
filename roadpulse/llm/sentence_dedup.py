"""Passage-level deduplication based on hashed spans of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from roadpulse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slices_by_size,
)
from roadpulse.llm.buckets import Buckets, Entries, map_buckets
from roadpulse.llm.frames import (
    select_id_and_text,
    map_texts,
    sanitize_utf8,
    join_decisions,
)
from roadpulse.runtime import checkpoint

SLICE_BYTES = 2 << 20

_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n]
    (?: (?<=\n) \s*                   # a line break
      | (?<=[。！？]) [」』”)]* \s*     # the stops of scripts without spaces
      | ["'”’)\]]* \s+                # other stops need a space after them
    )""",
    re.VERBOSE,
)
_REMOVED_RANGE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "sentences": pa.int32()}
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_REMOVED_RANGE_TYPE)})


class Spans(NamedTuple):
    """A text's sentence offsets (in characters and words) and each span's hash, start and length."""

    char_offsets: list[int]
    word_offsets: np.ndarray
    keys: np.ndarray
    first_sentences: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class SpanRules:
    """Thresholds for extracting spans and removing duplicate text.

    Every window of `sentences` consecutive sentences is a span. Shorter windows also qualify if
    they have at least `long_words` words, which catches passages of one or two long sentences.
    Duplicate sentences are removed only in contiguous ranges of at least `min_words` words, since
    short sequences such as "Yes. No. Maybe." repeat by chance.
    """

    sentences: int = 3
    long_words: int = 25
    min_words: int = 15

    def spans(self, text: str) -> Spans:
        """Hash all spans of a text after normalizing case and whitespace."""
        offsets = [len(text) - len(text.lstrip())]
        offsets += [match.end() for match in _SENTENCE_END.finditer(text, offsets[0])]
        if offsets[-1] < len(text):
            offsets.append(len(text))
        sentences = [
            text[start:end].lower().split() for start, end in zip(offsets, offsets[1:])
        ]
        hashes = np.array(
            [xxh3_64_intdigest(" ".join(words).encode()) for words in sentences],
            np.uint64,
        )
        word_offsets = lengths_to_offsets(np.fromiter(map(len, sentences), np.int64))

        keys, starts, rolling_hashes = [], [], hashes
        for length in range(1, self.sentences + 1):
            min_span_words = self.long_words if length < self.sentences else 0
            starts.append(
                np.flatnonzero(
                    word_offsets[length:] - word_offsets[:-length] >= min_span_words
                )
            )
            keys.append(rolling_hashes[starts[-1]])
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + hashes[length:]
        lengths = np.repeat(
            np.arange(1, self.sentences + 1), [len(indices) for indices in starts]
        )
        return Spans(
            offsets,
            word_offsets,
            mix64(np.concatenate(keys)),
            np.concatenate(starts),
            lengths,
        )

    def repeated_stretches(
        self, text: str, seen_keys: np.ndarray
    ) -> list[dict[str, int]]:
        """Return the ranges covered by spans that are in `seen_keys` or occur earlier in the text."""
        spans = self.spans(text)
        keys = np.concatenate([seen_keys, spans.keys.view(np.int64)])
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        is_duplicate = is_duplicate[len(seen_keys) :]
        if not is_duplicate.any():
            return []
        is_covered = np.zeros(len(spans.word_offsets) - 1, bool)
        is_covered[
            concat_ranges(
                spans.first_sentences[is_duplicate], spans.lengths[is_duplicate]
            )
        ] = True
        boundaries = run_offsets(is_covered).tolist()
        char_offsets = spans.char_offsets
        word_offsets = spans.word_offsets
        return [
            {
                "start": char_offsets[start],
                "end": char_offsets[end],
                "sentences": end - start,
            }
            for start, end in zip(boundaries, boundaries[1:])
            if is_covered[start]
            and word_offsets[end] - word_offsets[start] >= self.min_words
        ]


def drop_repeated_sentences(
    docs: DataFrame, rules: SpanRules = SpanRules()
) -> DataFrame:
    """Remove sentences from `text` that are covered by any span after its first occurrence.

    Occurrences are ordered by `doc_id`, then by position. `removed_spans` lists the removed ranges:
    zero-based `start` and exclusive `end` character offsets into the original text, and the number
    of `sentences`. Only span hashes are joined, never span text.

    All rows are preserved. Null and empty texts are unchanged, and a fully duplicated text becomes
    empty. Long texts are not truncated. Rows with the same id are not deduplicated against each
    other, and a row with a null id is deduplicated only against itself. Empty input gives an empty
    result. An existing `removed_spans` column is overwritten, and other columns pass through.
    """

    def generate_span_keys(batch: pa.RecordBatch) -> Iterator[Entries]:
        ids = batch["doc_id"].to_numpy()
        for chunk in slices_by_size(batch["text"], SLICE_BYTES):
            keys = [rules.spans(text).keys for text in batch["text"][chunk].to_pylist()]
            yield np.concatenate(keys), np.repeat(
                ids[chunk], [len(doc_keys) for doc_keys in keys]
            )

    def select_duplicate_entries(buckets: Buckets) -> pa.RecordBatch:
        entries = pa.record_batch({"key": buckets.keys, "doc_id": buckets.ids})
        return entries.filter(~buckets.is_first)

    def deduplicate_batch(texts: pa.Array, seen_keys: pa.Array) -> pa.Array:
        results = []
        for text, keys in zip(texts.to_pylist(), seen_keys.to_pylist()):
            ranges = rules.repeated_stretches(
                text or "", np.array(keys or [], np.int64)
            )
            results.append(
                {"text": text and _remove_ranges(text, ranges), "spans": ranges}
            )
        return pa.array(results, _RESULT_TYPE)

    duplicates = map_buckets(
        select_id_and_text(docs).dropna(),
        generate_span_keys,
        0,
        select_duplicate_entries,
        "key long, doc_id long",
    )
    seen_keys_by_doc = checkpoint(
        duplicates.groupBy("doc_id").agg(collect_set("key").alias("keys"))
    )
    joined, temp_col = join_decisions(docs, seen_keys_by_doc, doc_id=col("doc_id"))
    dedup_udf = map_texts(
        lambda: deduplicate_batch,
        from_arrow_type(_RESULT_TYPE).simpleString(),
        SLICE_BYTES,
    )
    joined = joined.withColumn(temp_col, dedup_udf(sanitize_utf8(), col(temp_col)))
    output_columns = {
        "text": col(temp_col)["text"],
        "removed_spans": col(temp_col)["spans"],
    }
    return joined.withColumns(output_columns).drop(temp_col)


def _remove_ranges(text: str, ranges: list[dict[str, int]]) -> str:
    """Remove character ranges, preserving a line break where needed to avoid merging lines."""
    segments, position = [], 0
    for char_range in ranges:
        before = text[position : char_range["start"]]
        position = char_range["end"]
        content = before.rstrip()
        removed = text[char_range["start"] : position]
        needs_newline = "\n" in removed and "\n" not in before[len(content) :]
        if position == len(text):
            segments.append(content)
        else:
            segments.append(f"{content}\n" if content and needs_newline else before)
    return "".join(segments) + text[position:]
