"""Exact and near-duplicate line removal using MinHash LSH on character shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    btrim,
    col,
    collect_set,
    get,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from roadpulse.llm.arrays import (
    GOLDEN_GAMMA,
    code_points,
    mix64,
    odd_constants,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slices_by_size,
)
from roadpulse.llm.bloom import bloom_prefilter
from roadpulse.llm.buckets import Buckets, Entries, map_buckets
from roadpulse.llm.components import (
    EDGE_SCHEMA,
    merge_similar_components,
    connected_components,
    relabel_components,
)
from roadpulse.llm.frames import join_decisions
from roadpulse.operators.joins import lookup_join
from roadpulse.runtime import checkpoint, staged

# Sized so that a batch's shingles stay in the CPU cache across all permutations.
SIGNATURE_BATCH_BYTES = 96 << 10
BUCKET_CAPACITY = 32
TILE_CHARS = 200_000
MIN_LINE_WEIGHT = 100

# Each multiplication yields four permutations: ascending or descending, unsigned or signed.
_HASH_ORDERINGS = list(product((np.minimum, np.maximum), (np.uint32, np.int32)))
_WHITESPACE = " \t\r\f\v\N{NO-BREAK SPACE}"


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard threshold and MinHash LSH settings for detecting near-duplicate lines.

    With the default bands, a pair becomes a candidate with probability 99.1% at similarity 0.8 and
    99.96% at 0.85.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 20
    band_rows: int = 7

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Hash each band of each line's MinHash signature, returning one row of keys per band."""
        hashes, offsets = self._shingles(lines)
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        multipliers = odd_constants(self.bands * self.band_rows)
        signatures = np.empty((len(multipliers), len(lines)), np.uint32)
        permuted = np.empty_like(values)
        starts = offsets[:-1]
        for row, multiplier in enumerate(multipliers.astype(np.uint32)):
            if row % len(_HASH_ORDERINGS) == 0:
                np.multiply(values, multiplier, out=permuted)
            reducer, dtype = _HASH_ORDERINGS[row % len(_HASH_ORDERINGS)]
            reducer.reduceat(
                permuted.view(dtype), starts, out=signatures[row].view(dtype)
            )
        weighted = signatures * mix64(multipliers)[:, None]
        return mix64(weighted.reshape(self.band_rows, self.bands, -1).sum(axis=0))

    def are_similar(self, left: pa.Array, right: pa.Array) -> list[bool]:
        """Return whether each pair of lines meets the Jaccard similarity threshold."""
        results = []
        for left_set, right_set in zip(
            self._shingle_sets(left), self._shingle_sets(right)
        ):
            overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
            results.append(
                overlap / (len(left_set) + len(right_set) - overlap) >= self.threshold
            )
        return results

    def matcher(self, tile: pa.RecordBatch) -> Callable[[int], np.ndarray]:
        """Return a function mapping a line's index to a mask of the similar lines in the tile."""
        shingle_sets = self._shingle_sets(tile["line"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )

        def match_line(index: int) -> np.ndarray:
            in_line = np.zeros(len(vocabulary), np.int32)
            in_line[shingle_ids[offsets[index] : offsets[index + 1]]] = 1
            overlap = np.add.reduceat(in_line[shingle_ids], offsets[:-1])
            return overlap / (sizes + sizes[index] - overlap) >= self.threshold

        return match_line

    def _shingle_sets(self, lines: pa.Array) -> list[np.ndarray]:
        hashes, offsets = self._shingles(lines)
        sorted_shingles = map(np.sort, np.split(hashes, offsets[1:-1]))
        return [shingles[run_offsets(shingles)[:-1]] for shingles in sorted_shingles]

    def _shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit shingle hash per character, and each line's offsets into the hashes."""
        width = self.shingle_chars
        points, offsets = code_points(pc.utf8_rpad(lines, width, "\n"))
        hashes = np.ones(len(points), np.uint64)
        count = len(points) - width + 1
        for shift in range(width):
            hashes[:count] += points[shift : shift + count]
            hashes *= GOLDEN_GAMMA
        # Replace shingles that cross a line boundary with the line's last complete shingle.
        ends = offsets[1:, None]
        hashes[ends - np.arange(1, width)] = hashes[ends - width]
        return hashes, offsets


def drop_similar_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    count_as: str = "removed_lines",
) -> DataFrame:
    """Deduplicate similar lines across the corpus and count the lines removed per document.

    Lines are compared after trimming whitespace. Two lines match if their character shingle sets
    meet the similarity threshold, and matches form connected components. Each component keeps its
    first line by `doc_id`, then position. Lines shorter than a shingle match only exact duplicates.

    All rows are returned. Blank lines are always kept, so null and empty texts are unchanged; a
    text with all lines removed becomes empty. Lines are compared without truncation. Rows with the
    same id and text are treated as one document and get the same result. Rows with a null id are
    excluded from matching and left unchanged. Empty input produces an empty result. An existing
    `count_as` column is overwritten, and all other columns pass through.
    """
    lines = _explode_lines(docs)
    components = similar_line_components(lines.select("id", "line"), similarity)
    occurrences = lines.selectExpr("id AS component", "doc_id", "version", "line_no")
    with staged(occurrences) as staged_occurrences:
        masks = checkpoint(
            _build_removal_masks(relabel_components(staged_occurrences, components))
        )

    text_hash = xxhash64("text")
    joined, mask = join_decisions(docs, masks, doc_id=col("doc_id"), version=text_hash)
    retained_lines = F.filter(
        split("text", "\n"), lambda _, i: ~get(mask, i).eqNullSafe(True)
    )
    return joined.withColumns(
        {
            "text": when(isnull(mask), col("text")).otherwise(
                array_join(retained_lines, "\n")
            ),
            count_as: zeroifnull(array_size(array_remove(mask, False))),
        }
    ).drop(mask)


def similar_line_components(
    lines: DataFrame, similarity: LineSimilarity, tile_chars: int = TILE_CHARS
) -> DataFrame:
    """Return the `component` of each `id` whose `line` is similar to a line with another id.

    Each line is first verified against the leader of each of its LSH buckets, which links most
    duplicates in linear time. Buckets that still span multiple components are then searched
    exhaustively. A Bloom filter avoids shuffling the text of lines that share no bucket.
    """

    def compute_band_keys(batch: pa.RecordBatch) -> Iterator[Entries]:
        # Exact duplicates are adjacent, so only the first row of each run is needed.
        batch = batch.take(run_offsets(batch["id"].to_numpy())[:-1])
        ids = batch["id"].to_numpy()
        for chunk in slices_by_size(batch["line"], SIGNATURE_BATCH_BYTES):
            keys = similarity.band_keys(batch["line"][chunk])
            yield keys.ravel(), np.tile(ids[chunk], len(keys))

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(batch["left"], SIGNATURE_BATCH_BYTES):
                pairs = batch[chunk]
                is_similar = similarity.are_similar(pairs["left"], pairs["right"])
                yield pairs.select(["a", "b"]).filter(pa.array(is_similar))

    schema = "key long, id long, leader long, is_pair boolean, leads_crowd boolean"
    with staged(
        map_buckets(
            lines, compute_band_keys, BUCKET_CAPACITY, _candidate_buckets, schema
        )
    ) as members:
        oversized_leaders = members.filter("leads_crowd").selectExpr(
            "key", "id AS crowd_leader"
        )
        with_leaders = lookup_join(members, oversized_leaders, ["key"])
        pairs = with_leaders.selectExpr(
            "id AS a", "coalesce(leader, crowd_leader) AS b"
        ).filter("a != b")
        candidate_ids = members.select("id").distinct().hint("merge")
        prefiltered = bloom_prefilter(lines, members, "id").dropDuplicates(["id"])
        with staged(prefiltered.join(candidate_ids, "id")) as texts:
            text_pairs = pairs.distinct().join(texts.toDF("a", "left"), "a")
            text_pairs = text_pairs.join(texts.toDF("b", "right"), "b")
            components = connected_components(
                text_pairs.mapInArrow(verify_pairs, EDGE_SCHEMA)
            )
            unresolved = members.filter("NOT is_pair").select("key", "id").distinct()
            weighted_lines = texts.withColumn(
                "weight", length("line") + MIN_LINE_WEIGHT
            )
            return merge_similar_components(
                components, unresolved, weighted_lines, similarity.matcher, tile_chars
            )


def _candidate_buckets(buckets: Buckets) -> pa.RecordBatch:
    """Return the members of buckets with multiple lines; `leader` is null for oversized buckets.

    Buckets within capacity are rekeyed by their member ids, so identical buckets from different
    bands can be deduplicated.
    """
    offsets = run_offsets(buckets.keys)
    sizes = np.diff(offsets)
    candidates = np.flatnonzero((sizes > 1) | buckets.is_crowded[offsets[:-1]])
    starts, sizes = offsets[candidates], sizes[candidates]
    keys, ids, is_first, is_oversized = (
        column[concat_ranges(starts, sizes)] for column in buckets
    )
    content_keys = np.repeat(
        np.bitwise_xor.reduceat(ids, lengths_to_offsets(sizes)[:-1]), sizes
    )
    columns = {
        "key": np.where(is_oversized, keys, content_keys),
        "id": ids,
        "leader": pa.array(np.repeat(buckets.ids[starts], sizes), mask=is_oversized),
        "is_pair": np.repeat(sizes == 2, sizes) & ~is_oversized,
        "leads_crowd": is_first & is_oversized,
    }
    return pa.record_batch(columns)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into trimmed, non-blank lines with a content hash as `id`."""
    exploded = posexplode(split("text", "\n")).alias("line_no", "line")
    valid_docs = docs.filter("doc_id IS NOT NULL").selectExpr("bigint(doc_id)", "text")
    lines = valid_docs.withColumn("version", xxhash64("text")).select(
        "doc_id", "version", exploded
    )
    # Trimming scans the whole line, so skip it for the many lines without surrounding whitespace.
    line = col("line")
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    trimmed = when(is_padded, btrim(line, lit(_WHITESPACE))).otherwise(line)
    non_blank = lines.withColumn("line", trimmed).filter("line != ''")
    return non_blank.withColumn("id", xxhash64("line"))


def _build_removal_masks(occurrences: DataFrame) -> DataFrame:
    """Build a per-line removal mask for each affected document, ending at its last removed line."""
    position = struct("doc_id", "line_no", "version")
    counts = occurrences.groupBy("component").agg(
        F.count("*").alias("n"), F.min(position).alias("first")
    )
    repeated = checkpoint(
        counts.filter("n > 1").select("component", xxhash64("first").alias("first"))
    )
    duplicates = lookup_join(occurrences, repeated, ["component"]).filter(
        xxhash64(position) != col("first")
    )
    removed = duplicates.groupBy("doc_id", "version").agg(
        sort_array(collect_set("line_no")).alias("numbers")
    )
    mask = """flatten(transform(numbers, (number, i) ->
        array_append(array_repeat(false, number - coalesce(get(numbers, i - 1), -1) - 1), true)))"""
    return removed.selectExpr("doc_id", "version", f"{mask} AS mask")
