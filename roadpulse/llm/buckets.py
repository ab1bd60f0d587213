"""Group ids by hash key when each row has dozens of keys.

Nearly all keys are unique, so one Spark row per key would be mostly overhead. Entries are instead
shuffled as binary packs, one per key range. Each task sends only the first few ids of a key to that
key's range and distributes the overflow across all tasks, so hot keys do not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from roadpulse.llm.arrays import concat_ranges, run_offsets, value_bytes
from roadpulse.llm.frames import coalesce_batches, map_groups
from roadpulse.runtime import get_shuffle_partitions

RANGES_PER_TASK = 16
SORT_BATCH_SIZE = 1_000_000
OVERFLOW_PACK_ENTRIES = 20_000

Entries = tuple[np.ndarray, np.ndarray]


class Buckets(NamedTuple):
    """Deduplicated entries sorted by key and id.

    `is_first` marks each key's global minimum id. `is_crowded` marks the entries of hot keys, which
    have more ids than the bucket capacity; every other key is present with all of its ids.
    """

    keys: np.ndarray
    ids: np.ndarray
    is_first: np.ndarray
    is_crowded: np.ndarray


def map_buckets(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[Entries]],
    capacity: int,
    func: Callable[[Buckets], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group entries by key and apply `func` to one key range at a time.

    `extract_entries` yields arrays of uniformly distributed unsigned keys and their signed ids. A
    hot-key entry produced by multiple tasks may be passed to `func` more than once.
    """
    n_ranges = RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            pa.record_batch({"key": keys, "id": ids})
            for batch in batches
            for keys, ids in extract_entries(batch)
        )
        for chunk in coalesce_batches(entries, SORT_BATCH_SIZE):
            yield _pack_entries(
                chunk["key"].to_numpy(), chunk["id"].to_numpy(), capacity, n_ranges
            )

    def unpack_and_apply(packs: pa.RecordBatch) -> pa.RecordBatch:
        pairs = np.frombuffer(value_bytes(packs["entries"]), np.int64).reshape(-1, 2)
        keys, ids = _sort_and_deduplicate(pairs[:, 0], pairs[:, 1])
        bucket_sizes = np.diff(run_offsets(keys))
        is_overflow = np.bool_(packs["pack"][0].as_py() < 0)
        is_first = (concat_ranges(0, bucket_sizes) == 0) & ~is_overflow
        is_hot_key = np.repeat(bucket_sizes > capacity, bucket_sizes) | is_overflow
        return func(Buckets(keys, ids, is_first, is_hot_key))

    # Overflow depends on row order, so sort to keep packing deterministic across task retries.
    packs = df.sortWithinPartitions(*df.columns).mapInArrow(
        pack, "pack long, entries binary"
    )
    return map_groups(packs, "pack", unpack_and_apply, schema)


def _sort_and_deduplicate(keys: np.ndarray, ids: np.ndarray) -> Entries:
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    bucket_sizes = np.diff(run_offsets(keys))
    tie_indices = np.flatnonzero(np.repeat(bucket_sizes > 1, bucket_sizes))
    ids[tie_indices] = ids[tie_indices][
        np.lexsort((ids[tie_indices], keys[tie_indices]))
    ]
    is_distinct = np.ones(len(keys), bool)
    is_distinct[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    return keys[is_distinct], ids[is_distinct]


def _pack_entries(
    keys: np.ndarray, ids: np.ndarray, capacity: int, n_ranges: int
) -> pa.RecordBatch:
    """Serialize entries into one pack per key range (ids >= 0) plus overflow packs (ids < 0)."""
    keys, ids = _sort_and_deduplicate(keys, ids)
    pairs = np.column_stack([keys.view(np.int64), ids])
    # Include one id beyond the capacity so that the receiving task can detect a hot key.
    is_primary = concat_ranges(0, np.diff(run_offsets(keys))) <= capacity
    primary = pairs[is_primary]
    overflow = pairs[~is_primary]

    range_ids = (
        (keys[is_primary] >> np.uint64(32)) * np.uint64(n_ranges)
    ) >> np.uint64(32)
    offsets = run_offsets(range_ids)
    pack_ids = range_ids[offsets[:-1]].tolist()
    packs = [part.tobytes() for part in np.split(primary, offsets[1:-1])]
    for start in range(0, len(overflow), OVERFLOW_PACK_ENTRIES):
        packs.append(overflow[start : start + OVERFLOW_PACK_ENTRIES].tobytes())
        pack_ids.append(-1 - (xxh64_intdigest(packs[-1]) >> 1))
    return pa.record_batch({"pack": pa.array(pack_ids, pa.int64()), "entries": packs})
