"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

The lookup table is filled round-robin, so slot counts differ by at most one between shards.
Adding or removing a shard reassigns few rows among the other shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64
from xxhash import xxh64_intdigest

from roadpulse.functions.columns import column
from roadpulse.llm.frames import unique_column_name

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2_000_000


def build_maglev_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> np.ndarray:
    """Build the lookup table that maps each slot to a shard id.

    Each shard probes slots in the order offset, offset + step, and so on, with both values hashed
    from its id. Because `slots` is prime, the sequence visits every slot. Shards claim their next
    free slot in round-robin order. Keep `slots` fixed for the lifetime of a dataset, with at least
    100 slots per shard.
    """
    shard_ids = sorted(set(shards))
    if not shard_ids or shard_ids[0] < 0:
        raise ValueError(
            "there must be at least one shard, and none with a negative number"
        )
    if not max(2, len(shard_ids)) <= slots <= MAX_SLOTS:
        raise ValueError(f"slots must be from the number of shards to {MAX_SLOTS}")
    if any(slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)):
        raise ValueError("slots must be a prime number")

    names = [str(shard_id).encode() for shard_id in shard_ids]
    next_slots = [xxh64_intdigest(name, 1) % slots for name in names]
    steps = [xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in names]
    shard_by_slot = [None] * slots
    for i in range(slots):
        shard_index = i % len(shard_ids)
        while shard_by_slot[next_slots[shard_index]] is not None:
            next_slots[shard_index] = (
                next_slots[shard_index] + steps[shard_index]
            ) % slots
        shard_by_slot[next_slots[shard_index]] = shard_ids[shard_index]
    return np.array(shard_by_slot, np.int32)


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a `shard` column by hashing `key` into the Maglev table, without a shuffle.

    Assignment depends only on the key, so texts may be null, empty or long. Rows with equal keys,
    including null, share a shard; use a unique key to avoid skew. Empty input gives an empty result.
    An existing `shard` column is overwritten, and all other columns pass through.
    """
    shard_by_slot = build_maglev_table(shards, slots)
    slot_col = unique_column_name(df, "_slot")
    shard_col = unique_column_name(df, "_owner")
    lookup = df.sparkSession.createDataFrame(
        pa.table({slot_col: np.arange(slots), shard_col: shard_by_slot})
    )
    # Safe to broadcast: the lookup table has at most MAX_SLOTS rows of two integers.
    joined = df.join(
        broadcast(lookup), pmod(xxhash64(column(key)), slots) == col(slot_col)
    )
    return joined.withColumn("shard", col(shard_col)).drop(slot_col, shard_col)


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new `path`, then read it back and return it.

    Oversized shards are split across multiple write tasks.
    """
    sharded = assign_shards(df, shards, key, slots)
    sharded.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
    return df.sparkSession.read.schema(sharded.schema).parquet(path)
