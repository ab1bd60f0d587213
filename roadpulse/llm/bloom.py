"""A Bloom filter built from SQL functions that prunes non-matching rows before a shuffle join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

# The filter is capped at 2^20 cells of 64 bits each, regardless of the number of keys.
BLOOM_INDEX_BITS = 20


def bloom_prefilter(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Filter `probe_df`, without shuffling it, to rows whose 64-bit hash `key` may be in `build_df`.

    The false positive rate is about 1% with five million distinct keys and 20% with twenty million,
    so an exact join must follow. There are no false negatives.
    """
    cell, mask = _position(col(key))
    bloom_df = build_df.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("cell_bits"))
    might_contain = (cell == col("cell")) & (col("cell_bits").bitwiseAND(mask) == mask)
    return probe_df.join(broadcast(bloom_df), might_contain, "semi")


def _position(key: Column) -> tuple[Column, Column]:
    """Return a key's cell index and the mask of its three bits within that cell."""
    one = lit(1).cast("long")
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", one, shiftright(key, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    return shiftrightunsigned(key, 64 - BLOOM_INDEX_BITS), bit1.bitwiseOR(
        bit2
    ).bitwiseOR(bit3)
