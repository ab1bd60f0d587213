"""NumPy views of Arrow batches and executor-side array utilities shared across operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash with full avalanche, to uint64 values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_constants(count: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers that are deterministic across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def value_bytes(values: pa.Array) -> memoryview:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return memoryview(data or b"")[start:end]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and each text's offsets. Nulls are treated as empty."""
    utf32_bytes = str(value_bytes(texts), "utf-8").encode("utf-32-le")
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(lengths)


def slices_by_size(values: pa.Array, size: int) -> Iterator[slice]:
    """Split a string or list array into slices of about `size` bytes or elements.

    Individual values are never split, even if they exceed `size`.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1)
    total_size = ends.max(initial=1)
    offsets = run_offsets(
        (ends - 1) * max(round(total_size / size), 1) // total_size
    ).tolist()
    return map(slice, offsets[:-1], offsets[1:])
