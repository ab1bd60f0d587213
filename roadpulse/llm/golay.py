"""Fuzzy match keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and all words at distance 1 from it yields one or six codeword indices. Two words within distance 2
have a common neighbour, and therefore share an index.

A fingerprint is split into three segments. With up to four bit errors, there are two cases:

- No segment has more than two errors. Both fingerprints can then reach a common word by flipping
  one bit in at most two segments. The key combines one index per segment, at least one of them
  decoded without a bit flip.
- One segment has three or more errors. One of the other two then matches exactly and the other
  differs by at most one bit. The key combines the exact segment with an index of the other.

This yields about 90 keys of 33 to 36 bits per fingerprint. Unrelated fingerprints collide on a key
with a probability of one in ten million.
"""

from __future__ import annotations

from itertools import combinations, permutations, product

import numpy as np

from roadpulse.llm.arrays import mix64

MAX_ERRORS = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_MOST_INDICES = 6
# The bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))


def _syndrome(word: int) -> int:
    for shift in reversed(range(_INDEX_BITS)):
        if word >> (shift + _CHECK_BITS) & 1:
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


def _build_index_deltas() -> np.ndarray:
    """Build per-syndrome XOR masks from a word's high bits to nearby indices, padded with -1."""
    error_patterns = (
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(_WORD_BITS), weight)
    )
    corrections = {_syndrome(error): error for error in error_patterns}
    flips = [(1 << bit, _syndrome(1 << bit)) for bit in range(_WORD_BITS)]
    deltas = np.full((len(corrections), _MOST_INDICES), -1, np.int16)
    for syndrome, error in corrections.items():
        others = {
            flip ^ corrections[syndrome ^ flip_syn] for flip, flip_syn in flips
        } - {error}
        deltas[syndrome, : 1 + len(others)] = (
            np.array([error, *sorted(others)]) >> _CHECK_BITS
        )
    return deltas


_PARITY_TABLE = np.array(
    [_syndrome(index << _CHECK_BITS) for index in range(1 << _INDEX_BITS)], np.int16
)
_INDEX_DELTAS = _build_index_deltas()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word: its own, then neighbours or negative padding."""
    high = words >> _CHECK_BITS
    return (
        high[:, None]
        ^ _INDEX_DELTAS[_PARITY_TABLE[high] ^ (words & ((1 << _CHECK_BITS) - 1))]
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return keys with their fingerprints. Any two within MAX_ERRORS bits always share a key."""
    words = [
        (fingerprints >> offset & ((1 << width) - 1)) << (_WORD_BITS - width)
        for offset, width in _SEGMENTS
    ]
    first, second, third = nearby = [nearby_indices(word) for word in words]

    combos = np.array(
        [combo for combo in product(range(_MOST_INDICES), repeat=3) if 0 in combo]
    ).T
    prefixes = first[:, combos[0]] << _INDEX_BITS | second[:, combos[1]]
    key_tables = [prefixes << _INDEX_BITS | third[:, combos[2]]]
    for exact, fuzzy in permutations(range(3), 2):
        # Words one bit apart each include the other's own index, so the lower of the two is enough.
        lower = np.where(nearby[fuzzy] <= nearby[fuzzy][:, :1], nearby[fuzzy], -1)
        key_tables.append(
            len(key_tables) << 40 | words[exact][:, None] << _INDEX_BITS | lower
        )

    keys = np.hstack(key_tables)
    is_valid = keys >= 0
    return mix64(keys[is_valid].view(np.uint64)), np.repeat(
        fingerprints, is_valid.sum(axis=1)
    )
