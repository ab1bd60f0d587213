"""SentencePiece model lookup tables and batched Viterbi segmentation in NumPy."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from sentencepiece import sentencepiece_model_pb2

from roadpulse.llm.arrays import GOLDEN_GAMMA

WORD_BOUNDARY_MARKER = "▁"
# Subtracted from the lowest piece score to score an unknown character in a unigram model.
UNKNOWN_PENALTY = 10.0

_TABLE_BITS = 20
_PROBE_BATCH_SIZE = 1 << 16


def read_piece_tables(model_bytes: bytes) -> dict[str, np.ndarray]:
    """Parse a serialized model into lookup tables for `PieceSearch`, sorted by piece hash.

    The index after the last piece is reserved for out-of-vocabulary characters.
    """
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    piece_types = model.SentencePiece
    trainer = model.trainer_spec
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")

    sorted_pieces = sorted(
        (_hash_piece(piece.piece), piece_id, piece.piece, piece.score)
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece_types.NORMAL
    )
    keys, ids, texts, scores = zip(*sorted_pieces)
    bigram_filter = np.zeros(1 << _TABLE_BITS, bool)
    bigrams = {text[i : i + 2] for text in texts for i in range(len(text) - 1)}
    bigram_filter[
        _table_index(np.array([_hash_piece(pair) for pair in bigrams], np.uint64))
    ] = True
    tables = {
        "keys": np.array(keys, np.uint64),
        "ids": np.array([*ids, trainer.unk_id], np.int32),
        "lengths": np.array([*map(len, texts), 1]),
        "scores": np.array([*scores, min(scores) - UNKNOWN_PENALTY]),
        "joins": bigram_filter,
    }
    return tables | (
        _build_merge_histories(texts, scores)
        if trainer.model_type == trainer.BPE
        else {}
    )


def _hash_piece(text: str) -> int:
    key = 0
    for character in text:
        key = (key + ord(character) + 1) * int(GOLDEN_GAMMA) % (1 << 64)
    return key


def _table_index(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _TABLE_BITS)).view(np.int64)


def _build_merge_histories(
    texts: tuple[str, ...], scores: tuple[float, ...]
) -> dict[str, np.ndarray]:
    """Record each piece's BPE merge scores and its first and last symbols before each merge."""
    index_by_text = {text: index for index, text in enumerate(texts)}
    score_by_text = dict(zip(texts, scores))
    shape = (len(texts) + 1, max(map(len, texts)))
    merges = np.full(shape, -np.inf, np.float32)
    heads = np.full(shape, len(texts), np.int32)
    tails = np.full(shape, len(texts), np.int32)
    is_reachable = np.ones(len(texts) + 1, bool)
    for index, text in enumerate(texts):
        symbols = list(text)
        for step in range(len(text)):
            heads[index, step] = index_by_text.get(symbols[0], len(texts))
            tails[index, step] = index_by_text.get(symbols[-1], len(texts))
            pair_scores = [
                score_by_text.get(a + b, -math.inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            merges[index, step] = best_score = max(pair_scores, default=-math.inf)
            if best_score == -math.inf:
                break
            pos = pair_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        is_reachable[index] = len(symbols) == 1
    scores = np.where(is_reachable, 0.0, -np.inf)
    return {"merges": merges, "heads": heads, "tails": tails, "scores": scores}


class PieceSearch:
    """Vectorized Viterbi search that segments batches of words into pieces.

    For unigram models, the search maximizes the sum of piece scores. BPE scores are only merge
    priorities, so their sum is meaningless. However, the BPE encoding is the unique sequence in
    which every adjacent pair of pieces is also the BPE encoding of its own characters. The same
    search finds it by allowing only those transitions.
    """

    def __init__(self, tables: dict[str, np.ndarray]) -> None:
        self._tables = tables
        self._keys = tables["keys"]
        self._lengths = tables["lengths"]
        self._unknown, self._longest = len(self._keys), int(self._lengths.max())
        self._powers = GOLDEN_GAMMA ** np.arange(self._longest + 1, dtype=np.uint64)
        # Index the first sorted key for each hash prefix to avoid most binary searches.
        slots, first_indices = np.unique(_table_index(self._keys), return_index=True)
        self._first_key = np.full(1 << _TABLE_BITS, -1, np.int32)
        self._first_key[slots] = first_indices
        self._verdicts = np.full(1 << _TABLE_BITS, -1, np.int64)

    def can_join(self, codepoints: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent character pairs; False means no piece contains the pair."""
        is_joinable = np.empty(len(codepoints[1:]), bool)
        for start in range(0, len(is_joinable), _PROBE_BATCH_SIZE):
            stop = start + _PROBE_BATCH_SIZE
            keys = (codepoints[start : stop + 1] + np.uint64(1)) * GOLDEN_GAMMA
            is_joinable[start:stop] = self._tables["joins"].take(
                _table_index(keys[:-1] * GOLDEN_GAMMA + keys[1:])
            )
        return is_joinable

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Segment a matrix of equal-length words.

        The result has each piece's id at the position of its last character and -1 elsewhere.
        """
        num_words, length = words.shape
        best_scores = np.full((length + 1, num_words), -np.inf)
        best_scores[0] = 0.0
        backpointers = np.full((length + 1, num_words), self._unknown, np.int32)
        for end, rows, pieces in self._candidates(words):
            starts = (end - self._lengths.take(pieces)) * num_words + rows
            if "merges" in self._tables:
                allowed = np.flatnonzero(
                    self._may_follow(backpointers.take(starts), pieces)
                )
                starts = starts[allowed]
                rows = rows[allowed]
                pieces = pieces[allowed]
            path_scores = best_scores.take(starts) + self._tables["scores"].take(pieces)
            np.maximum.at(best_scores[end], rows, path_scores)
            # Candidates are ordered shortest first, so ties resolve to the longest piece.
            is_best = path_scores == best_scores[end, rows]
            backpointers[end, rows[is_best]] = pieces[is_best]

        ids = np.full(words.shape, -1, np.int32)
        rows = np.arange(num_words)
        ends = np.full(num_words, length)
        while len(rows):
            pieces = backpointers[ends, rows]
            ids[rows, ends - 1] = self._tables["ids"][pieces]
            ends = ends - self._lengths[pieces]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return ids

    def _candidates(
        self, words: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (end, word indices, piece indices) for the pieces ending at each position."""
        num_words, length = words.shape
        max_width = min(self._longest, length)
        block_size = max(self._longest, _PROBE_BATCH_SIZE // num_words)
        for start in range(0, length, block_size):
            overlap = min(start, max_width - 1)
            keys = char_keys = (
                words[:, start - overlap : start + block_size].T + np.uint64(1)
            ) * GOLDEN_GAMMA
            matches = np.full((len(char_keys), max_width, num_words), -1, np.int32)
            for width in range(max_width):
                matches[width:, width] = self._probe(
                    keys, -1 if width else self._unknown
                )
                keys = keys[:-1] * GOLDEN_GAMMA + char_keys[width + 1 :]
            for end, pieces in enumerate(
                matches[overlap:].reshape(-1, max_width * num_words), start + 1
            ):
                indices = np.flatnonzero(pieces >= 0)
                yield end, indices % num_words, pieces[indices]

    def _probe(self, keys: np.ndarray, default: int) -> np.ndarray:
        """Look up the piece index for each hash key, using `default` for missing keys."""
        flat_keys = keys.ravel()
        indices = self._first_key.take(_table_index(flat_keys))
        prefix_hits = np.flatnonzero(indices >= 0)
        query_keys = flat_keys[prefix_hits]
        indices = indices[prefix_hits]
        collisions = np.flatnonzero(self._keys.take(indices) < query_keys)
        indices[collisions] = np.searchsorted(self._keys, query_keys[collisions])
        pieces = np.full(len(flat_keys), default, np.int32)
        pieces[prefix_hits] = np.where(
            self._keys.take(indices, mode="clip") == query_keys, indices, default
        )
        return pieces.reshape(keys.shape)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check which BPE transitions are valid, memoizing `_stay_apart` in a fixed-size cache."""
        pair_keys = left.astype(np.int64) << 31 | right
        slots = _table_index(pair_keys.view(np.uint64) * GOLDEN_GAMMA)
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay BPE merges for each piece pair; return True where none crosses the boundary."""
        merges, heads, tails = (
            self._tables[name] for name in ("merges", "heads", "tails")
        )
        is_valid = np.ones(len(left), bool)
        active = np.flatnonzero((left != self._unknown) & (right != self._unknown))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_index = (left[active], left_step[active])
            right_index = (right[active], right_step[active])
            tail, head = tails[left_index], heads[right_index]
            shifted_keys = (
                self._keys.take(tail, mode="clip") * self._powers[self._lengths[head]]
            )
            merged = self._probe(
                shifted_keys + self._keys.take(head, mode="clip"), self._unknown
            )
            boundary_score = merges[merged, self._lengths[merged] - 2]
            left_score = merges[left_index]
            right_score = merges[right_index]
            # Break score ties by applying the leftmost merge first.
            is_valid[active] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[
                is_valid[active] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_valid
