"""SentencePiece tokenization and detokenization for DataFrames."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from roadpulse.llm.arrays import (
    code_points,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    value_bytes,
)
from roadpulse.llm.frames import map_texts, unique_column_name, sanitize_utf8
from roadpulse.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    PieceSearch,
    read_piece_tables,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# Each distinct word in a slice is segmented once, so larger slices trade memory for speed.
SLICE_BYTES = 2 << 20
CACHE_BYTES = 4 << 20
SEARCH_BATCH_CHARS = 1 << 17

# The smallest code points that require one, two, three and four bytes in UTF-8.
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000)
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


def load_model(path: str | None = None) -> bytes:
    """Read a local `.model` file, defaulting to `DEFAULT_MODEL` in `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a SentencePiece model, or set TOKENIZER_DIR")
    return Path(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}").read_bytes()


def encode(docs: DataFrame, model_bytes: bytes, verify: bool = False) -> DataFrame:
    """Encode `text` into SentencePiece-compatible `token_ids` using a unigram or BPE model.

    With `verify`, a `round_trip` column reports whether the ids decode to exactly the original
    text. It is false if a character is changed by normalization or cannot be represented by the
    model, or if the text contains the word boundary marker U+2581, which decodes to a space.

    Null text gives null and empty text gives an empty array. Long texts are not truncated. Rows are
    encoded independently, so duplicates are preserved. Ties between segmentations resolve to the
    one with the longer final piece. Empty input gives an empty result. Output columns overwrite
    existing columns of the same name, and all others pass through.
    """
    load_codec = _broadcast_codec(docs.sparkSession, model_bytes)

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        codec = load_codec()

        def encode_batch(texts: pa.Array) -> pa.Array:
            result = {"token_ids": codec.encode(texts)}
            if verify:
                result["round_trip"] = pc.equal(
                    codec.decode(result["token_ids"]), texts
                )
            return pa.record_batch(result).to_struct_array()

        return encode_batch

    fields = {"token_ids": "array<int>"} | ({"round_trip": "boolean"} if verify else {})
    result_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    temp_col = unique_column_name(docs, "_encoded")
    encoded = docs.withColumn(
        temp_col, map_texts(make_encoder, result_type, SLICE_BYTES)(sanitize_utf8())
    )
    return encoded.withColumns({name: col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def decode(df: DataFrame, model_bytes: bytes) -> DataFrame:
    """Decode each row's `token_ids` into a `text` column.

    A null array gives null. Control ids are skipped, null and out-of-vocabulary ids decode to the
    model's unknown-token string, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    load_codec = _broadcast_codec(df.sparkSession, model_bytes)
    decode_udf = map_texts(lambda: load_codec().decode, "string", SLICE_BYTES)
    return df.withColumn("text", decode_udf(col("token_ids").cast("array<long>")))


def read_model(model_bytes: bytes) -> dict[str, Any]:
    """Parse a serialized SentencePiece model into keyword arguments for `Codec`."""
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    if trainer.treat_whitespace_as_suffix:
        raise ValueError("models that mark the ends of words are not supported")

    def decode_piece(piece: Any) -> bytes:
        if piece.type == piece.BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        special_surfaces = {piece.CONTROL: "", piece.UNKNOWN: trainer.unk_surface}
        return special_surfaces.get(
            piece.type, piece.piece.replace(WORD_BOUNDARY_MARKER, " ")
        ).encode()

    indexed_pieces = enumerate(model.pieces)
    id_by_byte = {
        decode_piece(piece): piece_id
        for piece_id, piece in indexed_pieces
        if piece.type == piece.BYTE
    }
    needs_normalization = (
        normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
    )
    return {
        "tables": read_piece_tables(model_bytes),
        "surfaces": pa.array(map(decode_piece, model.pieces), pa.binary()),
        "is_marked": np.array(
            [piece.piece.startswith(WORD_BOUNDARY_MARKER) for piece in model.pieces]
        ),
        "byte_ids": np.array(
            [id_by_byte[byte] for byte in sorted(id_by_byte)], np.int32
        ),
        "unknown_id": trainer.unk_id,
        "adds_prefix": normaliser.add_dummy_prefix,
        "normaliser": model_bytes if needs_normalization else None,
    }


class Codec:
    """Encodes and decodes Arrow arrays within a single Spark task."""

    def __init__(
        self,
        tables: dict[str, np.ndarray],
        surfaces: pa.Array,
        is_marked: np.ndarray,
        byte_ids: np.ndarray,
        unknown_id: int,
        adds_prefix: bool,
        normaliser: bytes | None,
    ) -> None:
        self._search = PieceSearch(tables)
        self._surfaces = surfaces
        self._is_marked = is_marked
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._adds_prefix = adds_prefix
        self._normaliser = normaliser and SentencePieceProcessor(model_proto=normaliser)
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into a list of token ids."""
        codepoints, text_offsets = code_points(self._normalised(texts))
        # Split words at boundaries that no piece can span. This also handles scripts without spaces.
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = ~self._search.can_join(codepoints)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(boundaries * codepoints.itemsize),
            pa.py_buffer(codepoints),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        words = words.dictionary_encode()

        pieces = self._recall_or_encode(words.dictionary).take(words.indices)
        ids = pieces.values.to_numpy()
        offsets = pieces.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        if not len(self._byte_ids):
            # Without byte fallback, collapse consecutive unknown characters into a single id.
            is_unknown = ids == self._unknown_id
            keep_mask = ~(is_unknown & np.roll(is_unknown, 1)) | (
                concat_ranges(0, np.diff(offsets)) == 0
            )
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        surfaces = self._surfaces.take(ids)
        surface_lists = pa.ListArray.from_arrays(
            offsets, surfaces, mask=token_ids.is_null()
        )
        texts = pc.binary_join(surface_lists, b"")

        non_empty = np.flatnonzero(pc.binary_length(surfaces).to_numpy())
        if self._adds_prefix and len(non_empty):
            first_indices = non_empty.take(
                np.searchsorted(non_empty, offsets[:-1]), mode="clip"
            )
            without_prefix = pc.binary_replace_slice(texts, 0, 1, b"")
            texts = pc.if_else(
                self._is_marked[ids[first_indices]], without_prefix, texts
            )
        return pa.array(
            [raw and _decode_utf8(raw) for raw in texts.to_pylist()], pa.string()
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        strings = texts.fill_null("").to_pylist()
        if self._normaliser:
            return pa.array(map(self._normaliser.normalize, strings), pa.large_string())
        prefix = " " if self._adds_prefix else ""
        escaped = [
            text and (prefix + text).replace(" ", WORD_BOUNDARY_MARKER)
            for text in strings
        ]
        return pa.array(escaped, pa.large_string())

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words, caching their ids for later slices until the task's cache is full."""
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._known_words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.take(misses))]
        )
        if self._known_words.nbytes < CACHE_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(misses)]
            )
            self._known_ids = ids
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode UTF-32 words into token ids, batching words of equal length."""
        codepoints = np.frombuffer(value_bytes(words), np.uint32)
        lengths = pc.binary_length(words).to_numpy() // codepoints.itemsize
        offsets = lengths_to_offsets(lengths)
        order = np.argsort(lengths)
        ids = np.empty(len(codepoints), np.int32)
        boundaries = run_offsets(lengths[order]).tolist()
        for group_start, group_end in zip(boundaries, boundaries[1:]):
            length = lengths[order[group_start]]
            batch_size = max(1, SEARCH_BATCH_CHARS // length)
            for start in range(group_start, group_end, batch_size):
                indices = offsets[
                    order[start : min(start + batch_size, group_end)], None
                ] + np.arange(length)
                ids[indices] = self._search.segment(codepoints[indices])

        counts = (ids >= 0).astype(np.int64)
        unknown = (
            np.flatnonzero(ids == self._unknown_id)
            if len(self._byte_ids)
            else counts[:0]
        )
        counts[unknown] = np.searchsorted(
            _UTF8_LIMITS, codepoints[unknown], side="right"
        )
        ids = np.repeat(ids, counts)
        starts = lengths_to_offsets(counts)
        utf8_bytes = np.frombuffer(
            codepoints[unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(starts[unknown], counts[unknown])] = self._byte_ids[
            utf8_bytes
        ]
        return pa.ListArray.from_arrays(starts[offsets], ids)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", raw.decode(errors="surrogateescape")
        )


def _broadcast_codec(spark: SparkSession, model_bytes: bytes) -> Callable[[], Codec]:
    """Broadcast the model tables (about 250 bytes per piece) and return a `Codec` factory."""
    broadcast_model = spark.sparkContext.broadcast(read_model(model_bytes))
    return lambda: Codec(**broadcast_model.value)
