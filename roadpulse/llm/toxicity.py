"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., KDD 2013). Per-feature learning rates let
it learn rare insults from a few examples, and L1 regularisation keeps the broadcast weights sparse.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from roadpulse.llm.arrays import (
    code_points,
    mix64,
    odd_constants,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from roadpulse.llm.frames import (
    bounded_sample,
    select_id_and_text,
    map_texts,
    sanitize_utf8,
)
from roadpulse.operators.selection import union_tables
from roadpulse.runtime import checkpoint, staged

# Feature 0 is the intercept. Unigrams hash into the lower half of the feature space and word pairs
# above it, so the far more numerous pairs never collide with a toxic unigram.
FEATURE_BITS, PAIR_BITS = 24, 21
PAIR_FEATURE_OFFSET = 1 << (FEATURE_BITS - 1)
# Bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
PAIR_SCALE = 0.3
# A feature's value saturates at one occurrence per this many words.
FULL_RATE_WORDS = 100
# Prior log-odds, so that a text is classified as non-toxic in the absence of evidence.
PRIOR_MARGIN = -1.0
SLICE_BYTES = 256 << 10

_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code_point))[0] in "LMN" for code_point in range(1 << 16)]
)
_MULTIPLIERS = odd_constants(64)


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL hyperparameters and the training sample size.

    The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. FTRL is sequential, so
    a random sample of up to `max_rows` untruncated labelled texts streams through a single task,
    once per epoch.
    """

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.01
    toxic_weight: float = 6.0
    epochs: int = 5
    max_rows: int = 15_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: feature indices in ascending order and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame) -> ToxicityModel:
        """Load a model from a table of `feature` and `weight`, which has at most 2^24 rows."""
        arrow_table = df.toArrow().sort_by("feature")
        return cls(arrow_table["feature"].to_numpy(), arrow_table["weight"].to_numpy())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame for saving."""
        return spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that `text` is toxic, without a shuffle.

        Texts are never truncated, and identical texts get identical scores. Null and empty texts
        are scored by the intercept alone. Empty input gives an empty result. An existing
        `output_col` is replaced, and all other columns pass through.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )

        def build_scorer() -> Callable[[pa.Array], pa.Array]:
            features, weights = broadcast_model.value
            has_weight = np.zeros(1 << FEATURE_BITS, bool)
            has_weight[features] = True

            def score_batch(texts: pa.Array) -> pa.Array:
                doc_indices, feature_ids, n_words = hash_ngrams(texts)
                mask = has_weight[feature_ids]
                keys = doc_indices[mask] << FEATURE_BITS | feature_ids[mask]
                keys, term_counts = np.unique(keys, return_counts=True)
                doc_indices, feature_ids = np.divmod(keys, 1 << FEATURE_BITS)
                values = _feature_values(feature_ids, term_counts, n_words[doc_indices])
                contributions = weights[np.searchsorted(features, feature_ids)] * values
                return pa.array(
                    _probability(np.bincount(doc_indices, contributions, len(texts)))
                )

            return score_batch

        return docs.withColumn(
            output_col, map_texts(build_scorer, "double", SLICE_BYTES)(sanitize_utf8())
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Null labels and labels with no matching document are ignored. Conflicting labels resolve to
    toxic, and duplicate rows count once. With no labels, every text is classified as non-toxic.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = checkpoint(
        valid_labels.join(texts.select("doc_id"), "doc_id", "semi")
    )
    sampled_docs = texts.join(
        broadcast(bounded_sample(matched_labels, "doc_id", training.max_rows)), "doc_id"
    )

    def pack_ngrams(batch: pa.Array) -> pa.Array:
        doc_indices, feature_ids, _ = hash_ngrams(batch)
        sorted_ids = np.sort(doc_indices << FEATURE_BITS | feature_ids) % (
            1 << FEATURE_BITS
        )
        ids_per_doc = np.split(
            sorted_ids.astype(np.int32), np.cumsum(np.bincount(doc_indices))[:-1]
        )
        return pa.array([ids.tobytes() for ids in ids_per_doc])

    examples = sampled_docs.select(
        xxhash64("doc_id", "text").alias("draw"),
        "toxic",
        map_texts(lambda: pack_ngrams, "binary", SLICE_BYTES)("text").alias("grams"),
    )
    sorted_examples = (
        examples.repartition(1).dropDuplicates(["draw"]).sortWithinPartitions("draw")
    )
    with staged(sorted_examples) as sample:
        epochs = union_tables([sample] * training.epochs).coalesce(1)
        train = partial(_train_ftrl, training=training)
        return ToxicityModel.from_table(
            epochs.mapInArrow(train, "feature long, weight float")
        )


def is_held_out() -> Column:
    """Return whether a row is in the 20% of document ids held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and feature id of each feature occurrence, and each text's word count.

    Words are case-insensitive runs of letters and digits.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    char_codes, offsets = code_points(pc.binary_join_element_wise(lowercased, "", " "))
    is_word_char = _IS_WORD_CHAR.take(char_codes, mode="clip")
    starts, ends = np.flatnonzero(np.diff(is_word_char, prepend=False)).reshape(-1, 2).T
    char_hashes = (
        char_codes[is_word_char] * _MULTIPLIERS[concat_ranges(0, ends - starts) & 63]
    )
    word_hashes = mix64(
        np.add.reduceat(char_hashes, lengths_to_offsets(ends - starts)[:-1])
    )
    n_words = np.diff(np.searchsorted(starts, offsets))
    word_to_doc = np.repeat(np.arange(len(texts)), n_words)
    shift = np.uint64(65 - FEATURE_BITS)

    doc_indices = [np.arange(len(texts)), word_to_doc]
    feature_ids = [np.zeros(len(texts), np.uint64), np.maximum(word_hashes >> shift, 1)]
    for distance in PAIR_DISTANCES:
        is_same_doc = word_to_doc[distance:] == word_to_doc[:-distance]
        pair_hashes = (
            word_hashes[:-distance] * _MULTIPLIERS[distance] + word_hashes[distance:]
        )
        doc_indices.append(word_to_doc[distance:][is_same_doc])
        feature_ids.append(
            (pair_hashes[is_same_doc] >> np.uint64(64 - PAIR_BITS))
            + PAIR_FEATURE_OFFSET
        )
    return (
        np.concatenate(doc_indices),
        np.concatenate(feature_ids).view(np.int64),
        n_words,
    )


def _feature_values(
    feature_ids: np.ndarray, term_counts: np.ndarray, n_words: np.ndarray | int
) -> np.ndarray:
    """Return square-root term frequencies, length-normalised so one word cannot flag a long text."""
    rates = np.minimum(term_counts * (FULL_RATE_WORDS / np.maximum(n_words, 1)), 1.0)
    rates[feature_ids == 0] = 1.0
    return (
        np.sqrt(rates) * np.where(feature_ids < PAIR_FEATURE_OFFSET, 1.0, PAIR_SCALE)
    ).astype(np.float32)


def _probability(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margin - PRIOR_MARGIN))


def _train_ftrl(
    batches: Iterable[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Run one FTRL update per row of sorted `grams` and `toxic`, then yield the non-zero weights."""

    def compute_weights(z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-training.l1, training.l1) - z
        return soft_thresholded / (
            (training.beta + norms) / training.alpha + training.l2
        )

    # Per-feature accumulators: z and sqrt(n) in the paper's notation.
    all_z, all_norms = np.zeros((2, PAIR_FEATURE_OFFSET + (1 << PAIR_BITS)), np.float32)
    for batch in batches:
        for packed, toxic in zip(
            batch["grams"].to_pylist(), batch["toxic"].to_pylist()
        ):
            feature_ids = np.frombuffer(packed, np.int32)
            offsets = run_offsets(feature_ids)
            active_ids = feature_ids[offsets[:-1]].astype(np.intp)
            values = _feature_values(
                active_ids,
                np.diff(offsets),
                np.searchsorted(feature_ids, PAIR_FEATURE_OFFSET) - 1,
            )
            z, norms = all_z[active_ids], all_norms[active_ids]
            weights = compute_weights(z, norms)
            error = _probability(weights @ values) - toxic
            gradient = error * (training.toxic_weight if toxic else 1.0) * values
            new_norms = np.sqrt(norms * norms + gradient * gradient)
            all_z[active_ids] = (
                z + gradient - (new_norms - norms) / training.alpha * weights
            )
            all_norms[active_ids] = new_norms

    nonzero_ids = np.flatnonzero((all_z > training.l1) | (all_z < -training.l1))
    yield pa.record_batch(
        {
            "feature": nonzero_ids,
            "weight": compute_weights(all_z[nonzero_ids], all_norms[nonzero_ids]),
        }
    )
