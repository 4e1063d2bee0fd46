"""Text quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Updates use FTRL-Proximal (McMahan et al., "Ad click prediction", 2013). The optimizer summarises the examples seen so
far as one quadratic per weight, `linear * w + quadratic * w**2 / 2`, and picks the weights that minimise these terms
plus the regularisation penalties. The coefficients (columns `pull` and `stiffness`) are additive, so training can be
distributed: labelled texts are hash-partitioned into shards of a few megabytes, each shard is trained independently,
Spark sums the coefficients, and the final weights are solved from the totals. Training uses every text and does not
depend on the input partitioning. Scoring takes a single sparse dot product.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, octet_length, pmod, xxhash64

from spendtrace.llm.batches import (
    split_texts_at,
    followed_by,
    lengths_to_offsets,
    get_offsets,
    offsets_to_row_indices,
    apply_chunked,
    broadcast_model,
    hash_strings,
    get_text_buffers,
    iter_text_chunks,
)
from spendtrace.llm.frames import (
    pack_row,
    materialize_compact,
    unpack_row,
    null_to_empty,
)
from spendtrace.llm.logistic import sigmoid

QUALITY_THRESHOLD = 0.7
SHARD_BYTES = 2**23
# Per-shard coefficients are quantized to integer multiples of this step so that their sums are order-independent.
_QUANTIZATION_STEP = 2**-24

_SPACE, _LINE_BREAK, _SIGN, _LETTER = range(4)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = _SPACE
_BYTE_CLASSES[ord("\n")] = _LINE_BREAK
_BYTE_CLASSES[list(string.punctuation.encode())] = _SIGN


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format: `offsets` delimits each text's distinct feature indices (`cells`) and `values`."""

    offsets: np.ndarray
    cells: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class WordNgramHasher:
    """Hash n-grams of up to `longest` words into `2**bits` buckets, with one extra bucket for the bias term.

    Case is preserved and each run of punctuation or line breaks is its own token, since both are quality signals.
    """

    longest: int = 2
    bits: int = 18

    @property
    def width(self) -> int:
        return 2**self.bits + 1

    def of(self, texts: pa.Array) -> SparseRows:
        """Vectorize texts as log-scaled, length-normalised n-gram counts, so repetitive texts have a small norm."""
        word_hashes, offsets = _hash_words(texts)
        rows = offsets_to_row_indices(offsets)
        bias_index = 2**self.bits
        entry_arrays = [np.arange(len(texts)) << 32 | bias_index]
        ngram_hashes = word_hashes
        for shift in range(self.longest):
            ngram_hashes = (
                followed_by(ngram_hashes[:-1], word_hashes[shift:])
                if shift
                else ngram_hashes
            )
            entries = rows[shift:] << 32 | (ngram_hashes >> 64 - self.bits).view(
                np.int64
            )
            entry_arrays.append(entries[rows[shift:] == rows[: len(ngram_hashes)]])
        entries, counts = np.unique(np.concatenate(entry_arrays), return_counts=True)
        rows = entries >> 32
        indices = (entries & 0xFFFFFFFF).astype(np.int32)
        values = np.where(
            indices == bias_index,
            1,
            np.log2(1 + counts) / np.sqrt(np.bincount(rows, counts))[rows],
        )
        return SparseRows(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            indices,
            values.astype(np.float32),
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with L1 and L2 regularisation.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 3

    def leader(self, linear: np.ndarray, quadratic: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised objective. They are exactly 0 where `abs(linear) <= l1`."""
        return (np.clip(linear, -self.l1, self.l1) - linear) / (
            quadratic + self.beta / self.alpha + self.l2
        )

    def learn(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], num_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on each `(indices, values, label)` in order, once per epoch, and return `(linear, quadratic)`."""
        linear = np.zeros(num_features)
        quadratic = np.zeros(num_features)
        for indices, values, label in examples * self.epochs:
            old_linear = linear.take(indices)
            old_quadratic = quadratic.take(indices)
            weights = self.leader(old_linear, old_quadratic)
            gradient = (sigmoid(np.sum(weights * values)) - label) * values
            new_quadratic = np.sqrt(old_quadratic**2 + (gradient / self.alpha) ** 2)
            linear.put(
                indices,
                old_linear + gradient - (new_quadratic - old_quadratic) * weights,
            )
            quadratic.put(indices, new_quadratic)
        return linear, quadratic


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hash bucket, regardless of corpus size."""

    features: WordNgramHasher
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        offsets, indices, values = self.features.of(texts)
        return sigmoid(np.add.reduceat(self.weights[indices] * values, offsets[:-1]))


def train_quality(
    labelled_df: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "quality",
    features: WordNgramHasher = WordNgramHasher(),
    learner: FtrlOptimizer = FtrlOptimizer(),
    shard_bytes: int = SHARD_BYTES,
) -> QualityModel:
    """Train a quality classifier on all texts labelled 1 (high quality) or 0, without truncation.

    Null text is treated as empty, and rows with a null label are skipped. Duplicate texts are merged into one example
    with their mean label, so a heavily duplicated text neither skews a task nor dominates training. With no training
    examples, every text scores 0.5.
    """
    label = col(label_column).cast("boolean").cast("int")
    valid_df = (
        labelled_df.select(null_to_empty(text_column), label)
        .toDF("text", "label")
        .dropna()
    )
    examples_df = materialize_compact(
        valid_df.groupBy("text").agg(avg("label").alias("label")), "quality-examples"
    )
    num_shards = math.ceil(
        (examples_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 1)
        / shard_bytes
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        examples = []
        for chunk in iter_text_chunks(shard.to_batches()):
            offsets, indices, values = features.of(chunk["text"])
            examples += zip(
                np.split(indices, offsets[1:-1]),
                np.split(values, offsets[1:-1]),
                chunk["label"].to_pylist(),
            )
        linear, quadratic = learner.learn(
            [examples[row] for row in np.argsort(shard["lot"].to_numpy())],
            features.width,
        )
        updated_indices = np.flatnonzero(quadratic)
        quantized = [
            np.rint(coeffs[updated_indices] / _QUANTIZATION_STEP).astype(np.int64)
            for coeffs in (linear, quadratic)
        ]
        return pa.table([updated_indices, *quantized], ["cell", "pull", "stiffness"])

    sharded_df = examples_df.withColumn("lot", xxhash64("text")).withColumn(
        "shard", pmod("lot", lit(num_shards))
    )
    coeffs_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "cell long, pull long, stiffness long"
    )
    indices, linear, quadratic = (
        column.to_numpy()
        for column in coeffs_df.groupBy("cell").sum("pull", "stiffness").toArrow()
    )
    weights = np.zeros(features.width)
    weights[indices] = learner.leader(
        linear * _QUANTIZATION_STEP, quadratic * _QUANTIZATION_STEP
    )
    return QualityModel(features, weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add a `score` column from 0 to 1 and a `predicted` column that is 1 if `score >= threshold`, otherwise 0.

    Existing columns with those names are replaced. The score depends only on the text, which is never truncated, so
    identical texts get identical scores. Null or empty text is scored by the bias term alone. Empty input returns an
    empty DataFrame.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    score = apply_chunked(
        lambda texts: pa.array(model_broadcast.value.scores(texts)),
        "double",
        null_to_empty(text_column),
    )
    scored_df = pack_row(docs, score=score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
    return unpack_row(scored_df, "score", "predicted")


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged."""
    scored_df = score_quality(
        pack_row(docs, text=col(text_column)), model, threshold=threshold
    )
    return unpack_row(scored_df.filter("predicted = 1"))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a flat array of word hashes with each text's offset into it."""
    content, offsets = get_text_buffers(texts)
    byte_classes = _BYTE_CLASSES[content]
    segments, segment_offsets = split_texts_at(
        content, offsets, np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    )
    is_word = byte_classes[get_offsets(segments)[:-1]] != _SPACE
    encoded = segments.filter(is_word).dictionary_encode()
    return (
        hash_strings(encoded.dictionary)[encoded.indices.to_numpy()],
        lengths_to_offsets(is_word)[segment_offsets],
    )
