"""Linear toxicity classifier over character n-grams scaled by their naive Bayes log-count ratios.

Follows Wang and Manning ("Baselines and bigrams", 2012). Spark computes the per-class document frequency of each
hashed n-gram over all distinct texts. N-grams whose frequency differs significantly between the classes are selected
as features, scaled by their log-count ratio, and used to fit a logistic regression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from spendtrace.llm.batches import (
    to_list_array,
    get_offsets,
    offsets_to_row_indices,
    apply_chunked,
    release_memory,
    broadcast_model,
)
from spendtrace.llm.counting import count_hash_bins
from spendtrace.llm.frames import (
    pack_row,
    materialize_compact,
    unpack_row,
    null_to_empty,
)
from spendtrace.llm.logistic import fit_logistic, sigmoid
from spendtrace.llm.ngrams import to_normalized_code_points, hash_ngrams

NGRAM_LENGTHS = (4, 5, 6, 7, 8)
HASH_BITS = 22
MAX_SAMPLE_ENTRIES = 2**23
TOXICITY_THRESHOLD = 0.7
L2_PENALTY = 0.1
# Added to each text's character count during length normalization, so that one word cannot dominate a very short text.
LENGTH_PRIOR = 100
_NUM_HASH_BINS = 2**HASH_BITS + 1


@dataclass
class NgramFeatures:
    """Hash bins and log-count ratios of the selected n-grams."""

    cells: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse `(row, feature, value)` arrays sorted by row. Counts are log-scaled and length-normalized."""
        code_points, offsets = to_normalized_code_points(texts)
        matches = []
        for bins in hash_ngrams(code_points, offsets, NGRAM_LENGTHS, HASH_BITS):
            positions = np.flatnonzero(self._chosen.take(bins))
            rows = np.searchsorted(offsets, positions, "right") - 1
            matches.append(rows << 32 | self._numbers.take(bins[positions]))
        entries, counts = np.unique(np.concatenate(matches), return_counts=True)
        rows = entries >> 32
        features = entries & 0xFFFFFFFF
        scale = 4 / np.sqrt(np.diff(offsets) + LENGTH_PRIOR)
        return rows, features, np.log1p(counts) * scale[rows] * self.ratios[features]

    @cached_property
    def _numbers(self) -> np.ndarray:
        feature_indices = np.full(_NUM_HASH_BINS, -1, np.int32)
        feature_indices[self.cells] = np.arange(len(self.cells))
        return feature_indices

    @cached_property
    def _chosen(self) -> np.ndarray:
        return self._numbers >= 0


@dataclass
class ToxicityModel:
    """A trained classifier. Its size is bounded by the number of hash bins."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, features, values = self.features.of(texts)
        return sigmoid(
            self.intercept
            + np.bincount(rows, values * self.weights[features], len(texts))
        )


def train_toxicity(
    labeled_docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "toxic",
    max_sample_entries: int = MAX_SAMPLE_ENTRIES,
) -> ToxicityModel:
    """Train a classifier on texts labeled 1 (toxic) or 0. Rows with a null label are skipped.

    Duplicate texts count once in the n-gram statistics and enter the regression as one row with a higher sample weight.
    With no training rows, every text scores 0.5. With only one class, every text scores close to that class.

    Args:
        max_sample_entries: Approximate limit on the total nonzero features in the regression's training set, a uniform
            sample of the distinct texts that is fitted in a single task. Counts and ratios always use all texts.
    """
    label = col(label_column).cast("boolean").cast("int")
    rows = (
        labeled_docs.select(null_to_empty(text_column), label)
        .toDF("text", "label")
        .dropna()
    )
    examples = materialize_compact(
        rows.groupBy("text", "label").agg(count("*").alias("copies")), "labelled-texts"
    )
    features = _select_ngram_features(
        count_hash_bins(examples, _hash_bins_by_class, 2 * _NUM_HASH_BINS).reshape(
            2, _NUM_HASH_BINS
        ),
        examples.count(),
    )
    return ToxicityModel(
        features,
        *_fit(
            _sample_training_rows(examples, features, max_sample_entries),
            len(features.cells),
        ),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add a `score` column in [0, 1] and a `predicted` column that is 1 if `score >= threshold` and 0 otherwise.

    The score depends only on the text, which is never truncated. Null or empty texts score the same as any text with
    no features. Existing `score` and `predicted` columns are overwritten, and empty input gives an empty result.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    score = apply_chunked(
        lambda texts: pa.array(model_bc.value.scores(texts)),
        "double",
        null_to_empty(text_column),
    )
    scored = pack_row(docs, score=score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
    return unpack_row(scored, "score", "predicted")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(
        pack_row(docs, text=col(text_column)), model, threshold=threshold
    )
    return unpack_row(scored.filter("predicted = 0"))


def _hash_bins_by_class(examples: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each text's distinct n-gram hash bins, offset into the half of the counter array for its class."""
    code_points, offsets = to_normalized_code_points(examples["text"])
    row_keys = offsets_to_row_indices(offsets) << 32
    class_offsets = examples["label"].to_numpy() * _NUM_HASH_BINS
    for bins in hash_ngrams(code_points, offsets, NGRAM_LENGTHS, HASH_BITS):
        entries = np.sort(row_keys | bins)
        distinct = entries[np.flatnonzero(np.diff(entries, prepend=-1))]
        yield class_offsets[distinct >> 32] + (distinct & 0xFFFFFFFF)


def _select_ngram_features(counts: np.ndarray, num_texts: int) -> NgramFeatures:
    """Select features from each hash bin's clean and toxic document frequencies, ignoring the final sentinel bin.

    A bin is selected if the likelihood ratio of per-class rates to a single shared rate exceeds `num_texts + 1`.
    """
    totals = counts[:, :-1].sum(axis=1) + 1
    class_proportions = totals / totals.sum()
    g_scores = np.concatenate(
        [
            _g_statistic(chunk, class_proportions)
            for chunk in np.array_split(counts[:, :-1], 64, axis=1)
        ]
    )
    selected_bins = np.flatnonzero(g_scores > 2 * math.log(num_texts + 1))
    # Smooth with four pseudo-counts per n-gram, split by class proportion so that neither class is favored.
    clean, toxic = counts[:, selected_bins] / class_proportions[:, None] + 4
    return NgramFeatures(selected_bins, np.log(toxic / clean))


def _g_statistic(observed: np.ndarray, class_proportions: np.ndarray) -> np.ndarray:
    expected = np.maximum(observed.sum(axis=0), 1) * class_proportions[:, None]
    return 2 * np.sum(
        observed * np.log(np.maximum(observed, 1) / expected), axis=0
    ).astype(np.float32)


def _sample_training_rows(
    examples: DataFrame, features: NgramFeatures, max_entries: int
) -> DataFrame:
    """Return `(lot, label, copies, features, values)` for a deterministic sample keyed on `lot`, a hash of the text."""
    features_bc = broadcast_model(examples.sparkSession, features)

    def vectorize(texts: pa.Array) -> pa.StructArray:
        rows, feature_indices, values = features_bc.value.of(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        fields = [
            to_list_array(offsets, feature_indices.astype(np.int32)),
            to_list_array(offsets, values.astype(np.float32)),
        ]
        return pa.StructArray.from_arrays(fields, ["features", "values"])

    def count_entries(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(features_bc.value.of(texts)[0], minlength=len(texts)) + 1
        )

    total_entries = (
        examples.select(apply_chunked(count_entries, "long", col("text")))
        .groupBy()
        .sum()
        .first()[0]
        or 1
    )
    sampling_key = pmod(xxhash64("text"), lit(2**53)) / 2**53
    sampled = examples.withColumn("lot", sampling_key).filter(
        col("lot") < max_entries / total_entries
    )
    vector = apply_chunked(
        vectorize, "struct<features: array<int>, values: array<float>>", col("text")
    )
    return materialize_compact(
        sampled.withColumn("vector", vector).select(
            "lot", "label", "copies", "vector.*"
        ),
        "examples",
    )


def _fit(sample: DataFrame, width: int) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept. The sample is sorted first so that the result is independent of partitioning."""

    def fit_regression(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lot", "ascending"), ("label", "ascending")])
        feature_indices, values = (
            rows[name].combine_chunks() for name in ("features", "values")
        )
        coo_matrix = (
            offsets_to_row_indices(get_offsets(feature_indices)),
            feature_indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
        weights, intercept = fit_logistic(
            *coo_matrix,
            rows["label"].to_numpy(),
            width,
            L2_PENALTY,
            rows["copies"].to_numpy(),
        )
        release_memory()
        return pa.table({"weights": [weights], "intercept": [intercept]})

    fitted = (
        sample.coalesce(1)
        .groupBy()
        .applyInArrow(fit_regression, "weights array<double>, intercept double")
        .first()
    )
    return (
        (np.array(fitted.weights), fitted.intercept)
        if fitted
        else (np.zeros(width), 0.0)
    )
