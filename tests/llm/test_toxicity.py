"""Tests for the toxicity classifier on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from spendtrace.llm import toxicity
from spendtrace.llm.logistic import fit_logistic, sigmoid
from spendtrace.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, to_tuples

# Made-up words that stand in for real insults.
INSULTS = ["grumblewit", "snorkhead", "blätherer", "dunderpuff"]
VOCABULARY = generate_text(500, "vocabulary").split()


def generate_comment(seed, is_toxic, num_words=80):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=num_words) + rng.choices(
        INSULTS, k=is_toxic * num_words // 20
    )
    return " ".join(rng.sample(words, len(words)))


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, toxic int").coalesce(2), "label"
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (generate_comment(seed, seed % 5 == 0), int(seed % 5 == 0))
        for seed in range(400)
    ]
    return create_labelled_df(
        spark, [*rows, *rows[:5], (None, 0), ("", 1), (generate_comment(1, True), None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(examples)


@pytest.fixture(scope="module")
def unseen(spark):
    return table(
        spark,
        [
            (seed % 2, generate_comment(seed, seed % 2).upper())
            for seed in range(1000, 1200)
        ],
    )


def test_classifies_unseen_texts(unseen, model):
    assert score_toxicity(unseen, model).filter("predicted <> doc_id").count() <= 2


def test_classifies_unseen_texts_with_small_regression_sample(unseen, examples):
    sampled_model = train_toxicity(examples, max_sample_entries=2000)
    assert (
        score_toxicity(unseen, sampled_model).filter("predicted <> doc_id").count()
        <= 10
    )


def count_hashed_ngrams(text):
    """Count character n-grams by (length, hash bucket), without vectorization."""
    code_points = [max(ord(character), 32) for character in f" {text.lower()} "]
    counts = Counter()
    for length in toxicity.NGRAM_LENGTHS:
        for start in range(len(code_points) - length + 1):
            hash_value = 0
            for code_point in code_points[start : start + length]:
                hash_value = (hash_value ^ code_point) * 0x9E3779B9 % 2**32
            counts[length, hash_value >> 32 - toxicity.HASH_BITS] += 1
    return counts


def test_ratios_and_scores_match_reference_formulas(examples, model):
    labelled_texts = {
        (row.text or "", row.toxic)
        for row in examples.collect()
        if row.toxic is not None
    }
    doc_freqs = Counter(
        (label, bucket)
        for text, label in labelled_texts
        for _, bucket in count_hashed_ngrams(text)
    )
    totals = [
        1
        + sum(
            count for (doc_label, _), count in doc_freqs.items() if doc_label == label
        )
        for label in (0, 1)
    ]
    ratios = {}
    for bucket in {bucket for _, bucket in doc_freqs}:
        counts = doc_freqs[0, bucket], doc_freqs[1, bucket]
        scaled_counts = [
            count * sum(totals) / total for count, total in zip(counts, totals)
        ]
        log_likelihood_gain = sum(
            count * math.log(rate / sum(counts))
            for count, rate in zip(counts, scaled_counts)
            if count
        )
        if log_likelihood_gain > math.log(len(labelled_texts) + 1):
            ratios[bucket] = math.log((scaled_counts[1] + 4) / (scaled_counts[0] + 4))
    assert dict(zip(model.features.cells, model.features.ratios)) == pytest.approx(
        ratios
    )

    text = generate_comment(5000, True)
    weights = dict(zip(model.features.cells, model.weights))
    counts = Counter(
        bucket for _, bucket in count_hashed_ngrams(text).elements() if bucket in ratios
    )
    weighted_sum = sum(
        weights[bucket] * ratios[bucket] * math.log1p(count)
        for bucket, count in counts.items()
    )
    margin = model.intercept + weighted_sum * 4 / math.sqrt(
        len(text) + 2 + toxicity.LENGTH_PRIOR
    )
    assert model.scores(pa.array([text])) == pytest.approx(
        [1 / (1 + math.exp(-margin))]
    )


def test_training_sample_deduplicates_and_counts_texts(spark):
    rows = [(generate_comment(1, True), 1)] * 3000 + [
        (generate_comment(seed, False), 0) for seed in range(9)
    ]
    with mock.patch.object(toxicity, "_fit", wraps=toxicity._fit) as fit_spy:
        train_toxicity(create_labelled_df(spark, rows))
    assert sorted(row.copies for row in fit_spy.call_args.args[0].collect()) == [
        1
    ] * 9 + [3000]


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_comment(1, False, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {generate_comment(2, True, 20_000)}",
    ]
    scored = to_tuples(
        score_toxicity(table(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .select("score")
    )
    *clean_scores, toxic_suffix_score = (score for (score,) in scored)
    assert (
        clean_scores[0] == clean_scores[1]
        and all(0 < score < 0.2 for score in clean_scores)
        and toxic_suffix_score > 2 * clean_scores[-1]
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_rows = [
        (1, generate_comment(1, False)),
        (1, generate_comment(1, False)),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*clean_rows, (2, generate_comment(2, True))]), "score"
    )
    assert_rows(
        drop_toxic(docs_df, model),
        [(*row, *CONFLICTING_COLUMNS, "score") for row in clean_rows],
    )
    assert drop_toxic(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, score", [([], 0.5), ([("fine", 0)] * 9, 0.05), ([("bad", 1)] * 9, 0.95)]
)
def test_empty_or_single_class_training_set_predicts_base_rate(spark, rows, score):
    scored_df = score_toxicity(
        table(spark, [(1, "anything")]), train_toxicity(create_labelled_df(spark, rows))
    )
    assert scored_df.first().score == pytest.approx(score, abs=0.01)


def test_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(20_000) < sigmoid(features @ true_weights - 1)
    weights, intercept = fit_logistic(
        *np.indices(features.shape).reshape(2, -1), features.ravel(), labels, 3, 0.1
    )
    assert [*weights, intercept] == pytest.approx([*true_weights, -1], abs=0.1)
