"""Tests that the quality classifier matches the published FTRL updates and separates synthetic junk from prose."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendtrace.llm.quality import (
    FtrlOptimizer,
    WordNgramHasher,
    drop_low_quality,
    score_quality,
    train_quality,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

ESCAPED_PUNCTUATION = re.escape(string.punctuation)
TOKEN_PATTERN = re.compile(
    rf"\n+|[{ESCAPED_PUNCTUATION}]+|[^{ESCAPED_PUNCTUATION}\x00-\x20]+"
)


def generate_good_text(seed):
    return generate_text(40, seed, "abc").replace("a ", "a. The ")


def generate_junk_text(seed):
    """Generate synthetic low-quality text."""
    return generate_text(40, seed, "abc").replace("b ", "b $$$ BUY ")


def compute_ngram_features(text):
    words = TOKEN_PATTERN.findall(text)
    counts = Counter([(), *zip(words), *zip(words, words[1:])])
    return {
        ngram: math.log2(1 + count) / math.sqrt(counts.total()) if ngram else 1
        for ngram, count in counts.items()
    }


def train_reference_ftrl(examples, optimizer):
    """Train with Algorithm 1 of the FTRL paper, per coordinate and without hashing, and return a predict function."""
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(ngram):
        denominator = (
            optimizer.beta + math.sqrt(n[ngram])
        ) / optimizer.alpha + optimizer.l2
        return (
            0
            if abs(z[ngram]) <= optimizer.l1
            else -(z[ngram] - math.copysign(optimizer.l1, z[ngram])) / denominator
        )

    def predict(text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(ngram) * value
                    for ngram, value in compute_ngram_features(text).items()
                )
            )
        )

    for text, label in examples * optimizer.epochs:
        error = predict(text) - label
        for ngram, value in compute_ngram_features(text).items():
            sigma = (
                math.sqrt(n[ngram] + (error * value) ** 2) - math.sqrt(n[ngram])
            ) / optimizer.alpha
            z[ngram] += error * value - sigma * compute_weight(ngram)
            n[ngram] += (error * value) ** 2
    return predict


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, quality int").coalesce(3)


@pytest.fixture(scope="module")
def examples():
    return [(generate_good_text(seed), 1) for seed in range(150)] + [
        (generate_junk_text(seed), 0) for seed in range(150, 200)
    ]


@settings(max_examples=100)
@given(st.lists(st.text("aAé日  \n\t.!$\x00", max_size=30), min_size=1, max_size=4))
def test_hashed_features_match_reference_word_ngrams(texts):
    offsets, _, values = WordNgramHasher(bits=30).of(pa.array(texts))
    for text, text_values in zip(texts, np.split(values, offsets[1:-1]), strict=True):
        assert sorted(text_values) == pytest.approx(
            sorted(compute_ngram_features(text).values())
        )


def test_scores_match_reference_ftrl(spark, examples):
    train_df = create_labelled_df(spark, examples[145:155])
    ordered_examples = [
        tuple(row)
        for row in train_df.selectExpr("*", "xxhash64(text) AS lot")
        .sort("lot")
        .drop("lot")
        .collect()
    ]
    texts = [
        generate_good_text(146),
        generate_junk_text(151),
        generate_good_text("new"),
        generate_junk_text("new"),
        "",
    ]
    scores = train_quality(train_df, features=WordNgramHasher(bits=24)).scores(
        pa.array(texts)
    )
    assert scores == pytest.approx(
        list(map(train_reference_ftrl(ordered_examples, FtrlOptimizer()), texts)),
        abs=1e-5,
    )


def test_sharded_training_is_invariant_to_partitioning_and_duplicates(spark, examples):
    model = train_quality(create_labelled_df(spark, examples), shard_bytes=10_000)
    assert (
        model.scores(
            pa.array([generate_good_text(-seed) for seed in range(1, 50)])
        ).min()
        > 0.7
    )
    assert (
        model.scores(
            pa.array([generate_junk_text(-seed) for seed in range(1, 50)])
        ).max()
        < 0.3
    )
    duplicated_df = create_labelled_df(
        spark,
        examples[::-1]
        + examples[-1:] * 500
        + [(generate_junk_text("unlabelled"), None)],
    ).repartition(5)
    assert np.array_equal(
        train_quality(
            with_conflicting_columns(duplicated_df, "label"), shard_bytes=10_000
        ).weights,
        model.weights,
    )


def test_scoring_and_filtering_handle_edge_case_rows(spark, examples):
    model = train_quality(
        create_labelled_df(
            spark,
            [*examples, (None, 1), ("", 0), (generate_good_text("long") * 10_000, 1)],
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_good_text("long") * 10_000,
        generate_junk_text("long") * 10_000,
        generate_good_text("twice"),
        generate_good_text("twice"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "score"
    )
    scores = [model.scores(pa.array([text or ""]))[0] for text in texts]
    expected = [
        (None, text, *CONFLICTING_COLUMNS, score, int(score >= 0.7))
        for text, score in zip(texts, scores)
    ]
    assert_rows(score_quality(docs_df, model), expected)
    assert [row[-1] for row in expected[-4:]] == [1, 0, 1, 1]
    assert_rows(
        drop_low_quality(docs_df, model),
        [(*row[:-2], "score") for row in expected if row[-1]],
    )
    assert score_quality(table(spark, []), model).collect() == []


def test_empty_training_set_scores_one_half(spark):
    assert train_quality(create_labelled_df(spark, [])).scores(
        pa.array(["", "any text"])
    ).tolist() == [0.5, 0.5]
