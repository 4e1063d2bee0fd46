"""Tests for context-tree weighting scores against the recursive definition of the weighted probability."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from spendtrace.llm.batches import split_words
from spendtrace.llm.blocks import KeyedBlocks, StringKeyEncoder, assign_blocks
from spendtrace.llm.context_tree import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    executed_nodes,
    initial_plan,
    scratch_left,
    to_tuples,
    written_tables,
)


def get_bit_contexts(text, depth):
    """Yield `(bit prefix, context with the most recent byte first, bit)` for each bit of the text and its end marker."""
    padded = b"\xff" * depth + (text or "").encode() + b"\xff"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        yield from (
            (bits[:bit_index], padded[pos - depth : pos][::-1], int(bits[bit_index]))
            for bit_index in range(8)
        )


def log_weighted(events):
    counts = [0, 0]
    log_estimate = 0.0
    children = defaultdict(list)
    for context, bit in events:
        log_estimate += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        np.logaddexp(log_estimate, sum(map(log_weighted, children.values())))
        - math.log(2)
        if children
        else log_estimate
    )


def score_by_definition(training_texts, text, depth):
    """Return the text's log10 probability, scoring each bit by the ratio of the training bits' weighted probability with and without it."""
    trees = defaultdict(list)
    for prefix, *event in (
        bit_context
        for training_text in training_texts
        for bit_context in get_bit_contexts(training_text, depth)
    ):
        trees[prefix].append(event)
    training_log_probs = defaultdict(
        float, {prefix: log_weighted(events) for prefix, events in trees.items()}
    )
    bit_log_probs = (
        log_weighted([*trees[prefix], event]) - training_log_probs[prefix]
        for prefix, *event in get_bit_contexts(text, depth)
    )
    return sum(bit_log_probs) / math.log(10)


@pytest.mark.parametrize("depth", [0, 5])
def test_scores_match_recursive_definition(spark, depth):
    training_texts = ["abracadabra " * 4, "cadabra abra", "cadabra abra", "é", None]
    rows = [
        *((1, text) for text in training_texts),
        *((2, text) for text in EDGE_CASE_TEXTS),
        (None, "abracadabra"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "training", "score")
    scored_rows = score_texts(
        docs_df, training=col("doc_id") == 1, depth=depth, block_bytes=150
    ).collect()

    expected = sorted(
        (len((text or "").encode()), score_by_definition(training_texts, text, depth))
        for _, text in rows
    )
    assert np.allclose(
        sorted((row.n_bytes, row.score) for row in scored_rows), expected, rtol=1e-6
    )
    assert sum(row.training for row in scored_rows) == len(training_texts)


def test_seen_text_has_low_bits_per_byte_and_long_text_is_not_truncated(spark):
    sentence = generate_text(40, "sentence") + " "
    docs_df = table(
        spark,
        [
            (0, sentence * 50),
            (1, sentence),
            (2, generate_text(40, "strange")),
            (3, sentence * 10_000),
        ],
    )
    _, seen_row, unseen_row, long_row = (
        score_texts(docs_df, training=col("doc_id") == 0, depth=3)
        .orderBy("doc_id")
        .collect()
    )
    assert seen_row.bits_per_byte < 0.5 and unseen_row.bits_per_byte > 5
    assert (
        long_row.n_bytes == 10_000 * len(sentence)
        and 0 < long_row.bits_per_byte < seen_row.bits_per_byte
    )


def test_empty_training_set_and_empty_input(spark):
    scored_df = score_texts(
        table(spark, [(1, "a b")]), training=False, depth=1, baseline=True
    )
    assert scored_df.first().bits_per_byte == pytest.approx(8)
    assert_rows(
        scored_df.select("n_tokens", "n_known", "train_tokens", "base_score"),
        [(3, 0, 0, 0.0)],
    )
    assert score_texts(table(spark, []), depth=1, baseline=True).collect() == []


def test_each_block_is_scored_in_its_own_partition(spark):
    docs_df = spark.range(120, numPartitions=3).selectExpr(
        "repeat('a b ', 9) AS text", "true AS training"
    )
    word_blocks = KeyedBlocks.count(
        assign_blocks(docs_df, block_bytes=1000), StringKeyEncoder(split_words)
    )
    partition_ids_df = word_blocks.sums(word_blocks.uses()).select(
        spark_partition_id().alias("task")
    )
    assert sorted(to_tuples(partition_ids_df.groupBy("task").count())) == [
        (task, 10) for task in range(12)
    ]


def test_retains_only_scratch_tables_read_by_result(spark):
    with scratch_left(spark) as remaining_tables:
        scored_df = score_texts(table(spark, [(1, "abab")]), depth=1)
    assert remaining_tables == ["blocks", "text-scores"]
    assert scored_df.first().n_bytes == 4


def test_block_with_no_words(spark):
    scored_df = score_texts(table(spark, [(1, None), (2, " ")]), depth=0, baseline=True)
    expected = (1, 1, 2, math.log10(2.5 / 3))
    assert_rows(
        scored_df.select("n_tokens", "n_known", "train_tokens", "base_score"),
        [expected] * 2,
    )


def test_model_and_scores_are_not_broadcast_even_when_small(spark):
    with written_tables() as written:
        scored_df = score_texts(table(spark, [(1, "abab ab")]), depth=2, baseline=True)
    assert not [
        plan
        for plan in (*map(initial_plan, written), executed_nodes(scored_df))
        if "Broadcast" in plan
    ]
