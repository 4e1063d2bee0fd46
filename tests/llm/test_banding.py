"""Tests that LSH clustering finds every match within a bucket without comparing all of its pairs."""

from __future__ import annotations

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, udf

from spendtrace.llm import banding
from spendtrace.llm.banding import LshBanding, find_candidates, cluster_candidates
from spendtrace.llm.line_dedup import LINE_BANDING, dedupe_lines
from spendtrace.llm.near_dedup import DOCUMENT_BANDING, find_near_duplicates
from spendtrace.llm.union_find import union_find
from tests.llm.corpus import find_connected_components, generate_text, table
from tests.support import assert_rows


def cluster_in_single_bucket(spark, texts, similarity):
    texts_df = spark.createDataFrame(enumerate(texts), "node long, text long").coalesce(
        2
    )
    nodes_df = texts_df.selectExpr(
        "node", "array(0L) AS buckets", "array(0L) AS sketch"
    )
    return cluster_candidates(
        find_candidates(nodes_df), texts_df, LshBanding(bands=1, rows=1), similarity
    )


def to_node_root_pairs(labels):
    return [(node, root) for node, root in enumerate(labels) if node != root]


def test_union_find_handles_chains_hubs_and_degenerate_edges(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = {
        *zip(range(60), range(1, 61)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, leaf) for leaf in range(200, 299)),
    }
    result_df = union_find(
        spark.createDataFrame([*edges, *edges, (70, 70), (None, 5)], "a long, b long")
    )
    assert_rows(
        result_df,
        to_node_root_pairs(
            find_connected_components(
                range(300), lambda *pair: pair in edges or pair[::-1] in edges
            )
        ),
    )


def test_finds_sparse_matches_in_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(banding, "SAMPLE_GROWTH", 3)
    monkeypatch.setattr(banding, "TILE_ROWS", 16)
    texts = random.Random(1).sample(range(400), 120)
    result_df = cluster_in_single_bucket(
        spark, texts, lambda left, right: (F.abs(left - right) == 1).cast("int")
    )
    assert_rows(
        result_df,
        to_node_root_pairs(
            find_connected_components(texts, lambda left, right: abs(left - right) == 1)
        ),
    )


def test_deduplicates_buckets_with_identical_members(spark):
    buckets_by_node = {
        1: [10, 11, 12, 13],
        2: [10, 11, 12, 14],
        3: [20, 21, 12, 14],
        4: [30, 31, 32, 33],
    }
    nodes_df = spark.createDataFrame(
        buckets_by_node.items(), "node long, buckets array<long>"
    )
    candidates_df = find_candidates(nodes_df.withColumn("sketch", array("node")))
    expected = [
        (1, 10, 2),
        (1, 12, 3),
        (2, 10, 2),
        (2, 12, 3),
        (2, 14, 2),
        (3, 12, 3),
        (3, 14, 2),
    ]
    assert_rows(candidates_df.select("node", inline("buckets")), expected)
    assert_rows(
        candidates_df.selectExpr("node", "sketch[0]", "centrality"),
        [(1, 1, 5), (2, 2, 7), (3, 3, 5)],
    )


def test_large_cluster_needs_one_comparison_per_member(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def always_match(left, right):
        comparisons.add(1)
        return 1

    assert_rows(
        cluster_in_single_bucket(spark, range(5000), udf(always_match, "int")),
        to_node_root_pairs([0] * 5000),
    )
    assert comparisons.value == 4999


def test_pairs_are_not_recompared_in_later_passes(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def never_match(left, right):
        comparisons.add(1)
        return 0

    assert_rows(cluster_in_single_bucket(spark, range(20), udf(never_match, "int")), [])
    assert comparisons.value == 20 * 19 // 2


@pytest.mark.parametrize(
    "surplus",
    [
        lambda docs_df: dedupe_lines(docs_df).filter("n_removed > 0"),
        lambda docs_df: find_near_duplicates(docs_df).filter("NOT kept"),
    ],
    ids=["lines", "documents"],
)
def test_finds_near_duplicates_in_templated_texts_without_comparing_all_pairs(
    spark, monkeypatch, surplus
):
    monkeypatch.setattr(banding, "CROWD_SIZE", 50)
    texts = [
        f"{generate_text(28, 'template')} {generate_text(7, seed)}"
        for seed in range(1500)
    ]
    texts += [f"{text} {generate_text(5, text)}" for text in texts[:100]]
    with mock.patch.object(banding, "_pairs", wraps=banding._pairs) as pairs_spy:
        duplicates_df = surplus(table(spark, enumerate(texts)))
    assert_rows(duplicates_df.select("doc_id"), zip(range(1500, 1600)))
    later_pass_args = (
        call.args
        for call in pairs_spy.call_args_list
        if call.args[1] > banding.INITIAL_SAMPLE_SIZE
    )
    assert sum(
        members_df.agg(F.sum("size")).first()[0] for members_df, *_ in later_pass_args
    ) < 10 * len(texts)


def test_default_bandings_have_high_recall():
    assert LINE_BANDING.recall > 0.999 and DOCUMENT_BANDING.recall > 0.9999
