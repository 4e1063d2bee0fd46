"""Tests for line deduplication against a brute-force comparison of all line pairs."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql.functions import col

from spendtrace.llm import banding, line_dedup
from spendtrace.llm.frames import materialize_compact
from spendtrace.llm.line_dedup import LINE_BANDING, dedupe_lines, jaccard
from spendtrace.llm.queries import deduplicated_lines
from spendtrace.session import with_spark_conf
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    find_connected_components,
    replace_words,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def get_shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 8, 0) + 1)}


def similar(one, other):
    return 5 * min(len(one), len(other)) >= 4 * max(len(one), len(other)) and 9 * len(
        one & other
    ) >= 4 * (len(one) + len(other))


def deduplicate_lines_by_brute_force(rows):
    lines = {doc_id: (text or "").split("\n") for doc_id, text in sorted(rows)}
    trimmed = {
        (doc_id, line_no): line.strip(" \t\r")
        for doc_id in lines
        for line_no, line in enumerate(lines[doc_id])
    }
    line_keys = [key for key in trimmed if trimmed[key]]
    labels = find_connected_components(
        [get_shingles(trimmed[key]) for key in line_keys], similar
    )
    duplicate_keys = {
        key for index, key in enumerate(line_keys) if labels[index] != index
    }
    for doc_id, text in rows:
        retained_lines = [
            line
            for line_no, line in enumerate(lines[doc_id])
            if (doc_id, line_no) not in duplicate_keys
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines[doc_id]) - len(
            retained_lines
        )


def test_jaccard_counts_characters_not_bytes(spark):
    pairs = [
        ("abc", "abc"),
        ("abc", "abcd"),
        ("a" * 30, "a" * 9),
        ("😀é日本語😀😀 and some more text", "😀é日本語😀😀 and some other text"),
    ]
    result_df = spark.createDataFrame(pairs, "one string, other string").select(
        jaccard(col("one"), col("other"))
    )
    expected = [
        len(get_shingles(left) & get_shingles(right))
        / len(get_shingles(left) | get_shingles(right))
        for left, right in pairs
    ]
    assert [value for (value,) in result_df.collect()] == pytest.approx(expected)


@pytest.mark.parametrize("bins", [30, 70])
def test_packed_shingle_rows_preserve_min_hash_per_bin(spark, bins):
    texts = [
        "a",
        "é日😀" * 9,
        *(generate_text(90, "binned")[:length] for length in (8, 9, 10, 11, 12, 300)),
    ]
    lines_df = table(spark, enumerate(texts)).selectExpr(
        "struct(doc_id AS high, 0L AS low) AS node", "text AS line"
    )
    expected = []
    for doc_id, hashes in lines_df.select(
        "node.high", line_dedup._shingle_set(col("line"), 8)
    ).collect():
        min_hash_by_bin = dict(
            sorted(
                (
                    (hash_value % 2**16 * bins >> 16, hash_value % 2**64 >> 32)
                    for hash_value in hashes
                ),
                reverse=True,
            )
        )
        expected.append((doc_id, *map(min_hash_by_bin.get, range(bins))))
    shingles_df = line_dedup._explode_shingle_rows(lines_df, 8, bins)
    assert_rows(
        shingles_df.groupBy("high").agg(
            *(line_dedup._min_hash_in_bin(n).alias(f"b{n}") for n in range(bins))
        ),
        expected,
    )
    assert shingles_df.count() < sum(map(len, texts)) / 4


@pytest.mark.parametrize("step", ["signatures", "pairs"])
def test_codegen_methods_stay_within_jit_size_limit(spark, capsys, step):
    lines_df = (
        table(spark, [(1, generate_text(9, "short"))])
        .select(banding.text_node_id("text"), "text")
        .toDF("node", "line")
    )
    df = line_dedup._compute_minhash_signatures(lines_df, 8, LINE_BANDING)
    if step == "pairs":
        member_exprs = (
            "node AS root",
            "node AS main",
            "buckets[0] AS bucket",
            "copies AS size",
            "copies AS others",
        )
        members_df = materialize_compact(
            df.selectExpr("node", "sketch", *member_exprs), "members"
        )
        df = banding._pairs(members_df, banding.INITIAL_SAMPLE_SIZE, LINE_BANDING)
    with_spark_conf(df, {"spark.sql.adaptive.enabled": "false"}).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert method_sizes and all(0 < size <= 8000 for size in method_sizes), method_sizes


def test_transitive_matches_skewed_lines_and_edge_cases_without_broadcast_joins(
    shuffling,
):
    chain_text = generate_text(60, "chain")
    long_text = generate_text(40_000, "long", "aé日😀bcdefg")
    hot_text = generate_text(50, "hot")
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n\n\ny\r\n y\n",
        "-" * 20 + "\n" + "-" * 70 + "\nabcdefghijkl\nabcdefghijklm",
        *(
            replace_words(chain_text, *range(0, 9 * step, 9))
            for step in reversed(range(6))
        ),
        *(long_text, f"own line\n{replace_words(long_text, 39_000)}"),
        *(
            f"Menu\n{generate_text(8, variant)}\n{replace_words(hot_text, variant % 50, mark=variant)}"
            for variant in range(120)
        ),
    ]
    rows = list(enumerate(texts))
    assert_rows(
        dedupe_lines(table(shuffling, rows)), deduplicate_lines_by_brute_force(rows)
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    assert_rows(
        deduplicated_lines(spark, data_dir),
        deduplicate_lines_by_brute_force(
            read_rows(data_dir, "documents", "doc_id", "text")
        ),
    )


def test_null_ids_duplicate_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        table(spark, [(None, "a\nb"), (2, "a\nc\nc"), (2, "a\nc\nc"), (2, "d\ne")]),
        "n_removed",
    )
    expected = [(None, "b", 1), (2, "a\nc", 1), (2, "a\nc", 1), (2, "d\ne", 0)]
    assert_rows(
        dedupe_lines(docs_df),
        [
            (doc_id, text, *CONFLICTING_COLUMNS, n_removed)
            for doc_id, text, n_removed in expected
        ],
    )


def test_empty_input(spark):
    assert dedupe_lines(table(spark, [])).collect() == []


def test_recall_at_similarity_threshold_by_line_length(spark):
    lengths = (12, 27, 107)
    rng = random.Random(0)
    rows = []
    for length in lengths:
        for _ in range(1000):
            line = "".join(rng.choices(string.ascii_letters, k=length))
            rows.append((length, f"{line}\n{line[: length - (length - 7) // 5]}"))
    recall_by_length = dict(
        dedupe_lines(table(spark, rows)).groupBy("doc_id").avg("n_removed").collect()
    )
    assert all(
        recall_by_length[length] >= min_recall
        for length, min_recall in zip(lengths, (0.975, 0.985, 0.995))
    ), recall_by_length
