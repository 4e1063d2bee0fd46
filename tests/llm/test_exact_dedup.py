"""Tests for exact deduplication against the result of grouping directly by text."""

from __future__ import annotations

import hashlib
import re

import pytest

from spendtrace.llm import exact_dedup
from spendtrace.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, initial_plan

LONG_TEXT = generate_text(200_000, "long")
# Each tuple is (doc ID, text, retained doc ID, duplicate group size, whether this row is retained).
EXPECTED_DEDUP_ROWS = [
    (5, "a  b\n", 3, 3, False),
    (3, "a\tb \r\n", 3, 3, True),
    (None, "a b ", 3, 3, False),
    (4, "a b", 4, 1, True),
    (6, "a b", 6, 1, True),
    (8, None, 7, 2, False),
    (7, "", 7, 2, True),
    (9, "twice", 9, 2, True),
    (9, "twice", 9, 2, False),
    (9, "same id", 9, 1, True),
    (None, "no id", None, 1, True),
    (10, LONG_TEXT, 10, 2, True),
    (11, LONG_TEXT, 10, 2, False),
    (12, LONG_TEXT + "!", 12, 1, True),
    *((doc_id, f"unique {doc_id}", doc_id, 1, True) for doc_id in range(100, 400)),
]


def hash_normalized_text(text):
    return hashlib.sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()


@pytest.mark.parametrize("words", [MAX_FILTER_WORDS, 1])
def test_results_are_independent_of_filter_size(spark, words):
    docs_df = with_conflicting_columns(
        table(spark, (row[:2] for row in EXPECTED_DEDUP_ROWS)), "kept"
    )
    result_df = find_exact_duplicates(docs_df, max_filter_words=words)
    assert_rows(
        result_df,
        [
            (doc_id, *dedup_fields, hash_normalized_text(text))
            for doc_id, text, *dedup_fields in EXPECTED_DEDUP_ROWS
        ],
    )
    assert not re.search("Python|Arrow", initial_plan(result_df))


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = with_conflicting_columns(
        table(spark, (row[:2] for row in EXPECTED_DEDUP_ROWS)), "text_sha256"
    )
    assert_rows(
        drop_exact_duplicates(docs_df),
        [
            (*row[:2], *CONFLICTING_COLUMNS, "text_sha256")
            for row in EXPECTED_DEDUP_ROWS
            if row[-1]
        ],
    )


def test_nearly_all_unique_rows_skip_the_shuffle(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, id % 600, id)) AS text"
    )
    fingerprints_df = exact_dedup._materialize_fingerprints(docs_df, "doc_id", "text")
    unique_df, candidates_df = exact_dedup._split_unique_and_candidates(
        fingerprints_df,
        exact_dedup._build_duplicate_filter(fingerprints_df, 1024),
        1024,
    )
    assert 10_000 <= candidates_df.count() < 10_100
    assert "hashpartitioning" not in initial_plan(unique_df)


def test_empty_input(spark):
    assert (
        find_exact_duplicates(table(spark, [])).isEmpty()
        and drop_exact_duplicates(table(spark, [])).isEmpty()
    )
