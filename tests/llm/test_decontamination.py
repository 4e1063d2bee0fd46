"""Tests for benchmark contamination detection against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re

import pytest

from spendtrace.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010FFFF]+"
QUESTION = generate_text(30, "question")


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def split_words(text):
    return [word.encode().lower() for word in re.findall(WORD_PATTERN, text or "")]


def find_contamination_by_brute_force(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    word_matches = list(re.finditer(WORD_PATTERN, text or ""))
    first_positions, last_positions = (
        sorted(pos for pos in hit_positions if pos + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        {
            "first_word": first,
            "end_word": last + 1,
            "start": word_matches[first].start(),
            "end": word_matches[last].end(),
        }
        for first, last in zip(first_positions, last_positions)
    ]
    return (
        len(words),
        len(hit_positions),
        spans,
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def assert_matches_brute_force(spark, texts, items, window=13, **options):
    result_df = find_contamination(
        table(spark, enumerate(texts)),
        create_benchmark_df(spark, items),
        window=window,
        **options,
    )
    assert_rows(
        result_df.drop("text"),
        [
            (doc_id, *find_contamination_by_brute_force(text, items, window))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_edge_case_texts_and_benchmark_items(spark):
    question_words = QUESTION.split()
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (2, "NAÏVE"),
        (3, "x"),
        (4, None),
        (5, "?"),
        (None, "a b"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é: " + ",\n".join(question_words).upper() + "!",
        *(
            " ".join(question_words[start : start + length])
            for start in range(18)
            for length in (12, 13)
        ),
        *(
            f"{generate_text(n_filler_words, 1)} {' '.join(question_words[:13])}"
            for n_filler_words in (247, 248, 100_000)
        ),
        "s" + " ".join(question_words[:13]),
    ]
    assert_matches_brute_force(spark, texts, items)


@pytest.mark.parametrize("window, automaton_bytes", [(13, 2**22), (6, 100), (1, 2**22)])
def test_overlapping_windows_with_small_vocabulary(spark, window, automaton_bytes):
    rng = random.Random(window)
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(5, 30))))
        for item_id in range(8)
    ]
    texts = [" ".join(rng.choices("abAB", k=150)) for _ in range(40)]
    assert_matches_brute_force(
        spark, texts, items, window, automaton_bytes=automaton_bytes
    )


def test_many_items_with_common_prefix(spark):
    prefix = "which of the following statements is true"
    items = [
        (item_id, f"{prefix} {generate_text(10, item_id)}") for item_id in range(10_000)
    ]
    text = " ".join(
        f"{prefix} {generate_text(10, seed)}" for seed in range(9999, 12_000)
    )
    [result] = find_contamination(
        table(spark, [(1, text)]), create_benchmark_df(spark, items)
    ).collect()
    assert (result.n_hit, result.item_ids) == (17, ["9999"])


def test_drops_question_and_answer_matches_and_preserves_clean_rows(spark):
    answer = generate_text(15, "answer")
    clean_text = generate_text(50, "clean")
    benchmark_df = spark.createDataFrame(
        [("q1", QUESTION, answer)], "item_id string, question string, answer string"
    )
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                (1, QUESTION),
                (2, answer),
                (3, clean_text),
                (3, clean_text),
                (None, None),
            ],
        ),
        "spans",
    )
    clean_df = drop_contaminated(
        docs_df, benchmark_df, item_texts=("question", "answer")
    )
    assert_rows(
        clean_df,
        [
            (*row, *CONFLICTING_COLUMNS, "spans")
            for row in [(3, clean_text), (3, clean_text), (None, None)]
        ],
    )


def test_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, QUESTION)])
    assert_matches_brute_force(spark, [QUESTION], [])
