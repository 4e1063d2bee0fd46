"""Tests that stripe-based phrase counts and collocation rankings match a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from spendtrace.llm.collocations import mine_collocations, score_phrases
from spendtrace.llm.stripes import count_stripes
from spendtrace.session import clone_session
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows

WORDS = [
    *"aAbéÉ😀\uffff",
    "new york",
    "new york city hall",
    "x.y",
    "z,",
    *"\n\t\x0b\xa0",
]


def generate_rows(seed):
    rng = random.Random(seed)
    weights = [rng.random() ** 3 for _ in WORDS]
    texts = [
        " ".join(rng.choices(WORDS, weights, k=rng.randrange(60))) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 9
    return [(rng.choice(["en", "en", "de", "", "und", None]), text) for text in texts]


def count_phrases(rows):
    counts = Counter()
    for lang, text in rows:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(word.decode() for word in clause.split())
            spans = (
                (start, end)
                for start in range(len(words))
                for end in range(start, min(start + 4, len(words)) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, words[start:end])
                for start, end in spans
            )
    return counts


def rank_by_brute_force(rows, min_count, top_k):
    counts, ranks = count_phrases(rows), Counter()
    candidates = [
        (*phrase, count)
        for phrase, count in counts.items()
        if len(phrase[1]) > 1 and count >= min_count
    ]
    subsumed = {
        (lang, words[start:end])
        for lang, words, count in candidates
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words, count in candidates:
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        part_counts = min(split_counts, key=lambda pair: 2_000_000 * count // sum(pair))
        if (lang, words) not in subsumed:
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    *part_counts,
                    2_000_000 * count // sum(part_counts),
                )
            )
    for row in sorted(scored, key=lambda row: (-row[5], -row[2], row[1].encode())):
        ranks[row[0]] += 1
        if ranks[row[0]] <= top_k:
            yield *row, ranks[row[0]], counts[row[0], ()]


def create_documents_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(3)


@pytest.mark.parametrize(
    "seed, top, options", [(1, 2000, {}), (2, 25, {"filter_bytes": 0})]
)
def test_collocations_match_brute_force(spark, monkeypatch, seed, top, options):
    # Use tiny batch and bundle sizes to exercise every way a prefix's stripes can be split.
    monkeypatch.setattr("spendtrace.llm.stripes.BUNDLE_BYTES", 1000)
    monkeypatch.setattr("spendtrace.llm.stripes.COMBINED_ENTRIES", 200)
    session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    rows = generate_rows(seed)
    docs_df = with_conflicting_columns(
        create_documents_df(session, rows), "phrase", "total"
    )
    assert_rows(
        mine_collocations(docs_df, min_count=3, top=top, **options),
        rank_by_brute_force(rows, 3, top),
    )


def test_long_text_with_hot_key_is_fully_counted_in_bounded_segments(
    spark, monkeypatch
):
    monkeypatch.setattr("spendtrace.llm.stripes.BUNDLE_BYTES", 100_000)
    rows = [("en", " the ".join(generate_text(500, 1).split() * 1000))]
    stripes = count_stripes(create_documents_df(spark, rows), 2, 30).collect()
    totals, extensions = Counter(), {}
    for stripe in stripes:
        totals["en", tuple(stripe.prefix.split())] += stripe.total
        extensions |= {
            ("en", (*stripe.prefix.split(), word)): count
            for word, count in stripe.extensions.items()
        }
    counts = count_phrases(rows)
    assert totals == {
        phrase: count for phrase, count in counts.items() if len(phrase[1]) < 2
    }
    assert extensions == {
        phrase: count for phrase, count in counts.items() if len(phrase[1]) in (1, 2)
    }
    assert max(len(stripe.extensions) for stripe in stripes) < 60


def test_empty_input(spark):
    assert mine_collocations(create_documents_df(spark, [])).collect() == []


def test_scoring_avoids_int64_overflow_and_breaks_ties_by_first_split(spark):
    large_count = 2**62
    stripes = [
        ("en", "a", large_count, {"b": large_count - 1}),
        ("en", "b", large_count, {"c": large_count - 2}),
        ("en", "c", large_count, {}),
        ("en", "a b", large_count - 1, {"c": large_count - 3}),
        ("en", "b c", large_count - 2, {}),
    ]
    stripes_df = spark.createDataFrame(
        stripes, "lang string, prefix string, total long, extensions map<string, long>"
    )
    assert_rows(
        score_phrases(stripes_df, 80),
        [("en", "a b c", large_count - 3, large_count, large_count - 2, 999_999)],
    )
