"""Tests for near-duplicate detection against exact probability Jaccard similarity over all pairs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from spendtrace.llm.banding import BITMAP_WORDS, LshBanding
from spendtrace.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from spendtrace.llm.prob_minhash import (
    compute_parity_bitmaps,
    probability_jaccard,
    compute_signatures,
    extract_word_shingles,
)
from spendtrace.llm.queries import near_duplicates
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


def count_shingles(text, size=5):
    words = (
        regex.sub(r"[\p{Han}\p{Hiragana}\p{Thai}]", r" \g<0> ", text or "")
        .lower()
        .encode()
        .split()
    )
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    )


def compute_probability_jaccard(x, y):
    weights = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weights.items()
        )
        for (x_i, y_i), count_i in weights.items()
        if x_i and y_i
    )


def cluster_by_brute_force(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    features = [
        (set(map(hash, shingle_counts)), shingle_counts)
        for shingle_counts in (count_shingles(text) for _, text in rows)
    ]
    labels = find_connected_components(
        features,
        lambda x, y: not x[0].isdisjoint(y[0])
        and compute_probability_jaccard(x[1], y[1]) >= 0.8 - 1e-12,
    )
    return [
        (rows[index][0], rows[root][0], labels.count(root), index == root)
        for index, root in enumerate(labels)
    ]


def test_signatures_estimate_exact_probability_jaccard():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefgh", [rng.random() ** 3 for _ in range(8)], k=40))
        for _ in range(8)
    ]
    shingles = extract_word_shingles(pa.array(texts), 1)
    signatures = compute_signatures(shingles, 4000)
    for i, j in itertools.combinations(range(len(texts)), 2):
        expected = compute_probability_jaccard(
            count_shingles(texts[i], 1), count_shingles(texts[j], 1)
        )
        assert probability_jaccard(shingles.of(i), shingles.of(j)) == pytest.approx(
            expected
        )
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.035
        )


def test_cjk_text_stays_similar_after_single_character_edit():
    text = "".join(
        chr(random.Random(seed).randrange(0x4E00, 0x5000)) for seed in range(2000)
    )
    shingles = extract_word_shingles(
        pa.array([text, f"{text[:999]}の{text[1000:]}"]), 5
    )
    assert probability_jaccard(shingles.of(0), shingles.of(1)) == pytest.approx(
        1991 / 2001
    )


def test_bitmap_filter_prunes_only_pairs_below_threshold(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 30)))
        for _ in range(30)
    ]
    shingles = extract_word_shingles(pa.array(texts), 1)
    sketches = [
        [0, *bitmap]
        for bitmap in compute_parity_bitmaps(shingles, BITMAP_WORDS)
        .view(np.int64)
        .tolist()
    ]
    rows = [
        (sketches[i], sketches[j], probability_jaccard(shingles.of(i), shingles.of(j)))
        for i, j in itertools.combinations(range(len(texts)), 2)
    ]
    pairs_df = spark.createDataFrame(
        rows, "one array<long>, other array<long>, similarity double"
    )
    for threshold in (0.3, 0.5, 0.7):
        pruned_pairs = pairs_df.filter(
            ~LshBanding(1, 1, threshold, weighted=True).bitmaps_agree("one", "other")
        ).collect()
        assert (
            pruned_pairs and max(pair.similarity for pair in pruned_pairs) < threshold
        )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(3000, 1), "", "two words", generate_text(9, 2)]
    unbatched_signatures = [
        compute_signatures(extract_word_shingles(pa.array([text]), 5), 125)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(extract_word_shingles(pa.array(texts), 5), 125),
        unbatched_signatures,
    )


def test_transitive_matches_thresholds_and_edge_cases_without_broadcast_joins(
    shuffling,
):
    chain_text = generate_text(200, "chain")
    boundary_text = generate_text(49, "edge")
    long_text = generate_text(60_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            replace_words(chain_text, *range(10, 10 + 30 * step, 10))
            for step in range(6)
        ),
        *(
            boundary_text,
            replace_words(boundary_text, 20),
            replace_words(boundary_text, 30, 31),
            boundary_text.upper(),
        ),
        *(
            long_text,
            replace_words(long_text, 59_000),
            long_text[: len(long_text) // 2],
        ),
        *("spam " * 200 + generate_text(10, seed) for seed in range(2)),
        *(
            replace_words(generate_text(120, "hot"), variant % 120, mark=variant)
            for variant in range(150)
        ),
    ]
    rows = [
        *enumerate(texts),
        (None, boundary_text),
        (500, "twice over"),
        (500, "twice over"),
        (500, "same id"),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(table(shuffling, rows), "kept")
    )
    assert_rows(result_df, cluster_by_brute_force(rows))


def test_sample_documents_match_brute_force(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    expected = cluster_by_brute_force(
        read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_rows(near_duplicates(spark, data_dir), expected)
    assert not all(is_kept for *_, is_kept in expected)


def test_drop_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(100, 1)
    retained_rows = [
        (1, text),
        (3, "twice"),
        (2, "shares an id"),
        (4, None),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                *retained_rows,
                (2, replace_words(text, 50)),
                (3, "twice"),
                (5, ""),
                (None, text),
            ],
        ),
        "once",
    )
    assert_rows(
        drop_near_duplicates(docs_df),
        [(*row, *CONFLICTING_COLUMNS, "once") for row in retained_rows],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
