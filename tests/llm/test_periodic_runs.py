"""Tests that seed-and-extend finds exactly the same periodic runs as a brute-force search over all periods."""

from __future__ import annotations

import itertools
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendtrace.llm import periodic_runs
from spendtrace.llm.batches import lengths_to_offsets
from spendtrace.llm.periodic_runs import (
    PeriodicRunCriteria,
    collapse_periodic_runs,
    find_periodic_runs,
    find_word_runs,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def find_runs_by_brute_force(words, criteria=PeriodicRunCriteria()):
    """Return `(start, length, period)` for each maximal run, using its smallest period (the first one found)."""
    period_by_span = {}
    for period in range(1, len(words) // criteria.min_repeats + 1):
        start = 0
        for is_equal, group in itertools.groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            overlap = len(list(group))
            if is_equal and overlap + period >= max(
                criteria.min_words, criteria.min_repeats * period
            ):
                period_by_span.setdefault((start, overlap + period), period)
            start += overlap
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def run_word_runs(texts, criteria=PeriodicRunCriteria()):
    words = np.array([word for text in texts for word in text], np.int32)
    return list(
        map(
            tuple,
            find_word_runs(
                words, lengths_to_offsets(np.array(list(map(len, texts)))), criteria
            ).tolist(),
        )
    )


# Generate repeats recursively so that runs nest and overlap.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda children: st.builds(
        lambda prefix, unit, repeats: (prefix + unit * repeats)[:400],
        children,
        children,
        st.integers(1, 6),
    ),
)


@settings(max_examples=400)
@given(
    st.lists(NESTED_REPEATS_STRATEGY, max_size=3),
    st.builds(PeriodicRunCriteria, st.integers(1, 12), st.integers(3, 5)),
)
def test_runs_match_brute_force_and_respect_text_boundaries(texts, criteria):
    offsets = itertools.accumulate(map(len, texts), initial=0)
    expected = [
        (offset + start, *rest)
        for offset, text in zip(offsets, texts)
        for start, *rest in find_runs_by_brute_force(text, criteria)
    ]
    assert run_word_runs(texts, criteria) == expected


@pytest.mark.parametrize("period", [1, 2, 5, 6, 18, 19, 57, 58, 174, 175, 1000])
def test_detects_minimum_length_run_at_period_band_boundaries(period):
    length = max(6, 4 * period)
    run = list(itertools.islice(itertools.cycle(range(2, period + 2)), length))
    assert run_word_runs([[0, *run, 1]]) == [(1, length, period)]
    assert run_word_runs([[0, *run[:-1], 1]]) == []


def test_long_run_is_extended_only_once():
    with mock.patch.object(
        periodic_runs, "_diagonal_end", wraps=periodic_runs._diagonal_end
    ) as extend_spy:
        assert run_word_runs([[7] * 500_000]) == [(0, 500_000, 1)]
    assert extend_spy.call_count == 1


def test_fibonacci_word_has_runs_of_three_repeats_but_not_four():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 1500:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert run_word_runs([fibonacci]) == []
    assert (
        run_word_runs([fibonacci], PeriodicRunCriteria(6, 3))
        == find_runs_by_brute_force(fibonacci, PeriodicRunCriteria(6, 3))
        != []
    )


def test_edge_case_rows_in_spark(spark):
    repeated_text = generate_text(3000, "verse")
    cases = [
        (text, len((text or "").encode().split()), [], 0, text or "")
        for text in EDGE_CASE_TEXTS
    ] + [
        (
            " Say\n\nno no\tno  no no no\r\nnow ",
            8,
            [(1, 6, 1)],
            5,
            " Say\n\nno\r\nnow ",
        ),
        ("no no no", 3, [], 0, "no no no"),
        ("no no no", 3, [], 0, "no no no"),
        ("é é é é é é x é x é x é x", 13, [(0, 6, 1), (5, 8, 2)], 11, "é x"),
        (
            "\n".join([repeated_text] * 150),
            450_000,
            [(0, 450_000, 3000)],
            447_000,
            repeated_text,
        ),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [(None, case[0]) for case in cases]), "runs", "found"
    )
    expected = [
        (
            None,
            *CONFLICTING_COLUMNS,
            "found",
            n_words,
            [dict(zip(("start", "length", "period"), run)) for run in runs],
            *rest,
        )
        for _, n_words, runs, *rest in cases
    ]
    assert_rows(find_periodic_runs(docs_df).drop("text"), expected)
    expected_collapsed = [
        (None, case[0] and case[-1], *CONFLICTING_COLUMNS, "runs", "found")
        for case in cases
    ]
    assert_rows(collapse_periodic_runs(docs_df), expected_collapsed)
    assert find_periodic_runs(table(spark, [])).collect() == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three repeats"):
        PeriodicRunCriteria(min_repeats=2)
