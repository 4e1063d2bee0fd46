"""Tests for Markov and Shapley attribution against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise
from math import comb

import pytest

from spendtrace.plans.attribution import markov_attribution, shapley_attribution
from tests.support import assert_rows, run_reference_sql, to_tuples


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy_dir, sample_dir):
    return messy_dir if request.param == "messy" else sample_dir("sf0.001")


def get_journeys_by_tenant(data_dir):
    journeys = defaultdict(list)
    for tenant, _, converted, path in to_tuples(
        run_reference_sql(data_dir, "enquirer_routes")
    ):
        journeys[tenant].append((converted, path))
    assert journeys
    return journeys.items()


def compute_conversion_probability(journeys, removed_channel):
    """Return the conversion probability without a channel, iterating the Markov chain until all mass is absorbed."""
    transitions = Counter(
        transition
        for converted, path in journeys
        for transition in pairwise(["start", *path, "won" if converted else "lost"])
    )
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    state_probs = Counter(start=1.0)
    conversion_prob = 0.0
    while state_probs.total() > 1e-14:
        next_probs = Counter()
        for (source, target), count in transitions.items():
            next_probs[target] += state_probs[source] * count / outgoing_counts[source]
        conversion_prob += next_probs["won"]
        state_probs = Counter(
            {
                state: prob
                for state, prob in next_probs.items()
                if state not in ("won", "lost", removed_channel)
            }
        )
    return conversion_prob


def compute_shapley_values(journeys):
    channels = frozenset(channel for _, path in journeys for channel in path)

    @cache
    def compute_coalition_value(coalition):
        outcomes = [
            converted for converted, path in journeys if coalition.issuperset(path)
        ]
        return sum(outcomes) / len(outcomes) if outcomes else 0.0

    return {
        channel: sum(
            (
                compute_coalition_value(frozenset({channel, *others}))
                - compute_coalition_value(frozenset(others))
            )
            / comb(len(channels) - 1, size)
            for size in range(len(channels))
            for others in combinations(channels - {channel}, size)
        )
        / len(channels)
        for channel in channels
    }


def test_removal_effects(spark, data_dir):
    expected = []
    for tenant, journeys in get_journeys_by_tenant(data_dir):
        base_rate = sum(converted for converted, _ in journeys) / len(journeys)
        for channel in {channel for _, path in journeys for channel in path}:
            rate_without_channel = compute_conversion_probability(journeys, channel)
            expected.append(
                (
                    tenant,
                    channel,
                    base_rate,
                    rate_without_channel,
                    1 - rate_without_channel / base_rate if base_rate else None,
                )
            )
    assert_rows(markov_attribution(spark, data_dir), expected)


def test_shapley_values(spark, data_dir):
    expected = [
        (tenant, channel, sum(channel in path for _, path in journeys), value)
        for tenant, journeys in get_journeys_by_tenant(data_dir)
        for channel, value in compute_shapley_values(journeys).items()
    ]
    assert_rows(shapley_attribution(spark, data_dir), expected)
