"""Compare the touch operators with brute-force Python implementations on synthetic visitors, including one bot."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spendtrace.functions.channels import ChannelRules
from spendtrace.operators import touches
from tests.support import assert_rows

RULES = ChannelRules((("A", "src = 'a'"), ("B", "src = 'b'")), fallback="C")
LOOKBACK = timedelta(hours=3)
EPOCH = datetime(1970, 1, 1)


def _generate_timestamps(rng, count):
    """Return timestamps within 1 microsecond of half-hour boundaries around the Unix epoch, plus some much older."""
    near_epoch = [
        EPOCH
        + timedelta(minutes=30 * rng.randint(-12, 12), microseconds=rng.randint(-1, 1))
        for _ in range(count)
    ]
    return [
        time - timedelta(days=rng.choice([0] * 9 + [21, 22, 4000]))
        for time in near_epoch
    ]


_RNG = random.Random(5)
_VISITORS = ["robot"] * 12 + [None, "", *map(str, range(22))]
SESSIONS = [
    (_RNG.choice(_VISITORS), time, _RNG.choice("ABC"), "")
    for time in [*_generate_timestamps(_RNG, 200), None]
] * 2
LEADS = [
    (lead, _RNG.choice([*_VISITORS, "stranger"]), time)
    for lead, time in enumerate(_generate_timestamps(_RNG, 150))
]


def get_touches_in_lookback(client_id, lead_utc, lookback=timedelta(days=10_000)):
    visitor_touches = [
        (time, channel)
        for visitor, time, channel, _ in SESSIONS
        if time and visitor == client_id is not None
    ]
    return sorted(
        {
            (time, channel)
            for time, channel in visitor_touches
            if lead_utc - lookback <= time <= lead_utc
        }
    )


def get_latest_touch(lead_touches):
    return min(
        lead_touches,
        key=lambda touch: (EPOCH - touch[0], touch[1]),
        default=(None, None),
    )


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame(
        SESSIONS,
        "client_id string, start_time timestamp_ntz, source string, medium string",
    )


@pytest.fixture(scope="module")
def leads(spark):
    return spark.createDataFrame(
        LEADS, "lead int, client_id string, lead_utc timestamp_ntz"
    )


def test_attach_prior_touch(leads, sessions):
    result_df = touches.prior_touch(leads, sessions, RULES).select(
        "lead", "prior_time", "prior_touch", "prior_touches"
    )
    touches_by_lead = {lead: get_touches_in_lookback(*rest) for lead, *rest in LEADS}
    assert_rows(
        result_df,
        [
            (lead, *get_latest_touch(history), len(history) or None)
            for lead, history in touches_by_lead.items()
        ],
    )


def test_summarize_lookback_touches(leads, sessions):
    def summarize(history):
        channel_indices = ["ABC".index(channel) for _, channel in history]
        if not channel_indices:
            return None, None, None
        return (
            [channel_indices.count(i) for i in range(3)],
            list(dict.fromkeys(channel_indices)),
            channel_indices[-1],
        )

    result_df = touches.summarize_lookback_touches(
        leads, sessions, RULES, LOOKBACK
    ).select("lead", "touch_counts", "route", "closing")
    assert_rows(
        result_df,
        [
            (lead, *summarize(get_touches_in_lookback(*rest, LOOKBACK)))
            for lead, *rest in LEADS
        ],
    )


def test_time_decay_shares_handle_any_number_of_half_lives(leads, sessions):
    half_life = timedelta(hours=1)
    expected = []
    for lead, *rest in LEADS:
        history, weights = get_touches_in_lookback(*rest), Counter()
        for time, channel in history:
            weights[channel] += 0.5 ** ((history[-1][0] - time) / half_life)
        expected += [
            (lead, channel, weight / weights.total())
            for channel, weight in weights.items()
        ] or [(lead, None, None)]
    shares_df = touches.compute_time_decay_shares(leads, sessions, RULES, half_life)
    assert_rows(shares_df.groupBy("lead", "channel").agg(F.sum("share")), expected)
