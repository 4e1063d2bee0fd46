"""Data-driven attribution: each channel's contribution to a tenant's conversion probability.

Both models take *journeys*: enquirers with `sale_date` and the `route` from `touches.summarize_lookback_touches`.
Transitions or channel sets are aggregated first, so a tenant's NumPy input is bounded by the number of channels.
"""

from __future__ import annotations

from functools import partial
from math import factorial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    posexplode,
    struct,
    try_divide,
)

from spendtrace.functions.channels import ChannelRules
from spendtrace.functions.kernels import run_kernel


def compute_removal_effects(journeys: DataFrame, rules: ChannelRules) -> DataFrame:
    """Compute Markov chain removal effects: the relative drop in a tenant's win probability without each channel."""
    start_state, won_state, lost_state = range(
        len(rules.channels), len(rules.channels) + 3
    )
    transitions_sql = (
        f"inline(arrays_zip(array_prepend(route, {start_state}), "
        f"array_append(route, IF(sale_date IS NULL, {lost_state}, {won_state})))) AS (origin, target)"
    )
    transitions = (
        journeys.selectExpr("tenant_id", transitions_sql)
        .groupBy("tenant_id", "origin", "target")
        .count()
    )
    chains = transitions.groupBy("tenant_id").agg(
        collect_list(struct("origin", "target", "count")).alias("moves")
    )
    win_rates = run_kernel(
        partial(_compute_win_probabilities, start_state),
        "moves.origin",
        "moves.target",
        "moves.count",
    )
    return (
        chains.withColumn("rates", win_rates)
        .withColumn(
            "position",
            explode(array_remove(array_distinct("moves.origin"), start_state)),
        )
        .select(
            "tenant_id",
            rules.name_at(col("position")).alias("channel"),
            get("rates", start_state).alias("base_rate"),
            get("rates", "position").alias("rate_without"),
        )
        .withColumn("removal_effect", 1 - try_divide("rate_without", "base_rate"))
    )


def compute_shapley_values(journeys: DataFrame, rules: ChannelRules) -> DataFrame:
    """Compute the exact Shapley value of each channel, per tenant.

    A coalition's value is the conversion rate of the enquirers who touched only channels in that coalition.
    """
    channel_bitmask = expr(
        "aggregate(route, 0L, (members, position) -> members | shiftleft(1L, position))"
    )
    coalition_counts = (
        journeys.filter("route IS NOT NULL")
        .groupBy("tenant_id", channel_bitmask.alias("members"))
        .agg(count("*").alias("enquirers"), count("sale_date").alias("buyers"))
        .groupBy("tenant_id")
        .agg(collect_list(struct("members", "enquirers", "buyers")).alias("mixes"))
    )
    shapley_values = run_kernel(
        partial(_shapley_kernel, len(rules.channels)),
        "mixes.members",
        "mixes.enquirers",
        "mixes.buyers",
    )
    enquirer_count = expr(
        "aggregate(mixes, 0L, (total, mix) -> total + mix.enquirers * bit_get(mix.members, position))"
    )
    return (
        coalition_counts.select(
            "*", posexplode(shapley_values).alias("position", "contribution")
        )
        .withColumns(
            {"channel": rules.name_at(col("position")), "enquirers": enquirer_count}
        )
        .filter("enquirers > 0")
        .select("tenant_id", "channel", "enquirers", "contribution")
    )


def _compute_win_probabilities(
    start: int, origins: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the won-state absorption probability with each channel removed in turn, followed by the baseline.

    States are ordered as channels, `start`, won, lost. Removing a channel zeroes its outgoing transitions.
    """
    num_states = start + 1
    transitions = np.zeros((num_states, num_states + 2))
    transitions[origins, targets] = counts
    transitions /= np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    active_mask = 1 - np.diag(np.arange(num_states) != start)
    chains = active_mask[:, :, None] * transitions
    return np.linalg.solve(
        np.eye(num_states) - chains[:, :, :num_states], chains[:, :, [num_states]]
    )[:, start, 0]


def _shapley_kernel(
    channels: int, members: np.ndarray, enquirers: np.ndarray, buyers: np.ndarray
) -> np.ndarray:
    """Return each channel's Shapley value, or zero if it has no touches. Coalition arrays have one axis per player."""
    membership = (members[:, None] >> np.arange(channels)) & 1
    players = np.flatnonzero(membership.any(axis=0))
    enquirer_totals, buyer_totals = (
        _subset_sums(membership[:, players], counts) for counts in (enquirers, buyers)
    )
    coalition_values = buyer_totals / np.maximum(enquirer_totals, 1)
    num_players = len(players)
    weights = np.array(
        [
            factorial(size) * factorial(num_players - size - 1)
            for size in range(num_players)
        ]
    ) / factorial(num_players)
    coalition_sizes = np.indices(coalition_values.shape).sum(axis=0)
    shapley_values = np.zeros(channels)
    for axis, player in enumerate(players):
        shapley_values[player] = (
            weights[coalition_sizes.take([0], axis=axis)]
            * np.diff(coalition_values, axis=axis)
        ).sum()
    return shapley_values


def _subset_sums(membership: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts over all subsets of each coalition."""
    totals = np.zeros((2,) * membership.shape[1])
    totals[tuple(membership.T)] = counts
    for axis in range(totals.ndim):
        totals = totals.cumsum(axis=axis)
    return totals
