"""Tests that sketch and bootstrap estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from spendtrace.models.bootstrap import (
    STRATUM_ROWS,
    count_draws_before,
    bootstrap_roi_intervals,
)
from spendtrace.models.quality import area_under_roc, rank_correlation
from spendtrace.operators.audiences import estimate_channel_reach, find_heavy_hitters
from spendtrace.plans.audiences import (
    approx_channel_overlap,
    approx_channel_reach,
    visitor_summary_table,
)
from spendtrace.plans.returns import approx_revenue_quantiles, roi_bootstrap_interval
from tests.support import assert_rows, run_reference_sql, to_tuples


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy_dir, sample_dir):
    return messy_dir if request.param == "messy" else sample_dir("sf0.1")


def test_approx_reach_from_stored_summaries_is_within_tolerance(
    spark, data_dir, tmp_path
):
    visits_by_group = defaultdict(list)
    period_visitors = set()
    for visitor, time, channel, _ in to_tuples(
        run_reference_sql(data_dir, "session_channels")
    ):
        if visitor is not None and time is not None:
            month = time.date().replace(day=1)
            for group in (
                (month, channel),
                (month, None),
                (None, channel),
                (None, None),
            ):
                visits_by_group[group].append(visitor)
            if date(2022, 5, 25) <= time.date() <= date(2022, 6, 10):
                period_visitors.add(visitor)

    rows = to_tuples(approx_channel_reach(spark, data_dir, folder=str(tmp_path)))

    assert {row[:2]: row[2] for row in rows} == {
        group: len(visits) for group, visits in visits_by_group.items()
    }
    for *group, _, estimated_visitors in rows:
        assert estimated_visitors == pytest.approx(
            len(set(visits_by_group[tuple(group)])), rel=0.03
        )
    period_df = (
        visitor_summary_table(spark, str(tmp_path))
        .read()
        .filter("day BETWEEN '2022-05-25' AND '2022-06-10'")
    )
    grand_total = (
        estimate_channel_reach(period_df)
        .filter("month IS NULL AND channel IS NULL")
        .first()
    )
    assert grand_total.visitors == pytest.approx(len(period_visitors), rel=0.03)


def test_approx_overlap_is_within_tolerance(spark, data_dir):
    audiences = defaultdict(set)
    for visitor, _, channel, _ in to_tuples(
        run_reference_sql(data_dir, "session_channels")
    ):
        if visitor is not None:
            audiences[channel].add(visitor)

    rows = to_tuples(approx_channel_overlap(spark, data_dir))

    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for channel_a, channel_b, approx_intersection, approx_union in rows:
        exact_union = len(audiences[channel_a] | audiences[channel_b])
        assert approx_union == pytest.approx(exact_union, rel=0.02)
        assert approx_intersection == pytest.approx(
            len(audiences[channel_a] & audiences[channel_b]), abs=0.02 * exact_union
        )


def test_finds_heavy_hitter_at_threshold_across_partitions(spark):
    client_id_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 101 = 0 THEN 'just below' ELSE string(id) END AS client_id"
    sessions_df = spark.range(50_000, numPartitions=7).selectExpr(client_id_expr)
    assert_rows(find_heavy_hitters(sessions_df, one_in=100), [("", 500, 50_000)])


def test_approx_revenue_quantiles_are_within_rank_error(spark, data_dir):
    revenues = defaultdict(list)
    for row in run_reference_sql(data_dir, "attributed_conversions").to_pylist():
        if row["revenue"] is not None:
            for tenant in (row["tenant_id"], None):
                revenues[tenant, row["last_touch"] or "Unknown"].append(row["revenue"])

    rows = to_tuples(approx_revenue_quantiles(spark, data_dir))

    assert {row[:2]: row[2] for row in rows} == {
        group: len(values) for group, values in revenues.items()
    }
    for tenant, channel, count, *estimates in rows:
        sorted_revenues = sorted(revenues[tenant, channel])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted_revenues[max(min_rank, 1) - 1 : max_rank]


def is_near_exact_interval(revenues, cost, low, high):
    resampled_totals = (
        np.random.default_rng(0)
        .choice(np.array(revenues, float), (20_000, len(revenues)))
        .sum(axis=1)
    )
    p02, p08, p92, p98 = np.quantile(
        resampled_totals / float(cost), [0.02, 0.08, 0.92, 0.98]
    )
    return p02 - 1e-6 <= low <= p08 + 1e-6 and p92 - 1e-6 <= high <= p98 + 1e-6


def test_bootstrap_intervals_are_close_to_numpy_reference(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    costs = {
        row[:3]: row[3]
        for row in to_tuples(run_reference_sql(data_dir, "cohort_costs"))
        if row[3] and row[3] > 0
    }
    revenues = defaultdict(list)
    for row in run_reference_sql(data_dir, "attributed_conversions").to_pylist():
        if (cohort := (row["tenant_id"], row["month"], row["last_touch"])) in costs:
            revenues[cohort].append(row["revenue"] or 0)

    intervals = {
        row[:3]: row[3:] for row in to_tuples(roi_bootstrap_interval(spark, data_dir))
    }

    assert intervals.keys() == revenues.keys()
    for cohort, (count, roi, low, high) in intervals.items():
        assert (count, roi) == (
            len(revenues[cohort]),
            pytest.approx(float(sum(revenues[cohort]) / costs[cohort])),
        )
        assert low == high == roi if count == 1 else low <= high
    within_tolerance = [
        is_near_exact_interval(revenues[cohort], costs[cohort], *row[2:])
        for cohort, row in intervals.items()
    ]
    assert np.mean(within_tolerance) >= 0.98


@pytest.mark.parametrize(
    "rows, stratum_rows", [(900, 200), (4500, STRATUM_ROWS), (60, 1)]
)
def test_stratified_bootstrap_of_large_cohort_is_accurate_and_deterministic(
    spark, rows, stratum_rows
):
    month = date(2022, 6, 1)
    revenues = [
        Decimal(int(value))
        for value in np.random.default_rng(1).lognormal(6, 1.5, rows)
    ]
    conversions_df = spark.createDataFrame(
        [
            ("upload", str(sale_id), "T", month, "SEO", revenue)
            for sale_id, revenue in enumerate(revenues)
        ],
        "path string, entity_id string, tenant_id string, month date, last_touch string, revenue decimal(38,2)",
    )
    costs_df = spark.createDataFrame(
        [("T", "SEO", month, 1000)], ["tenant_id", "channel", "month", "cost"]
    )

    [result] = to_tuples(
        bootstrap_roi_intervals(conversions_df, costs_df, stratum_rows)
    )

    assert is_near_exact_interval(revenues, 1000, *result[-2:])
    assert to_tuples(
        bootstrap_roi_intervals(conversions_df.repartition(3), costs_df, stratum_rows)
    ) == [result]


def test_stratum_draw_counts_follow_multinomial_distribution():
    draw_counts = np.diff(
        [
            count_draws_before(boundary, 1000, seed=1)
            for boundary in (0, 137, 700, 1000)
        ],
        axis=0,
    )
    probabilities = np.array([0.137, 0.563, 0.3])
    assert (draw_counts.sum(axis=0) == 1000).all()
    assert draw_counts.mean(axis=1) == pytest.approx(1000 * probabilities, rel=0.01)
    assert draw_counts.var(axis=1) == pytest.approx(
        1000 * probabilities * (1 - probabilities), rel=0.15
    )


def test_rank_metrics_distinguish_close_values_and_average_ties(spark):
    rows = [
        (0.0, 100.01, False),
        (0.0, 100.03, True),
        (5.0, 100.02, False),
        (5.01, 100.03, False),
        (-2.0, 7.0, False),
    ]
    scored_df = spark.createDataFrame(
        rows, "actual double, predicted double, won boolean"
    )
    expected_spearman = np.corrcoef([2.5, 2.5, 4, 5, 1], [2, 4.5, 3, 4.5, 1])[0, 1]
    assert rank_correlation(scored_df, "actual", "predicted") == pytest.approx(
        expected_spearman
    )
    assert area_under_roc(scored_df, "won", "predicted") == 3.5 / 4
