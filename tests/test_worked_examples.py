"""Tests for ties, nulls and boundary cases against hand-calculated results. All personal data is synthetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from spendtrace import Settings
from spendtrace.operators import durations, spend
from spendtrace.plans import (
    audits,
    conversions,
    costs,
    identity,
    predictions,
    returns,
    stages,
)
from tests.support import to_tuples, write_tables

ANN, BOB, CAT, DAN = (f"6141234567{last_digit}" for last_digit in range(4))
JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)
APRIL = date(2022, 4, 1)
AD_DAY = date(2022, 1, 10)
AD_COSTS_SCHEMA = "tenant_id string, cost_date date, channel string, campaign string, campaign_id string, clicks long, cost long"
OWN_LEDGERS_SETTINGS = Settings().corrected(own_ledgers_only=True)


def make_sale_row(sale_id, sale_date, revenue, phone):
    return (
        sale_id,
        "T",
        None,
        sale_date,
        Decimal(revenue),
        phone,
        None,
        None,
        None,
        None,
    )


def make_invoice_row(ledger_id, invoice_date, amount, status="PAID", source="Invoices"):
    return ledger_id, "ann", invoice_date, source, status, Decimal(amount), None


def assert_rows_numerically_equal(result, expected):
    """Assert that rows match in any order. Unlike `assert_rows`, an integer can equal a decimal or a double."""
    rows = to_tuples(result)
    assert set(rows) == set(expected) and len(rows) == len(expected)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "registry": [("T", "L1", None, "C1", "11", "22", "33", "44", None)],
        "contacts": [("L1", "ann", "Ann@example.com")] * 2,
        "contact_phones": [("L1", "ann", ANN, None, ANN, None)],
        "invoices": [
            make_invoice_row("L1", date(2022, 1, 20), 100),
            make_invoice_row("L1", date(2022, 3, 5), 60),
            make_invoice_row("L1", date(2021, 12, 1), -10, source="Credit Notes"),
            make_invoice_row("L1", date(2022, 3, 6), 7, status=None),
            make_invoice_row("L1", date(2022, 3, 7), 999, status="DRAFT"),
            make_invoice_row("foreign", date(2022, 3, 8), 5000),
        ],
        "uploaded_sales": [
            make_sale_row("on day 90", date(2022, 7, 4), 300, BOB),
            make_sale_row("on day 90", date(2022, 7, 4), 350, BOB),
            make_sale_row("on day 91", date(2022, 7, 5), 100, BOB),
            make_sale_row("too early", date(2022, 4, 30), 1, CAT),
            make_sale_row("undated", None, 1, CAT),
            make_sale_row("stranger", date(2022, 5, 1), 1, DAN),
            make_sale_row("keyless", date(2022, 5, 1), 1, "n/a"),
            make_sale_row("short number", date(2022, 8, 2), 9, "999"),
        ],
        "web_forms": [
            ("T", "f1", ANN, None, "Contact", "GA1.2.ads", datetime(2022, 1, 10, 1)),
            ("T", "f2", BOB, None, "Contact", "ads", datetime(2022, 4, 2, 1)),
            ("T", "f3", BOB, None, "Podium", None, datetime(2022, 4, 5, 1)),
            ("T", "f4", CAT, None, "Contact", None, datetime(2022, 4, 30, 14)),
            ("T", "f5", "999", None, "Contact", "ads", datetime(2022, 8, 1, 1)),
            *(
                (
                    "U",
                    f"u{day}",
                    f"{day}",
                    None,
                    "Contact",
                    None,
                    datetime(2022, 1, day, 1),
                )
                for day in (8, 9, 23, 24)
            ),
        ],
        "phone_calls": [("c1", "C1", BOB, None, datetime(2022, 4, 5, 1))],
        "web_sessions": [("ads", datetime(2022, 1, 1), "google", "cpc", "Paid Search")],
        "ad_days": [
            ("search_final", "11", AD_DAY, "SEARCH", "Old", 1, 5, 112_500_000, None),
            ("search_final", "11", FEBRUARY, "SEARCH", "New", 1, 5, 75_000_000, None),
            ("search_recent", "11", APRIL, "SEARCH", "New", 1, 5, 75_000_000, None),
            ("search_final", "11", None, "VIDEO", "Clip", 2, 1, 1_500_000, None),
            ("social_final", "act_22", AD_DAY, None, "Post", 3, 2, None, Decimal(30)),
            *(
                (
                    "social_final",
                    "act_99",
                    AD_DAY,
                    None,
                    "Lost",
                    4,
                    1,
                    None,
                    Decimal(cost),
                )
                for cost in (8, 6, 8)
            ),
        ],
        "pro_days": [
            ("pro_final", "urn:campaign:5", 2022, 1, 10, 3, None),
            ("pro_costs", "urn:campaign:5", 2022, 1, 10, None, Decimal(15)),
            ("pro_costs", "urn:campaign:5", 2022, 1, 11, None, Decimal(4)),
            ("pro_recent", "urn:campaign:6", 2022, 1, 10, 9, None),
        ],
        "pro_campaigns": [("5", "Hiring", "urn:account:33")],
        "site_traffic": [
            (profile, "202201101200", "bing", "organic", None, 6)
            for profile in ("44", "unknown")
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_unlisted_campaign_is_retained_but_excluded_from_costs(spark, data_dir):
    campaigns_df = stages.attach_campaigns(spark, data_dir).select(
        "campaign_id", "campaign", "account", "clicks", "spend"
    )
    assert_rows_numerically_equal(
        campaigns_df, [("5", "Hiring", "33", 3, 15), ("6", None, None, 9, None)]
    )
    assert_rows_numerically_equal(
        costs.pro_daily_cost(spark, data_dir),
        [("T", AD_DAY, "LinkedIn", "Hiring", "5", 3, 20)],
    )


def test_feed_stages_cover_all_platforms(spark, data_dir):
    feed_counts = {
        "search_final": 3,
        "search_recent": 1,
        "social_final": 4,
        "pro_final": 1,
        "pro_recent": 1,
    }
    assert_rows_numerically_equal(
        stages.combine_feed(spark, data_dir).groupBy("feed").count(),
        feed_counts.items(),
    )
    accounts_df = (
        stages.tenant_accounts(spark, data_dir)
        .filter("row_date = '2022-01-10'")
        .select("kind", "account", "clicks")
    )
    assert_rows_numerically_equal(
        accounts_df,
        [
            ("search", "11", 5),
            ("social", "22", 2),
            ("pro", "33", 3),
            ("traffic", "44", 6),
        ],
    )
    gross_spend_df = stages.gross_up_spend(spark, data_dir).filter(
        "cost_date = '2022-01-10'"
    )
    expected = [
        ("Google Ads", 112_500_000, None, 150),
        ("Facebook Ads", None, 30, 40),
        ("LinkedIn", None, 15, 20),
    ]
    assert_rows_numerically_equal(
        gross_spend_df.select("channel", "cost_micros", "spend", "cost"), expected
    )


def test_dropped_spend_reports_first_matching_reason(spark, data_dir):
    expected = [
        ("search", "11", "2", None, "unsupported_type", 1, 1, 1.5),
        ("social", "act_99", "4", AD_DAY, "no_tenant", 3, 1, 8),
        ("pro", None, "urn:campaign:5", date(2022, 1, 11), "no_click_row", 1, None, 4),
        ("pro", None, "urn:campaign:6", AD_DAY, "unlisted_campaign", 1, 9, None),
    ]
    assert_rows_numerically_equal(audits.dropped_ad_spend(spark, data_dir), expected)


def test_launch_window_starts_on_launch_day_and_spans_two_weeks(spark, data_dir):
    lift_df = returns.campaign_launch_lift(spark, data_dir).filter(
        "channel = 'LinkedIn'"
    )
    assert_rows_numerically_equal(
        lift_df, [("T", "LinkedIn", "5", AD_DAY, 0, 1, 2, 1, 2, 1)]
    )


def test_export_hashes_keys_and_writes_buyers_without_keys_separately(
    spark, data_dir, tmp_path
):
    export_df = identity.offline_conversion_export(
        spark, data_dir, folder=str(tmp_path)
    )
    keys = [("ann", 10_300, f"+{ANN}"), ("ann", 10_300, "ann@example.com")]
    keys += [("on day 90", 300, f"+{BOB}"), ("on day 91", 100, f"+{BOB}")]
    expected = [
        (buyer, revenue, hashlib.sha256(key.encode()).hexdigest())
        for buyer, revenue, key in keys
    ]
    assert_rows_numerically_equal(
        export_df.select("entity_id", "revenue", "hashed_key"), expected
    )
    assert (tmp_path / "export/tenant=T/platform=Google Ads").is_dir()
    assert_rows_numerically_equal(
        spark.read.parquet(f"{tmp_path}/without_keys").select("entity_id"),
        [("short number",)],
    )


def test_lookback_includes_day_90_and_prefers_call_over_chat_on_ties(spark, data_dir):
    nearest_df = conversions.nearest_lead_conversions(spark, data_dir).select(
        "entity_id", "lead_id", "days_to_sale"
    )
    assert_rows_numerically_equal(
        nearest_df,
        [("ann", "f1", 10), ("on day 90", "c1", 90), ("short number", "f5", 1)],
    )


def test_enquirer_outcomes_ignore_sales_before_local_lead_date(spark, data_dir):
    outcomes_df = conversions.enquirer_outcomes(spark, data_dir).filter(
        "length(phone) > 3"
    )
    expected = [
        (ANN, AD_DAY, "Google Ads", date(2022, 1, 20), 10),
        (BOB, date(2022, 4, 2), "Google Ads", date(2022, 7, 4), 93),
        (CAT, date(2022, 5, 1), None, None, None),
    ]
    assert_rows_numerically_equal(
        outcomes_df.select(
            "phone", "lead_date", "last_touch", "sale_date", "days_to_sale"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "settings, in_march", [(Settings(), 5060), (OWN_LEDGERS_SETTINGS, 60)]
)
def test_invoice_from_other_ledger_counts_unless_own_ledgers_only(
    spark, data_dir, settings, in_march
):
    payback_df = returns.cohort_payback(spark, data_dir, settings).filter(
        "month = '2022-01-01'"
    )
    expected = [
        (0, 90, 90, 150, False),
        (1, 0, 90, 150, False),
        (2, in_march, 90 + in_march, 150, True),
    ]
    assert_rows_numerically_equal(
        payback_df.drop("tenant_id", "month", "last_touch"), expected
    )
    assert_rows_numerically_equal(
        predictions.customer_segments(spark, data_dir, settings).select("value"),
        [(90 + in_march,)],
    )


def test_missing_month_nulls_previous_roi_and_does_not_extend_trailing_window(
    spark, data_dir
):
    trend_df = returns.roi_trend(spark, data_dir, OWN_LEDGERS_SETTINGS).filter(
        "channel = 'Google Ads' AND month < '2022-05-01'"
    )
    expected = [
        (JANUARY, 2, None, 2, 2),
        (FEBRUARY, None, 2, 1.2, 1.2),
        (APRIL, 4, None, 2, 2),
    ]
    assert_rows_numerically_equal(
        trend_df.select(
            "month", "roi", "previous_roi", "trailing_roi", "cumulative_roi"
        ),
        expected,
    )


def test_ledger_audit_breaks_down_reported_revenue(spark, data_dir):
    assert_rows_numerically_equal(
        audits.ledger_revenue_audit(spark, data_dir),
        [("T", "ann", 10_300, 2, 5000, 7, 157)],
    )


def test_audits_report_unmatched_buyers_conflicting_sales_and_campaign_names(
    spark, data_dir
):
    reasons = {
        "too early": "lead_after_sale",
        "undated": "undated_sale",
        "stranger": "no_lead",
        "keyless": "no_key",
    }
    assert_rows_numerically_equal(
        audits.unmatched_buyers(spark, data_dir).select("entity_id", "reason"),
        reasons.items(),
    )
    conflict = ("T", "on day 90", 2, 2, 300, 350, date(2022, 7, 4), 300)
    assert_rows_numerically_equal(audits.conflicting_sales(spark, data_dir), [conflict])
    name_history_df = audits.campaign_name_history(spark, data_dir).filter(
        "campaign_id = '1'"
    )
    periods = [("Old", AD_DAY, AD_DAY), ("New", FEBRUARY, APRIL)]
    assert_rows_numerically_equal(
        name_history_df.select("campaign", "first_day", "last_day"), periods
    )


def test_conversion_curve_censors_leads_at_observation_date(spark):
    observation_date = date(2022, 10, 31)
    # Each pair is (days from lead to observation date, days from lead to sale).
    lead_durations = [(10, 2), (10, 5), (2, None), (10, 11), (-1, 0)]
    leads = [(observation_date - timedelta(age), days) for age, days in lead_durations]
    rows = [
        ("T", "Phone", day, None if days is None else day + timedelta(days), days)
        for day, days in leads
    ]
    schema = "tenant_id string, method string, lead_date date, sale_date date, days_to_sale int"
    curve = sorted(
        to_tuples(
            durations.compute_conversion_curve(
                spark.createDataFrame(rows, schema), observation_date
            )
        )
    )
    assert [row[2:] for row in curve] == [
        (2, 4, 1, pytest.approx(0.25)),
        (5, 2, 1, pytest.approx(0.625)),
    ]


def test_top_campaigns_break_ties_lexicographically_and_report_share_of_total_cost(
    spark,
):
    rows = [
        ("T", date(2022, 1, 1), "A", "Early", "9", 0, 20),
        ("T", date(2022, 1, 2), "A", "Late", "9", 0, 10),
        ("T", date(2022, 1, 3), "A", None, "9", None, 10),
        ("T", date(2022, 1, 1), "A", "Tied", "10", 8, 40),
        ("T", date(2022, 1, 1), "A", "Hidden", "11", 1, 20),
        ("T", date(2022, 1, 1), "A", "Ignored", None, 1, 500),
    ]
    top_df = spend.rank_top_campaigns(
        spark.createDataFrame(rows, AD_COSTS_SCHEMA), places=2
    ).drop("tenant_id", "month", "channel")
    assert_rows_numerically_equal(
        top_df, [(1, "10", "Tied", 8, 40, 5, 0.4), (2, "9", "Late", 0, 40, None, 0.4)]
    )


def test_spike_must_exceed_multiple_of_lower_median_over_at_least_seven_days(spark):
    series_by_channel = {
        "spike": ([10] * 4 + [20] * 4, 28, 31),
        "just three times": ([10] * 8, 28, 30),
        "six days in reach": ([10] * 7, 29, 99),
        "usually free": ([0] * 8, 28, 99),
    }
    rows = [
        ("T", JANUARY + timedelta(day), channel, None, None, None, cost)
        for channel, (history, *today) in series_by_channel.items()
        for day, cost in (*enumerate(history), today)
    ]
    spikes_df = spend.detect_spend_spikes(spark.createDataFrame(rows, AD_COSTS_SCHEMA))
    assert_rows_numerically_equal(
        spikes_df, [("T", "spike", date(2022, 1, 29), 31, 8, 10, 3.1)]
    )
