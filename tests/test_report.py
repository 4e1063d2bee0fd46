"""Check the ROI report against hand-computed results for one synthetic tenant, and test its corrections."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from spendtrace import Corrections, Settings
from spendtrace.functions.channels import ChannelRules
from spendtrace.plans.conversions import first_lead_per_contact
from spendtrace.plans.flow import Flow
from spendtrace.plans.report import channel_roi_corrected, channel_roi_report
from spendtrace.session import run_concurrently
from spendtrace.sources import Sources
from tests.support import (
    assert_rows,
    assert_same_table,
    run_reference_sql,
    to_tuples,
    write_tables,
)

day = partial(date, 2022)
utc = partial(datetime, 2022)

TENANT_TABLES = {
    "registry": [("T1", "L1,L2", None, "W1", "111", "222", "333", "G1", "X1")],
    "contacts": [
        ("L1", "C1", "a@example.com"),
        ("L1", "C2", "b@example.com"),
        ("L2", "C3", "c@example.com"),
        ("L1", "C4", "d@example.com"),
    ],
    "contact_phones": [
        ("L1", "C1", None, None, "0400000001", None),
        ("L1", "C2", "0400000002", None, None, None),
    ],
    "invoices": [
        ("L1", "C1", day(5, 1), "Invoices", "DRAFT", Decimal(999), None),
        ("L1", "C1", day(6, 10), "Invoices", "PAID", Decimal(1000), None),
        ("L1", "C1", day(8, 1), "Invoices", "AUTHORISED", Decimal(500), None),
        ("L1", "C1", day(8, 5), "Credit Notes", "PAID", Decimal(-300), None),
        ("L1", "C2", day(6, 15), "Invoices", "PAID", Decimal(600), None),
        ("L2", "C3", day(6, 20), "Invoices", None, Decimal(700), None),
        ("L1", "C4", day(6, 2), "Invoices", "PAID", Decimal(800), None),
        ("AGENCY", "X1", day(6, 1), "Invoices", "PAID", Decimal(300), "SEO-1"),
        ("HOUSE", "X1", day(6, 1), "Invoices", "PAID", Decimal(150), "CARE"),
    ],
    "uploaded_sales": [
        (
            "S1",
            "T1",
            "E",
            day(6, 20),
            Decimal(250),
            "0400 000 005 / 0400 000 055",
            None,
            None,
            None,
            None,
        ),
        (
            "S2",
            "T1",
            "E",
            day(7, 2),
            Decimal(150),
            None,
            None,
            None,
            None,
            "e@example.com",
        ),
        ("S3", "T1", "F", day(6, 9), Decimal(90), None, "0400000006", None, None, None),
    ],
    "web_forms": [
        (
            "T1",
            "F1",
            "0400 000 001",
            "a@example.com",
            "Contact",
            "GA1.2.1.1",
            utc(6, 3),
        ),
        (
            "T1",
            "F2",
            "0400 000 099",
            " b@example.com ",
            "Podium",
            "GA1.2.2.2",
            utc(6, 15, 5),
        ),
        ("T1", "F3", "0400000003", "c@example.com", "Contact", None, utc(6, 5)),
        ("T1", "F4", "0400000004", "d@example.com", "Contact", "GA1.2.4.4", utc(6, 3)),
        ("T1", "F5", "0400000005", "e@example.com", "Contact", "GA1.2.5.5", utc(6, 7)),
    ],
    "phone_calls": [
        ("K1", "W1", "61400000001", "1.1", utc(5, 31, 14, 30)),
        ("K2", "W1", "anonymous", "9.9", utc(6, 2)),
        ("K3", "W1", "61400000006", "6.6", utc(6, 8)),
    ],
    "ad_days": [
        ("search_final", "111", day(6, 1), "SEARCH", "Brand", 1, 10, 150_000_000, None),
        ("search_recent", "111", day(6, 2), "SEARCH", "Brand", 1, 5, 75_000_000, None),
        (
            "search_recent",
            "111",
            day(6, 2),
            "DISPLAY",
            "Banner",
            2,
            5,
            75_000_000,
            None,
        ),
        ("social_final", "act_222", day(6, 5), None, "Promo", 9, 7, None, Decimal(60)),
        ("social_recent", "act_222", day(6, 5), None, "Promo", 9, 7, None, Decimal(60)),
        (
            "social_recent",
            "act_222",
            day(6, 5),
            None,
            "Promo",
            9,
            7,
            None,
            Decimal(900),
        ),
    ],
    "pro_days": [
        ("pro_final", "urn:campaign:44", 2022, 6, 6, 4, None),
        ("pro_recent", "urn:campaign:44", 2022, 6, 7, 3, None),
        ("pro_costs", "urn:campaign:44", 2022, 6, 6, None, Decimal(45)),
    ],
    "pro_campaigns": [("44", "Hiring", "urn:account:333")],
    "site_traffic": [
        ("G1", "202206010900", "google", "organic", "(not set)", 10),
        ("G1", "202206020900", "google", "organic", "(not set)", 5),
        ("G1", "202206020930", "google", "cpc", "Search", 8),
    ],
    "web_sessions": [
        ("1.1", utc(5, 30), "google", "organic", "Organic Search"),
        ("1.1", utc(6, 1), "google", "cpc", "Paid Search"),
        ("2.2", utc(6, 15, 4), "google", "organic", "Organic Search"),
        ("5.5", utc(6, 6), "facebook", "cpc", "Social"),
        ("6.6", utc(6, 7), "instagram", "referral", "Social"),
    ],
}
EXPECTED_JUNE_ROWS = [
    # C3 converts on an invoice with a null status, which contributes no revenue.
    ("T1", None, "Form Fill", None, 1, None, None, 1, 0),
    # One form matches two sales, by phone and by email. The majority cost of 60 is used instead of 900.
    ("T1", "Facebook Ads", "Form Fill", 400, 2, 80, 5.0, 1, 1),
    # K1 falls in June in local time and precedes C1's form. Display spend is excluded.
    ("T1", "Google Ads", "Phone", 1200, 1, 300, 4.0, 1, 1),
    # Unpaid social traffic is labelled LinkedIn, and 7 June has no cost yet.
    ("T1", "LinkedIn", "Phone", 90, 1, 60, 1.5, 1, 1),
    # A same-day match on a trimmed email. C4 is excluded because its lead came after its invoice.
    ("T1", "SEO", "Podium", 600, 1, 300, 2.0, 1, 1),
]


@pytest.fixture(scope="module")
def tenant_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tenant"), TENANT_TABLES)


def test_report_returns_expected_rows_in_order(spark, tenant_dir):
    assert to_tuples(channel_roi_report(spark, tenant_dir)) == EXPECTED_JUNE_ROWS


def test_reference_sql_returns_expected_rows(tenant_dir):
    assert_rows(run_reference_sql(tenant_dir, "channel_roi_report"), EXPECTED_JUNE_ROWS)


def test_agency_ledger_and_retainer_codes_are_configurable(spark, tenant_dir):
    report_df = channel_roi_report(
        spark,
        tenant_dir,
        month=day(6, 17),
        agency_ledger="HOUSE",
        retainer_codes=["CARE"],
    )
    assert to_tuples(report_df) == [
        *EXPECTED_JUNE_ROWS[:4],
        ("T1", "SEO", "Podium", 600, 1, 150, 4.0, 1, 1),
    ]


def test_flow_reads_catalog_tables_with_custom_rules_and_margin(spark, tenant_dir):
    for table in TENANT_TABLES:
        spark.read.parquet(f"{tenant_dir}/{table}.parquet").createOrReplaceTempView(
            f"agency_{table}"
        )
    rules = ChannelRules((("Google Ads", "med = 'cpc'"),), fallback="Unpaid")
    flow = Flow(
        Sources.from_catalog(spark, "agency_"),
        Settings(report_rules=rules, media_share=Decimal(1)),
    )
    assert_rows(
        flow.report()
        .filter("method = 'Phone'")
        .select("last_touch", "revenue", "cost"),
        [("Google Ads", 1200, 225), ("Unpaid", 90, None)],
    )


def test_time_zone_determines_report_month(spark, tenant_dir):
    may_df = channel_roi_report(
        spark, tenant_dir, Settings(time_zone="UTC"), month=day(5, 1)
    )
    assert to_tuples(may_df) == [
        ("T1", "Google Ads", "Phone", 1200, 1, None, None, 1, 1)
    ]


def test_selects_earliest_lead_across_dst_fall_back(spark, tmp_path):
    calls = [
        ("local 02:45", "W1", "61400000001", None, utc(4, 2, 15, 45)),
        ("local 02:15", "W1", "61400000001", None, utc(4, 2, 16, 15)),
    ]
    data_dir = write_tables(
        tmp_path, {**TENANT_TABLES, "phone_calls": calls, "web_forms": []}
    )
    assert to_tuples(
        first_lead_per_contact(spark, data_dir).select("lead_id", "days_to_sale")
    ) == [("local 02:45", 68)]


def test_all_corrections_match_reference_sql(spark, messy_dir, sample_dir):
    for data_dir in (messy_dir, sample_dir("sf0.01")):
        expected = run_reference_sql(data_dir, "channel_roi_report", Corrections.all())
        assert expected.num_rows > 0
        assert_same_table(channel_roi_corrected(spark, data_dir), expected)


@pytest.fixture(scope="module")
def singly_corrected(spark, messy_dir):
    def build_report(name):
        return (
            Flow.open(spark, messy_dir, Settings().corrected(**{name: True}))
            .report()
            .toArrow()
        )

    names = Corrections.names()
    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(build_report, name) for name in names)),
        )
    )


@pytest.mark.parametrize("name", Corrections.names())
def test_single_correction_matches_reference_sql(singly_corrected, messy_dir, name):
    expected = run_reference_sql(
        messy_dir, "channel_roi_backfill", replace(Corrections(), **{name: True})
    )
    assert set(to_tuples(expected)) != set(
        to_tuples(run_reference_sql(messy_dir, "channel_roi_backfill"))
    )
    assert_same_table(singly_corrected[name], expected)


def test_report_accepts_corrections_as_keyword_arguments(spark, tenant_dir):
    report_df = channel_roi_report(spark, tenant_dir, count_null_status=True)
    assert to_tuples(report_df) == [
        ("T1", None, "Form Fill", 700, 1, None, None, 1, 0),
        *EXPECTED_JUNE_ROWS[1:],
    ]
    with pytest.raises(TypeError, match="count_nul_status"):
        channel_roi_report(spark, tenant_dir, count_nul_status=True)
