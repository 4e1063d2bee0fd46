"""Tests for column expressions, using synthetic phone numbers, traffic sources and timestamps."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spendtrace import PhonePlan
from spendtrace.functions import channels, dates, money, phones, text
from tests.support import to_tuples

PHONE_PLAN = PhonePlan()


def evaluate_columns(spark, schema, rows, *columns):
    return to_tuples(spark.createDataFrame(rows, schema).select(*columns))


def test_phone_normalization_is_source_specific(spark):
    # Each case is the raw input, then the expected ledger, sale, strict sale and form keys.
    cases = [
        ("0412345678", "61412345678", "61412345678", "61412345678", "61412345678"),
        ("61412345678", "61412345678", "61412345678", "61412345678", "61412345678"),
        ("+61412345678", "+61412345678", "61412345678", "61412345678", "61412345678"),
        (" +00412345678 ", "61412345678", "61412345678", "61412345678", "61412345678"),
        ("0412345678\n", "0412345678\n", "61412345678", "61412345678", "61412345678"),
        ("0412 345 678", "0412 345 678", "61412345678", "61412345678", "61412345678"),
        ("0412\xa0345678", "0412\xa0345678", "61412", "0412", "61412345678"),
        ("(03) 9123 4567", "(03) 9123 4567", "613", "03", "61391234567"),
        (
            "0412345678 / 0398765432",
            "0412345678 / 0398765432",
            "61412345678",
            "61412345678",
            "04123456780398765432",
        ),
        ("87654321", "87654321", "6187654321", "87654321", "87654321"),
        ("1300123456", "1300123456", "1300123456", "1300123456", "1300123456"),
        ("4" * 45, "4" * 45, "61" + "4" * 45, "4" * 45, "4" * 45),
        ("000", "000", "000", "000", "000"),
        ("０４１２", "０４１２", "", "", ""),
        (None, None, None, None, None),
    ]
    key_columns = (
        phones.normalize_ledger_phone("typed", PHONE_PLAN),
        phones.normalize_sale_phone("typed", PHONE_PLAN),
        phones.normalize_sale_phone("typed", PHONE_PLAN, strict_length=True),
        phones.normalize_form_phone("typed", PHONE_PLAN),
    )
    assert (
        evaluate_columns(
            spark, "typed string", [case[:1] for case in cases], "typed", *key_columns
        )
        == cases
    )


def test_custom_phone_plan_supports_other_countries(spark):
    plan = PhonePlan(country_code="44", leading_digits="127", national_length=10)
    rows = [("07700 900123",), ("0412345678",)]
    keys = evaluate_columns(
        spark,
        "typed string",
        rows,
        phones.normalize_form_phone("typed", plan),
        phones.normalize_complete_phone("typed", plan),
    )
    assert keys == [("447700900123", "447700900123"), ("0412345678", "")]


@given(st.lists(st.text("0004617 +-x\n", max_size=16), min_size=40, max_size=80))
def test_normalize_form_phone_matches_python_reference(spark, raw_phones):
    def expected_key(value):
        digits = "".join(filter(str.isdigit, value))
        national = digits.lstrip("0")
        return (
            "61" + national if len(national) == 9 and national[0] in "23478" else digits
        )

    keys = evaluate_columns(
        spark,
        "typed string",
        [(value,) for value in raw_phones],
        phones.normalize_form_phone("typed", PHONE_PLAN),
    )
    assert keys == [(expected_key(value),) for value in raw_phones]


def test_channel_rules_assign_expected_labels(spark):
    # Each case is the source, medium, network and channel, then the expected traffic, session and last-touch labels.
    cases = [
        ("google", "organic", "(not set)", "Organic Search", "SEO", "SEO", "SEO"),
        (
            "m.Facebook.com",
            "CPC",
            "(not set)",
            "Social",
            "Facebook Ads",
            "Facebook Ads",
            "Facebook Ads",
        ),
        (
            "linkedin.com",
            "ppc",
            "(not set)",
            "Social",
            "LinkedIn",
            "LinkedIn",
            "LinkedIn",
        ),
        (
            "instagram",
            "referral",
            "(not set)",
            "Social",
            "Social",
            "Social",
            "LinkedIn",
        ),
        ("lnkdXin", "referral", "(not set)", "Referral", "Other", "Other", "Other"),
        (
            "google",
            "cpc",
            "Search",
            "Paid Search",
            "Google Ads",
            "Google Ads",
            "Google Ads",
        ),
        ("google", "cpc", "Content", "Display", "Display", "Display", "Other"),
        ("google", "cpc", None, "Paid Search", "Other", "Google Ads", "Google Ads"),
        (
            "Google",
            "CPC",
            "Search",
            "Branded Paid Search",
            "Other",
            "Google Ads",
            "Google Ads",
        ),
        ("google", "cpc\n", "Search", None, "Other", "Other", "Other"),
        ("(direct)", "(none)", "(not set)", "Direct", "Direct", "Direct", "Direct"),
        ("partner", "banner", "(not set)", "Display", "Display", "Display", "Other"),
        ("newsletter", "email", "(not set)", "Email", "Email", "Email", "Other"),
        ("facebook", "organic", "(not set)", "Social", "SEO", "SEO", "SEO"),
        (None, None, None, None, "Other", "Other", "Other"),
    ]
    visits_df = spark.createDataFrame(
        [case[:4] for case in cases], ["source", "medium", "network", "channel"]
    )
    labels = [
        rules.label()
        for rules in (
            channels.TRAFFIC_RULES,
            channels.SESSION_RULES,
            channels.LAST_TOUCH_RULES,
        )
    ]
    assert (
        to_tuples(
            channels.with_normalized_source_medium(visits_df).select(
                *visits_df.columns, *labels
            )
        )
        == cases
    )


def test_channel_rules_reject_too_many_channels():
    with pytest.raises(ValueError, match="at most"):
        channels.ChannelRules(
            tuple((str(index), "true") for index in range(channels.MAX_CHANNELS))
        )


def test_first_and_last_channel_index_of_bitmask(spark):
    index_columns = channels.first_channel_index(
        col("members")
    ), channels.last_channel_index(col("members"))
    assert evaluate_columns(
        spark, "members bigint", [(0b1,), (0b10110,), (None,)], *index_columns
    ) == [(0, 0), (1, 4), (None, None)]


@given(
    st.lists(
        st.datetimes(datetime(1960, 1, 1), datetime(2026, 1, 1)),
        min_size=20,
        max_size=40,
    )
)
def test_to_local_time_matches_zoneinfo(spark, times):
    # Cover both sides of a Melbourne DST transition, and a time in the DST gap of New York, the session time zone.
    times = [
        *times,
        datetime(2022, 4, 2, 15, 45),
        datetime(2022, 4, 2, 16, 15),
        datetime(2022, 3, 13, 2, 30),
    ]
    zone = "Australia/Melbourne"
    local_times = evaluate_columns(
        spark,
        "utc timestamp_ntz",
        [(time,) for time in times],
        dates.to_local_time("utc", zone),
    )
    assert local_times == [
        (time.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None),)
        for time in times
    ]


def test_invalid_dates_return_null_instead_of_raising(spark):
    raw_dates = [
        "202206010900",
        "20240229",
        "202202301200",
        "(other)",
        "2022061",
        "+2022061",
        "00000101",
        "",
        None,
    ]
    parsed_dates = evaluate_columns(
        spark,
        "stamp string",
        [(raw_date,) for raw_date in raw_dates],
        dates.parse_date_prefix("stamp"),
    )
    assert parsed_dates == [(date(2022, 6, 1),), (date(2024, 2, 29),)] + [(None,)] * 7

    date_parts = [
        (2022, 6, 30),
        (2022, 6, 31),
        (2022, 13, 1),
        (2022, None, 1),
        (20220000, 6, 1),
    ]
    start_dates = evaluate_columns(
        spark,
        "start_year int, start_month int, start_day int",
        date_parts,
        dates.start_date(),
    )
    assert start_dates == [(date(2022, 6, 30),)] + [(None,)] * 4


def test_add_months_crosses_year_boundaries():
    assert dates.add_months(date(2022, 12, 31), 1) == date(2023, 1, 1)
    assert dates.add_months(date(2022, 1, 15), -2) == date(2021, 11, 1)


def test_gross_up_rounds_once_to_six_decimal_places(spark):
    share = Decimal("0.75")
    cost_columns = money.gross_up(col("spend"), share), money.gross_up(
        col("micros"), share, money.MICROS_PER_UNIT
    )
    rows = [(Decimal("0.02"), 1), (Decimal("-9999999999999999.99"), 2)]
    assert evaluate_columns(
        spark, "spend decimal(18,2), micros bigint", rows, *cost_columns
    ) == [
        (Decimal("0.026667"), Decimal("0.000001")),
        (Decimal("-13333333333333333.32"), Decimal("0.000003")),
    ]


def test_safe_divide_returns_null_for_zero_divisor_or_null_input(spark):
    rows = [(3, 2), (3, 0), (3, None), (None, 2)]
    assert evaluate_columns(
        spark, "a int, b int", rows, money.safe_divide("a", "b")
    ) == [(1.5,), (None,), (None,), (None,)]


def test_normalizes_visitor_ids_and_splits_lists(spark):
    cookies = [("GA1.2.5.7",), ("xGA1.2.GA1.3.5",), ("GA1x2x5",), ("GA1.GA1.2.2.5",)]
    visitor_ids = evaluate_columns(
        spark, "id string", cookies, text.normalize_visitor_id("id")
    )
    assert visitor_ids == [("5.7",), ("x5",), ("GA1x2x5",), ("GA1.2.5",)]
    entries = evaluate_columns(
        spark,
        "list string",
        [(" a, b ,,a,\tc, ",), ("",)],
        text.split_distinct_entries("list"),
    )
    assert entries == [(["a", "b", "\tc"],), ([],)]
