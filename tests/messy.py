"""Synthetic low-cardinality raw tables that contain nulls, ties, duplicates and near matches.

All phone numbers, addresses and IDs are fictitious, and many are intentionally malformed.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import Tables

TENANTS = ["1", "12", "T3", "t3", ""]
LEDGERS = ["L1", "L12", "L2", "L3", "AGENCY", "", "L1,L2", "nowhere"]
CONTACTS = ["3", "23", "", "X1", "X12", *(f"C{number}" for number in range(40))]
BUYERS = ["Ann", "ann", "Bo"]
FORM_NAMES = ["Podium", "podium", "Contact"]
NUMBERS = [f"4000000{number:02}" for number in range(50)]
PHONE_FORMATS = [
    "0{}",
    "0{}",
    "61{}",
    "61{}",
    "+61{}",
    " +00{} ",
    "0{} / 0398765432",
    "0\t{}",
    "0\xa0{}",
    "0{}\n",
]
EDGE_CASE_PHONES = [
    "",
    "000",
    "n/a",
    "(03) 9123 4567",
    "613",
    "87654321",
    "6187654321",
    "０４００",
    "anonymous",
    "4" * 45,
]
EMAIL_FORMATS = ["{}@example.com"] * 4 + [
    " {}@example.com ",
    "{}@EXAMPLE.com",
    "{}@example.com\t",
    "é{}@example.com",
]
EDGE_CASE_EMAILS = [
    "",
    "  ",
    "none",
    "@",
    "😀@example.com",
    "😁@example.com",
    "É1@example.com",
    "\x0b1@example.com",
]
VISITORS = [
    "",
    "undefined",
    "robot",
    "robot",
    "robot",
    *(f"{number}.7" for number in range(25)),
]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "10", "10", "33.33", "250.5", "-40", "2299676.93")
]
DAYS = [
    date(2022, 5, 31) + timedelta(days)
    for days in (-95, -59, -1, 0, 1, 1, 2, 9, 30, 31, 61, 62, 90, 91, 92, 200)
]

# Boundary timestamps around local midnight, month end and a DST transition, and exactly one lookback window earlier.
_BASE_TIMES = [
    datetime(2022, 5, 31, 14),
    datetime(2022, 4, 2, 16),
    datetime(2022, 6, 9, 3),
    datetime(2022, 8, 1),
]
_TIME_OFFSETS = [
    timedelta(),
    timedelta.resolution,
    -timedelta.resolution,
    timedelta(minutes=-15),
    timedelta(hours=9),
]
LEAD_TIMES = [
    base_time + offset for base_time in _BASE_TIMES for offset in _TIME_OFFSETS
]
_SESSION_AGES = [
    timedelta(),
    timedelta(minutes=30),
    timedelta(hours=168),
    timedelta(hours=720),
    timedelta(days=-3),
]
SESSION_TIMES = [time - age for time in LEAD_TIMES for age in _SESSION_AGES]
SESSION_TIMES += [
    datetime.min,
    datetime(1969, 12, 31, 23),
    datetime(2011, 1, 1),
    datetime.max,
]

SOURCES = [
    "google",
    "Google",
    "google",
    "m.Facebook.com",
    "linkedin.com",
    "social",
    "lnkdXin",
    "(direct)",
    "街",
]
MEDIUMS = [
    "organic",
    "organic",
    "Organic",
    "cpc",
    "CPC",
    "ppc",
    "cpc\n",
    "social",
    "(none)",
    "banner",
    "email",
]
NETWORKS = ["Search", "Search", "Content"]


def generate_messy_tables(seed: int) -> Tables:
    """Generate all twelve raw tables from the given random seed."""
    rng = random.Random(seed)

    def sample_value(values: Sequence, nullable: bool) -> object:
        return None if nullable and rng.random() < 0.06 else rng.choice(values)

    def table(size: int, *columns: Sequence, required: int = 0) -> list[tuple]:
        rows = [
            tuple(
                sample_value(values, i >= required) for i, values in enumerate(columns)
            )
            for _ in range(size)
        ]
        rows += rng.choices(rows, k=size // 5)
        rng.shuffle(rows)
        return rows

    phones = [
        template.format(number) for template in PHONE_FORMATS for number in NUMBERS
    ] + EDGE_CASE_PHONES * 15
    sparse_phones = phones + [None] * 3 * len(phones)
    emails = [
        template.format(number) for template in EMAIL_FORMATS for number in range(60)
    ] + EDGE_CASE_EMAILS * 5
    cookies = [
        prefix + visitor
        for visitor in VISITORS
        for prefix in ("", "GA1.2.", "GA1.2.GA1.3.")
    ] + ["GA1x2x1.7"]
    lead_ids = [f"K{number}" for number in range(60)]
    ledger_lists = ["L1,L2", "L12", " L3 , L12,", "L2", "", None]
    ad_dates = [date(2022, 5, 20) + timedelta(days) for days in range(24)] + [
        date(2022, 8, 3)
    ]
    timestamps = [f"{day:%Y%m%d}0930" for day in ad_dates] + [
        "(other)",
        "202202301200",
        "2022061",
        "20220631",
        "20221003",
    ]
    return {
        "registry": table(
            9,
            TENANTS,
            ledger_lists,
            ledger_lists,
            ["W1", "W12, W2", "W3,W1", ""],
            ["111", "112", "", None],
            ["222", "223", "", None],
            ["333", "334", "", None],
            ["G1", "G2", "G3"],
            ["X1", "X12,C1", "23", ""],
        ),
        "contacts": table(220, LEDGERS, CONTACTS, emails),
        "contact_phones": table(
            260, LEDGERS, CONTACTS, phones, sparse_phones, phones, sparse_phones
        ),
        "invoices": table(
            1200,
            LEDGERS,
            CONTACTS,
            DAYS,
            ["Invoices"] * 4 + ["Credit Notes", "Bills", "invoices"],
            ["PAID", "PAID", "AUTHORISED", "", None, "DRAFT", "paid"],
            AMOUNTS,
            ["SEO-1", "SEO-1", "SEO-6", "SEO-10"],
        ),
        "uploaded_sales": table(
            160,
            CONTACTS,
            TENANTS,
            BUYERS,
            DAYS,
            AMOUNTS,
            phones,
            sparse_phones,
            sparse_phones,
            emails,
            emails,
        ),
        "web_forms": table(
            260, TENANTS, lead_ids, phones, emails, FORM_NAMES, cookies, LEAD_TIMES
        ),
        "phone_calls": table(
            200,
            lead_ids,
            ["W1", "W12", "W2", "W3", "W9", "", ", W"],
            phones,
            cookies,
            LEAD_TIMES,
        ),
        "ad_days": table(
            1200,
            [
                "search_final",
                "search_recent",
                "social_final",
                "social_recent",
                "social_recent",
                "search_other",
            ],
            ["111", "111", "112", "act_222", "act_222", "222", "act_2act_23", ""],
            ad_dates,
            ["SEARCH", "SEARCH", "DISPLAY", "SHOPPING", "VIDEO"],
            ["Brand", "Brand", "brand"],
            [1, 1, 1, 2, 10],
            [0, 3, 7],
            [0, 1, 1_500_000, 2_353_695_092],
            AMOUNTS,
            required=1,
        ),
        "pro_days": table(
            300,
            ["pro_final", "pro_recent", "pro_costs", "pro_costs", "pro_other"],
            ["urn:campaign:44", "urn:campaign:45", "4x4", "urn:campaign:"],
            [2022] * 12 + [20220000],
            [2, 6, 6, 6, 8, 13],
            [1, 2, 5, 31],
            [0, 3, 7],
            AMOUNTS,
            required=1,
        ),
        "pro_campaigns": table(
            8,
            ["44", "45", "", "044"],
            ["Hiring", "Local"],
            ["urn:account:333", "urn:account:334", "urn:account:"],
        ),
        "site_traffic": table(
            700,
            ["G1", "G2", "G3", "G9", ""],
            timestamps,
            SOURCES,
            MEDIUMS,
            NETWORKS,
            [0, 1, 5],
        ),
        "web_sessions": table(
            500,
            VISITORS[:-3],
            SESSION_TIMES,
            SOURCES,
            MEDIUMS,
            ["Direct", "Display", "Branded Paid Search", "Email"],
        ),
    }
