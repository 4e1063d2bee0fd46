"""Tests for probabilistic record linkage between buyers and leads. All personal data is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from spendtrace.models import linkage
from spendtrace.operators import similarity
from spendtrace.plans.predictions import probabilistic_lead_linkage
from tests.support import (
    assert_rows,
    shuffled_rows,
    run_reference_sql,
    to_tuples,
    write_tables,
    written_tables,
)

SALE_DATE = date(2022, 6, 20)


def make_form_row(lead_id, phone, email, days_before):
    return (
        "T",
        lead_id,
        phone,
        email,
        "Contact",
        None,
        datetime(2022, 6, 20) - timedelta(days_before),
    )


def make_sale_row(sale_id, phone, email, sale_date=SALE_DATE):
    return sale_id, "T", None, sale_date, Decimal(1), phone, None, None, email, None


def format_with_brackets(phone):
    """Bracket the area code to prevent an exact match: the report truncates a sale's phone key at the bracket."""
    return f"({phone[:2]}) {phone[2:]}"


@pytest.fixture(scope="module")
def links(spark, tmp_path_factory):
    rng, forms, sales = random.Random(1), [], []
    for person_id in range(400):
        phone, name = f"04{rng.randrange(10**8):08}", "".join(
            rng.choices("abcdefgh", k=10)
        )
        days_before = rng.randrange(-99, 99)
        forms.append(
            make_form_row(f"F{person_id}", phone, f"{name}@example.com", days_before)
        )
        if person_id < 200:
            sales.append(
                make_sale_row(
                    f"S{person_id}",
                    phone,
                    f"{name}@example.com",
                    SALE_DATE + timedelta(5 - days_before),
                )
            )
    forms += [
        make_form_row(f"keen {n}", "0411223344", "keen@example.com", 20 - n)
        for n in range(12)
    ]
    forms += [make_form_row("rough", "0422334455", "flatmate@example.com", 30)]
    forms += [make_form_row("better", "0422334455", "pat@example.com", 3)]
    forms += [make_form_row("afterwards", "0433445566", "late@example.com", -1)]
    forms += [make_form_row("exact but late", "0444556677", "Twice@example.com", -9)]
    forms += [make_form_row("loose but early", "0444556677", "twice@example.com", 9)]
    forms += [
        make_form_row(f"desk {n}", "0391234567", f"clerk{n * 7919}@example.org", 5)
        for n in range(30)
    ]
    forms += [
        make_form_row(f"agent {n}", f"03{n * 7919 + 10**7}", "clerk0@example.org", 5)
        for n in range(5)
    ]
    forms += [
        make_form_row(name, f"045566778{n}", f"{name}@example.com", 4)
        for n, name in enumerate(("customer", "prospect"))
    ]
    sales += [
        make_sale_row("keen", format_with_brackets("0411223344"), "KEEN@example.com"),
        make_sale_row("pat", format_with_brackets("0422334455"), "PAT@example.com"),
        make_sale_row("late", format_with_brackets("0433445566"), "LATE@example.com"),
        make_sale_row("twice", format_with_brackets("0444556677"), "Twice@example.com"),
        make_sale_row("switchboard", format_with_brackets("0391234567"), None),
        make_sale_row(
            "both shared", format_with_brackets("0391234567"), "CLERK0@example.org"
        ),
    ]
    tables = {
        "registry": [("T", "L", *[None] * 7)],
        "contacts": [
            ("L", name, f"{name.upper()}@example.com")
            for name in ("customer", "prospect")
        ],
        "invoices": [
            ("L", "customer", SALE_DATE, "Invoices", "PAID", Decimal(1), None)
        ],
        "web_forms": forms,
        "uploaded_sales": sales,
    }
    links_df = probabilistic_lead_linkage(
        spark, write_tables(tmp_path_factory.mktemp("linkage"), tables)
    )
    return {link.entity_id: link for link in links_df.collect()}


def test_repeat_enquiries_do_not_lower_match_probability(links):
    assert links["keen"].lead_id == "keen 0" and links["keen"].probability > 0.99


def test_prefers_later_lead_with_stronger_match(links):
    assert links["pat"].lead_id == "better"


def test_lead_after_sale_is_neither_linked_nor_an_exact_match(links):
    assert links["late"].lead_id is None and links["twice"].lead_id == "loose but early"


def test_contact_uses_first_invoice_date_and_is_excluded_without_invoice(links):
    assert (
        links["customer"][3:6] == (SALE_DATE, "form", "customer")
        and "prospect" not in links
    )


def test_shared_phone_number_links_only_when_email_also_matches(links):
    assert (
        links["switchboard"][4:] == (None, None, None)
        and links["both shared"].lead_id == "desk 0"
    )


@pytest.mark.parametrize("dataset", ["messy", "sf0.1"])
def test_linkage_precision_and_recall_against_reference_candidates(
    spark, messy_dir, sample_dir, dataset
):
    data_dir = messy_dir if dataset == "messy" else sample_dir(dataset)
    actual = to_tuples(probabilistic_lead_linkage(spark, data_dir))
    candidates = to_tuples(run_reference_sql(data_dir, "linkage_candidates"))
    assert sorted(row[:3] for row in actual) == sorted({row[:3] for row in candidates})
    assert {row[:4] for row in actual} == {row[:4] for row in candidates}
    assert all(
        row[4:] == (None, None, None) or None not in row and 0.5 <= row[6] <= 1
        for row in actual
    )
    if dataset == "messy":
        return

    predicted_links = {row[:6] for row in actual if row[4]}
    true_positives = {
        row[:4] for row in candidates if (*row[:4], *row[5:7]) in predicted_links
    }
    equal_matches = {row[:4] for row in candidates if row[7] and not row[4]}
    fuzzy_matches = {
        row[:4] for row in candidates if row[5] and not row[4]
    } - equal_matches
    assert min(len(equal_matches), len(fuzzy_matches)) >= 100
    metrics = (
        len(true_positives) / len(predicted_links),
        len(equal_matches & true_positives) / len(equal_matches),
        len(fuzzy_matches & true_positives) / len(fuzzy_matches),
    )
    assert metrics[0] > 0.9 and metrics[1] > 0.95 and metrics[2] > 0.8, (
        metrics,
        len(equal_matches),
        len(fuzzy_matches),
    )


def create_email_keys_df(spark, lead_keys, buyer_keys):
    rows = [
        ("T", "email", key, record_type)
        for record_type, keys in (("form", lead_keys), ("sale", buyer_keys))
        for key in keys
    ]
    return spark.createDataFrame(
        rows, "tenant_id string, key_type string, match_key string, record_type string"
    )


def test_finds_typos_without_shuffling_a_row_per_character(spark):
    rng = random.Random(2)
    emails = [
        "".join(rng.choices("abcdefgh", k=18)) + "@example.com" for _ in range(300)
    ]
    mistyped_emails = [
        email[: n % 30] + "z" + email[n % 30 + 1 :] for n, email in enumerate(emails)
    ]
    with written_tables() as written_dfs:
        matches_df = similarity.find_mistyped_keys(
            create_email_keys_df(spark, mistyped_emails, emails)
        ).select("lead_key", "buyer_key")
    assert_rows(matches_df, zip(mistyped_emails, emails))
    assert sum(map(shuffled_rows, (*written_dfs, matches_df))) < 10 * (
        len(emails) + len(mistyped_emails)
    )


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_finds_all_typos_regardless_of_block_size_threshold(spark, monkeypatch, crowd):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    buyer_keys = {"abcdefghijkl"[:length] for length in (0, 2, 7, 8, 9, 12)} | {
        "a" * 9,
        "abcdefghzz",
        "abcdefghéé",
    }
    splits = [
        (key[:pos], key[pos + num_deleted :])
        for key in buyer_keys
        for pos in range(len(key) + 1)
        for num_deleted in (0, 1, 2)
    ]
    keys_df = create_email_keys_df(
        spark,
        {
            prefix + inserted + suffix
            for prefix, suffix in splits
            for inserted in ("", "x")
        }
        - buyer_keys,
        buyer_keys,
    )
    leads_df, sales_df = (
        keys_df.filter(keys_df.record_type == record_type)
        .select("match_key")
        .toDF(record_type)
        for record_type in ("form", "sale")
    )
    expected = to_tuples(
        leads_df.crossJoin(sales_df.coalesce(1)).filter("levenshtein(form, sale) = 1")
    )
    assert_rows(
        similarity.find_mistyped_keys(keys_df).select("lead_key", "buyer_key"), expected
    )


def test_candidate_pairs_are_independent_of_hot_key_threshold(spark, monkeypatch):
    rng = random.Random(4)
    phones = [f"04{rng.randrange(10**8):08}" for _ in range(25)]
    emails = [
        f"{name * 6}@{host}.example"
        for name in "abcdefghijkl"
        for host in ("north", "south")
    ]
    senders = {
        (rng.choice([*phones, None]), rng.choice([*emails, None])) for _ in range(70)
    }
    enquiries_df = spark.createDataFrame(
        [(sender, "T", None) for sender in senders],
        "sender struct<phone: string, email: string>, tenant_id string, previous_day date",
    )
    values_by_type = {"phone": phones, "email": emails}
    buyer_values_df = spark.createDataFrame(
        [
            (
                str(buyer_id),
                "T",
                "upload",
                key_type,
                rng.choice(values_by_type[key_type]),
            )
            for buyer_id in range(90)
            for key_type in values_by_type
        ],
        "entity_id string, tenant_id string, path string, key_type string, value string",
    )

    def generate_pairs():
        return (
            linkage._generate_candidate_pairs(buyer_values_df, enquiries_df, 0.5)
            .select("*", "sender.*")
            .drop("sender")
        )

    expected = to_tuples(generate_pairs())
    monkeypatch.setattr(linkage, "GATHERED_HOLDERS", 5)
    assert len(expected) > 90
    assert_rows(generate_pairs(), expected)
