"""Tests for the account bridge (against a brute-force registry search) and for bucketing ledgers by contact."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendtrace.operators import ledger
from spendtrace.operators.tenants import ANCHOR_WIDTHS, AccountBridge
from spendtrace.plans.flow import Flow
from spendtrace.settings import DEFAULT_SETTINGS
from tests.support import assert_rows, to_tuples, write_tables

TENANT_ID_STRATEGY = st.sampled_from(["T1", "T2", None])
ACCOUNT_LIST_STRATEGY = (
    st.none()
    | st.text("112,é😀", max_size=3)
    | st.text("112, é😀", min_size=7, max_size=14)
)


def build_call_bridge(spark, registry, whole_ids=False):
    registry_df = spark.createDataFrame(
        registry, "tenant_id string, call_accounts string"
    ).coalesce(1)
    return AccountBridge.of(
        registry_df, DEFAULT_SETTINGS.corrected(whole_account_ids=whole_ids), ["call"]
    )


def contains_account(id_list, account, whole_ids):
    if id_list is None or account is None:
        return False
    return (
        account in {entry.strip(" ") for entry in id_list.split(",")} - {""}
        if whole_ids
        else account in id_list
    )


@given(
    st.lists(st.tuples(TENANT_ID_STRATEGY, ACCOUNT_LIST_STRATEGY), min_size=10),
    st.booleans(),
)
def test_bridge_matches_brute_force_search(spark, registry, whole_ids):
    id_lists = [id_list or "" for _, id_list in registry]
    substrings = {
        id_list[start:end]
        for id_list in id_lists
        for end in range(15)
        for start in range(end + 1)
    }
    accounts = [None, *substrings, *(f"2{substring}" for substring in substrings)]
    calls_df = spark.createDataFrame(
        [(account,) for account in accounts], "account string"
    ).coalesce(1)
    rows_per_tenant = Counter(tenant for tenant, _ in registry)
    expected = [
        (account, tenant, copies, id_list, rows_per_tenant[tenant])
        for (tenant, id_list), copies in Counter(registry).items()
        for account in accounts
        if contains_account(id_list, account, whole_ids)
    ]
    bridge = build_call_bridge(spark, registry, whole_ids)
    assert_rows(
        bridge.attach(calls_df, "call", "account", "listing", "registry_rows"), expected
    )


def test_index_size_is_linear_in_account_list_length(spark):
    id_list = ",".join(uuid.uuid5(uuid.NAMESPACE_OID, str(i)).hex for i in range(60))
    assert build_call_bridge(spark, [("T", id_list)]).table.count() < len(
        ANCHOR_WIDTHS
    ) * len(id_list)


def test_unindexed_account_kind_raises_error_instead_of_returning_no_rows(spark):
    with pytest.raises(ValueError, match="without ledger accounts"):
        build_call_bridge(spark, []).attach(spark.range(1), "ledger", "id")


@pytest.mark.parametrize("own_ledgers_only", [False, True])
def test_salting_skewed_contact_ids_preserves_results(
    spark, messy_dir, own_ledgers_only
):
    flow = Flow.open(
        spark, messy_dir, DEFAULT_SETTINGS.corrected(own_ledgers_only=own_ledgers_only)
    )
    salted_df = ledger.bucket_by_contact(
        flow.ledger_summary.drop("slice"), rows_per_slice=1
    )
    assert (
        salted_df.filter("key_type IS NOT NULL").select("slice").distinct().count() > 8
    )
    for transform in (ledger.customer_match_keys, ledger.contact_values):
        expected_df = transform(flow.ledger_summary, flow.bridge, flow.settings)
        assert_rows(
            transform(salted_df, flow.bridge, flow.settings), to_tuples(expected_df)
        )


def test_salts_contact_id_that_is_skewed_only_across_ledgers(spark, tmp_path):
    # Synthetic emails: 20 ledgers each hold 100 people under one contact ID; a second ID has only duplicate rows.
    skewed_contacts = [
        (f"L{i % 20}", "walk-in", f"{i}@example.com") for i in range(2000)
    ]
    duplicate_contacts = [("L0", "regular", "regular@example.com")] * 2000
    flow = Flow.open(
        spark,
        write_tables(tmp_path, {"contacts": skewed_contacts + duplicate_contacts}),
    )
    salted_df = ledger.bucket_by_contact(
        flow.ledger_summary.drop("slice"), rows_per_slice=200
    )
    slice_sizes = to_tuples(salted_df.groupBy("contact_id", "slice").count())
    assert Counter(contact_id for contact_id, _, _ in slice_sizes) == {
        "walk-in": 10,
        "regular": 1,
    }
    assert max(row_count for _, _, row_count in slice_sizes) < 300
