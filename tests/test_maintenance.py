"""Tests that an incremental refresh matches a full recompute, and that small loads recompute few rows."""

from __future__ import annotations

import re
from contextlib import nullcontext
from unittest import mock

import pytest

from spendtrace.operators import publishing
from spendtrace.operators.tenants import AccountBridge
from spendtrace.plans import maintenance
from spendtrace.plans.maintenance import open_report_table
from spendtrace.plans.report import channel_roi_refresh
from spendtrace.settings import DEFAULT_SETTINGS, Corrections, Settings
from spendtrace.sources import SourceError, Sources
from tests.messy import generate_messy_tables
from tests.support import (
    Stopped,
    assert_same_table,
    initial_plan,
    scratch_left,
    run_reference_sql,
    stopping_at_commit,
    write_part,
    write_tables,
    written_tables,
)

TABLES = generate_messy_tables(seed=1)
HELD_BACK_COUNTS = {name: len(rows) // 8 + 1 for name, rows in TABLES.items()}


class IncrementalLoadHarness:
    """Manages raw tables and their published report, holding back each table's first rows for later loads."""

    def __init__(self, spark, folder, settings):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.loads = 0
        self.data_dir = write_tables(
            folder / "raw",
            {name: rows[HELD_BACK_COUNTS[name] :] for name, rows in TABLES.items()},
        )
        self.report = open_report_table(spark, str(folder / "report"))

    def receive(self, *table_names, **rows_by_table):
        """Append the named tables' held-back rows and any given rows, and return a directory with only that load."""
        self.loads += 1
        for name, new_rows in (
            {name: TABLES[name][: HELD_BACK_COUNTS[name]] for name in table_names}
            | rows_by_table
        ).items():
            for subdir in ("raw", f"load-{self.loads}"):
                write_part(self.folder / subdir, name, new_rows, self.loads)
        return str(self.folder / f"load-{self.loads}")

    def refresh(self, load_dir=None):
        """Refresh the report and check it against the reference SQL.

        Return the set of change types and the number of conversion and monthly cost rows recomputed.
        """
        original_restatement = publishing.Restatement
        row_counts = []

        def counting_restatement(table, old_df, new_df):
            row_counts.append(new_df.count())
            return original_restatement(table, old_df, new_df)

        with (
            mock.patch.object(publishing, "Restatement", counting_restatement),
            scratch_left(self.spark) as remaining_scratch,
        ):
            options = {"folder": str(self.folder / "report"), "load_dir": load_dir}
            changes_df = channel_roi_refresh(
                self.spark, self.data_dir, self.settings, **options
            )
        assert_same_table(self.report.read(), self.expected())
        assert remaining_scratch == ["report-changes"]
        return {row.change for row in changes_df.collect()}, sum(row_counts)

    def expected(self):
        return run_reference_sql(
            self.data_dir, "channel_roi_backfill", self.settings.corrections
        )


@pytest.fixture(scope="module")
def agency(spark, tmp_path_factory):
    harness = IncrementalLoadHarness(
        spark, tmp_path_factory.mktemp("agency"), DEFAULT_SETTINGS
    )
    harness.refresh()
    return harness


@pytest.mark.parametrize(
    "names",
    [
        ("web_forms", "phone_calls", "pro_campaigns"),
        ("contacts", "contact_phones", "uploaded_sales", "ad_days"),
        ("invoices",),
        ("web_sessions", "site_traffic", "pro_days"),
        ("registry",),
    ],
)
def test_each_source_load_propagates_downstream(agency, names):
    change_types, _ = agency.refresh(agency.receive(*names))
    assert change_types != {"same"}


def test_small_load_recomputes_few_rows_and_is_idempotent(agency):
    conversions = run_reference_sql(
        agency.data_dir, "attributed_conversions"
    ).to_pylist()
    ledger_conversion = next(
        row for row in conversions if row["path"] == "ledger" and row["revenue"]
    )
    load_dir = agency.receive(
        invoices=[
            (
                "nowhere",
                ledger_conversion["entity_id"],
                None,
                "Invoices",
                "PAID",
                7,
                None,
            )
        ]
    )

    change_types, recomputed_count = agency.refresh(load_dir)
    version = agency.report.version()
    assert (
        change_types == {"same", "update"}
        and 0 < recomputed_count <= 5 < len(conversions) / 10
    )
    assert (
        agency.refresh(load_dir)[0] == {"same"} and agency.report.version() == version
    )


def test_interrupted_refresh_keeps_previous_report_and_next_refresh_recovers(agency):
    previous_report = agency.expected()
    interrupted_load_dir = agency.receive(invoices=TABLES["invoices"][-200:])
    with stopping_at_commit(2), pytest.raises(Stopped):
        agency.refresh(interrupted_load_dir)
    assert_same_table(agency.report.read(), previous_report)
    assert "update" in agency.refresh(agency.receive(web_sessions=[]))[0]


def test_in_place_registry_edit_restates_only_affected_tenants(agency):
    registry = TABLES["registry"][HELD_BACK_COUNTS["registry"] :]
    costs = run_reference_sql(agency.data_dir, "monthly_channel_costs").drop_null()
    old_tenant = next(
        tenant for tenant, *_ in registry if tenant in costs["tenant_id"].to_pylist()
    )
    updated_registry = [
        ("successor" if tenant == old_tenant else tenant, *accounts)
        for tenant, *accounts in registry
    ]
    write_part(agency.folder / "raw", "registry", updated_registry)

    with mock.patch.object(
        publishing, "Restatement", side_effect=publishing.Restatement
    ) as restatement_spy:
        with mock.patch.object(maintenance, "scratch_scope", nullcontext):
            load = Sources.from_load(agency.spark, agency.receive(web_sessions=[]))
            report = maintenance.IncrementalReport(
                agency.spark, str(agency.folder / "report")
            )
            changes_df = report.refresh(
                Sources.from_parquet(agency.spark, agency.data_dir), load
            )
    assert_same_table(agency.report.read(), agency.expected())
    assert (
        old_tenant
        in {row.tenant_id for row in changes_df.collect() if row.change != "same"}
        <= {old_tenant, "successor"}
    )
    [recomputed_costs_df] = (
        call.args[2]
        for call in restatement_spy.call_args_list
        if call.args[0] is report.costs
    )
    assert (
        "successor"
        in {row.tenant_id for row in recomputed_costs_df.collect()}
        <= {old_tenant, "successor"}
    )

    version = report.listings.version()
    assert (
        agency.refresh(agency.receive(web_sessions=[])) == ({"same"}, 0)
        and report.listings.version() == version
    )


def test_changed_settings_invalidate_stored_tables(spark, tmp_path):
    harness = IncrementalLoadHarness(spark, tmp_path, DEFAULT_SETTINGS)
    harness.report.replace(harness.report.read())
    harness.refresh()
    harness.settings = Settings(corrections=Corrections.all())
    assert "update" in harness.refresh(harness.receive(web_sessions=[]))[0]
    assert "update" in harness.refresh(harness.receive(*TABLES))[0]


def test_two_loads_with_nulls_and_duplicates_compute_shared_steps_once(
    spark, messy_dir, tmp_path
):
    with (
        mock.patch.object(
            AccountBridge, "of", side_effect=AccountBridge.of
        ) as bridge_spy,
        mock.patch.object(
            publishing, "Restatement", side_effect=publishing.Restatement
        ) as restatement_spy,
        mock.patch.object(maintenance, "scratch_scope", nullcontext),
        written_tables() as written_dfs,
    ):
        changes_df = channel_roi_refresh(spark, messy_dir, folder=str(tmp_path))
    assert_same_table(changes_df, run_reference_sql(messy_dir, "channel_roi_refresh"))
    assert bridge_spy.call_count == 1
    assert (
        restatement_spy.call_count == 2
    ), "only the second load has stored conversions and costs to be compared with"
    assert (
        sum(
            any("changed_visitors" in path for path in df.inputFiles())
            for df in written_dfs
        )
        == 1
    )


def test_shared_bridge_join_prunes_partitions_by_account_kind(spark, messy_dir):
    sources = Sources.from_parquet(spark, messy_dir)
    expected = (
        AccountBridge.of(sources["registry"], DEFAULT_SETTINGS)
        .attach(sources["phone_calls"], "call")
        .toArrow()
    )
    with (
        scratch_left(spark) as remaining_scratch,
        maintenance.shared_bridge(sources, DEFAULT_SETTINGS) as bridge,
    ):
        calls_df = bridge.attach(sources["phone_calls"], "call")
        assert re.search(
            r"PartitionFilters: \[[^]]*kind#\d+ = call", initial_plan(calls_df)
        )
        assert_same_table(calls_df, expected)
    assert remaining_scratch == []


def test_empty_tables_publish_no_report_and_next_run_processes_both_loads(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "raw", {})
    report_dir = str(tmp_path / "report")
    assert channel_roi_refresh(spark, data_dir, folder=report_dir).isEmpty()
    write_tables(tmp_path / "raw", TABLES)
    assert_same_table(
        channel_roi_refresh(spark, data_dir, folder=report_dir),
        run_reference_sql(data_dir, "channel_roi_refresh"),
    )
    assert_same_table(
        open_report_table(spark, report_dir).read(),
        run_reference_sql(data_dir, "channel_roi_backfill"),
    )


def test_missing_load_directory_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="no load"):
        Sources.from_load(spark, str(tmp_path / "misspelled"))
