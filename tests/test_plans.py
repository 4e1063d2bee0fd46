"""Check the physical plan properties that the jobs need in order to scale to large tables."""

from __future__ import annotations

import re
import subprocess
import sys
from datetime import datetime

import pytest
from pyspark import cloudpickle

from spendtrace.functions.dates import micros
from spendtrace.jobs import discover_jobs
from spendtrace.operators.touches import prior_touch
from spendtrace.plans.flow import Flow
from spendtrace.session import clone_session
from spendtrace.settings import DEFAULT_SETTINGS
from spendtrace.sources.schemas import SCHEMAS
from tests.support import (
    assert_rows,
    executed_nodes,
    initial_plan,
    shuffled_rows,
    write_tables,
    written_tables,
)


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return session


def get_full_plan(session, data_dir, job="channel_roi_report"):
    """Return the job's executed plan nodes, including those of its materialized intermediate tables."""
    with written_tables() as written_dfs:
        result_df = discover_jobs()[job](session, data_dir)
    return "\n".join(map(executed_nodes, (*written_dfs, result_df)))


@pytest.fixture(scope="module")
def report_plan(verbose, messy_dir):
    return get_full_plan(verbose, messy_dir)


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_report_has_only_equi_joins_and_no_python_udfs(report_plan):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas|InArrow", report_plan
    )


def test_report_month_filter_is_pushed_down_to_cost_scans(report_plan):
    assert all(
        "GreaterThanOrEqual(ad_date,2022-06-01)" in scan
        for scan in find_file_scans(report_plan, "ad_days")
    )
    [traffic_scan], [pro_scan] = find_file_scans(
        report_plan, "site_traffic"
    ), find_file_scans(report_plan, "pro_days")
    assert (
        "StringStartsWith(minute_stamp,202206)" in traffic_scan
        and "EqualTo(start_month,6)" in pro_scan
    )


@pytest.fixture(scope="module")
def shuffled_report(verbose, messy_dir):
    """Return the report's plan with automatic broadcast joins disabled."""
    return get_full_plan(
        clone_session(verbose, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        messy_dir,
    )


def test_report_scans_invoices_and_ad_days_twice_and_other_tables_once(shuffled_report):
    scan_counts = {
        table: len(find_file_scans(shuffled_report, table)) for table in SCHEMAS
    }
    assert scan_counts == dict.fromkeys(SCHEMAS, 1) | {"invoices": 2, "ad_days": 2}
    assert (
        sum(
            "EqualTo(ledger_id,AGENCY)" not in scan
            for scan in find_file_scans(shuffled_report, "invoices")
        )
        == 1
    )


def test_report_stays_within_shuffle_budget(report_plan, shuffled_report):
    shuffle_counts = [
        len(re.findall(r"^Exchange", plan, re.MULTILINE))
        for plan in (report_plan, shuffled_report)
    ]
    assert shuffle_counts[0] <= 21 and shuffle_counts[1] <= 48, shuffle_counts


@pytest.mark.parametrize("own_ledgers_only", [False, True])
def test_bucketing_avoids_shuffles_for_ledger_buyers_and_contact_values(
    spark, messy_dir, own_ledgers_only
):
    flow = Flow.open(
        spark, messy_dir, DEFAULT_SETTINGS.corrected(own_ledgers_only=own_ledgers_only)
    )
    for df in (flow.ledger_buyers, flow.contact_values):
        plan = executed_nodes(df)
        assert "revenue" in df.columns and plan.count("Bucketed: true") == 1
        assert not re.search("^Exchange", plan, re.MULTILINE)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("spendtrace")
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_last_touch_filters_non_converting_visitors_before_shuffle(
    spark, tmp_path, broadcast_limit
):
    visits = [
        (str(visitor), datetime(2022, 6, 1), "google", "organic", None)
        for visitor in range(30_000)
    ]
    session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    flow = Flow.open(session, write_tables(tmp_path, {"web_sessions": visits}))
    with written_tables() as written_dfs:
        attributed_df = flow.with_last_touch(
            session.range(-1, 100).selectExpr("string(id) AS client_id")
        )
    assert_rows(
        attributed_df,
        [("-1", None), *((str(visitor), "SEO") for visitor in range(100))],
    )
    assert sum(map(shuffled_rows, (*written_dfs, attributed_df))) < 1000
    assert ("might_contain" in executed_nodes(written_dfs[-1])) == (
        broadcast_limit == "-1"
    )


def test_last_touch_uses_partial_aggregation_without_sort_or_window(spark, messy_dir):
    plan = initial_plan(discover_jobs()["visitor_last_touch"](spark, messy_dir))
    assert "partial_min" in plan and not re.search("Sort|Window", plan)


def test_timeline_branches_share_one_sessions_scan(verbose, messy_dir):
    plan = get_full_plan(verbose, messy_dir, "multi_touch_attribution")
    assert len(find_file_scans(plan, "web_sessions")) == 1
    assert len(re.findall(r"^FileScan .*/touch-points-", plan, re.MULTILINE)) == 1
    assert (
        len(re.findall(r"^Sort \[client_id.*, slice.*, instant", plan, re.MULTILINE))
        == 2
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_prior_touch_filters_visitors_without_leads_before_shuffle(
    spark, tmp_path, broadcast_limit
):
    visits = [
        (str(visitor), datetime(2022, 6, 1), "google", "organic", None)
        for visitor in range(30_000)
    ]
    session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    sessions_df = Flow.open(
        session, write_tables(tmp_path, {"web_sessions": visits})
    ).sources["web_sessions"]
    leads_df = session.range(-1, 100).selectExpr(
        "string(id) AS client_id", "TIMESTAMP_NTZ '2022-06-02' AS lead_utc"
    )
    with written_tables() as written_dfs:
        attributed_df = prior_touch(
            leads_df, sessions_df, DEFAULT_SETTINGS.last_touch_rules
        ).select("client_id", "prior_touch")
    assert_rows(
        attributed_df,
        [("-1", None), *((str(visitor), "SEO") for visitor in range(100))],
    )
    assert sum(map(shuffled_rows, (*written_dfs, attributed_df))) < 2000
    assert ("might_contain" in executed_nodes(written_dfs[-1])) == (
        broadcast_limit == "-1"
    )


def test_helpers_unpickle_on_worker_without_package_installed():
    worker_script = "import datetime, pickle, sys; sys.modules['spendtrace'] = None; "
    worker_script += (
        "print(pickle.load(sys.stdin.buffer)(datetime.timedelta(seconds=1)))"
    )
    process = subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(micros),
        capture_output=True,
    )
    assert process.stdout.strip() == b"1000000"
