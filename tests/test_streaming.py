"""Test that streaming jobs match the batch result despite incremental input, out-of-order rows and crashes."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from spendtrace.settings import DEFAULT_SETTINGS
from spendtrace.sources.tables import VersionedTable
from spendtrace.streaming.ad_costs import LiveAdCosts
from spendtrace.streaming.leads import LiveLeads, LiveUploadConversions
from spendtrace.streaming.totals import LiveContactRevenue, LiveTraffic
from spendtrace.streaming.visitors import LiveFormSessions, LiveJourneys, LiveLastTouch
from tests.messy import generate_messy_tables
from tests.support import (
    assert_rows,
    assert_same_table,
    initial_plan,
    run_reference_sql,
    stopping_at_commit,
    to_tuples,
    write_part,
    write_tables,
    written_tables,
)

# Name of the reference SQL query for each streaming job.
STREAM_JOB_NAMES = {
    LiveLeads: "stream_lead_intake",
    LiveUploadConversions: "stream_upload_conversions",
    LiveTraffic: "stream_daily_traffic",
    LiveContactRevenue: "stream_contact_revenue",
    LiveAdCosts: "stream_ad_costs",
    LiveLastTouch: "stream_visitor_last_touch",
    LiveFormSessions: "stream_form_sessions",
    LiveJourneys: "stream_visitor_journeys",
}


@pytest.mark.parametrize("job", STREAM_JOB_NAMES)
def test_stream_recovers_from_crashes_before_and_after_commit(spark, tmp_path, job):
    tables = generate_messy_tables(seed=1)
    raw_dir = tmp_path / "raw"
    data_dir = write_tables(
        raw_dir, {**tables, **{name: tables[name][0::3] for name in job.inputs}}
    )

    def restart():
        return job(spark, data_dir, folder=str(tmp_path / "live")).catch_up(
            batch_bytes=1
        )

    restart()
    for name in job.inputs:
        write_part(raw_dir, name, tables[name][1::3], part=1)
        write_part(raw_dir, name, tables[name][2::3], part=2)
    with stopping_at_commit(1), pytest.raises(StreamingQueryException, match="Stopped"):
        restart()
    with stopping_at_commit(1, after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        restart()

    assert_same_table(restart(), run_reference_sql(data_dir, STREAM_JOB_NAMES[job]))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    invoices = generate_messy_tables(seed=2)["invoices"]
    data_dir = write_tables(tmp_path, {"invoices": invoices[:500]})
    stream = LiveContactRevenue(spark, data_dir)
    query = stream.start(every="1 second")
    try:
        query.processAllAvailable()
        write_part(tmp_path, "invoices", invoices[500:], part=1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_table(
        stream.read(), run_reference_sql(data_dir, "stream_contact_revenue")
    )


@pytest.mark.parametrize("job", [LiveUploadConversions, LiveFormSessions, LiveJourneys])
def test_incremental_batch_after_backfill_processes_only_affected_keys(
    spark, tmp_path, job
):
    tables = generate_messy_tables(seed=1)
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "live")
    data_dir = write_tables(
        raw_dir, {**tables, **{name: tables[name][3:] for name in job.inputs}}
    )
    backfill = job(spark, data_dir, folder=output_dir)
    backfill.catch_up()
    for name in job.inputs:
        write_part(raw_dir, name, tables[name][:3], part=1)

    stream = job(spark, data_dir, folder=output_dir)
    with mock.patch.object(
        VersionedTable,
        "read",
        side_effect=AssertionError("a batch read the stored table"),
    ):
        stream.start().awaitTermination()

    def count_processed_rows(run):
        batches = [batch for query in run.queries for batch in query.recentProgress]
        num_state_updates = sum(
            state.numRowsUpdated for batch in batches for state in batch.stateOperators
        )
        return num_state_updates + sum(batch.numInputRows for batch in batches)

    assert 0 < count_processed_rows(stream) < count_processed_rows(backfill) / 20
    stream.compact()
    assert len(stream.table.version().layers) == 1
    assert_same_table(stream.read(), run_reference_sql(data_dir, STREAM_JOB_NAMES[job]))


def test_earlier_lead_on_hot_key_reprocesses_only_sales_attributed_to_it(
    spark, tmp_path
):
    # Use a fictitious placeholder phone number as the hot key, with 30 sales per day for 100 days.
    phone = "0400000000"
    start_time = datetime(2022, 1, 1)
    raw_dir = tmp_path / "raw"
    sale_dates = [start_time.date() + timedelta(i // 30) for i in range(3000)]
    sales = [
        (f"S{i}", "T", None, day, None, phone, *[None] * 4)
        for i, day in enumerate(sale_dates)
    ]
    data_dir = write_tables(raw_dir, {"uploaded_sales": sales})
    for part, day in enumerate((98, 95), 1):
        write_part(
            raw_dir,
            "web_forms",
            [("T", "F", phone, None, None, None, start_time + timedelta(day))],
            part,
        )
        stream = LiveUploadConversions(spark, data_dir, folder=str(tmp_path / "live"))
        result_df = stream.catch_up()
    assert_same_table(
        result_df, run_reference_sql(data_dir, "stream_upload_conversions")
    )
    assert result_df.count() == 5 * 30

    with redirect_stdout(io.StringIO()) as explain_output:
        stream.queries[-1].explain()
    sales_join_keys, index_join_keys = re.findall(
        r"StreamingSymmetricHashJoin \[(.*?)\]", explain_output.getvalue()
    )
    assert "sale_date" in sales_join_keys and "sale_date" not in index_join_keys
    batches = stream.queries[-1].recentProgress
    assert (
        sum(state.numRowsUpdated for batch in batches for state in batch.stateOperators)
        <= 5 * 30
    )


def test_first_lead_is_emitted_once_and_shuffled_only_for_join(spark, tmp_path):
    # Phone numbers and visitor IDs are fictitious. One email field holds a phone key, which must not match as a phone.
    phone = "0400000000"
    noon = datetime(2022, 1, 1, 12)
    raw_dir = tmp_path / "raw"
    sale_date = noon.date() + timedelta(9)
    sales = [
        (sale_id, "T", None, sale_date, None, phone, *[None] * 4)
        for sale_id in ("S", "S", None)
    ]
    sales += [
        ("undated", "T", None, None, None, phone, *[None] * 4),
        ("keyless", "T", None, sale_date, *[None] * 6),
    ]
    sales += [("misfiled", "T", None, sale_date, *[None] * 4, "61400000000", None)]
    data_dir = write_tables(raw_dir, {"uploaded_sales": sales})
    stream = LiveUploadConversions(spark, data_dir, folder=str(tmp_path / "live"))

    def form(visitor_id=None, submitted_at=noon, name=None, tenant="T"):
        return tenant, "F", phone, None, name, visitor_id, submitted_at

    ignored_forms = [
        form(),
        form("1.1", noon + timedelta(1)),
        form("1.1", None),
        form("1.1", tenant=None),
    ]
    tied_forms = [form("1.1"), form("2.2", name=DEFAULT_SETTINGS.chat_form)]
    for part, (forms, expected_count) in enumerate(
        [([form()], 1), (ignored_forms, 1), (tied_forms, 2)], 1
    ):
        write_part(raw_dir, "web_forms", forms, part)
        assert_same_table(
            stream.catch_up(), run_reference_sql(data_dir, "stream_upload_conversions")
        )
        first_leads_df = spark.read.parquet(f"{stream.folder}/relay")
        assert first_leads_df.count() == expected_count

    # After a failure, the first stage may re-emit the same first leads.
    first_leads_df.write.parquet(f"{stream.folder}/relay", "append")
    assert_same_table(
        stream.catch_up(), run_reference_sql(data_dir, "stream_upload_conversions")
    )
    assert stream.read().count() == 2
    operator_names = [
        state.operatorName for state in stream.queries[-1].lastProgress.stateOperators
    ]
    assert sorted(operator_names) == [
        "dedupe",
        "symmetricHashJoin",
        "symmetricHashJoin",
    ]


def test_journeys_are_merged_without_shuffle(spark, messy_dir):
    with written_tables() as written_dfs:
        result_df = LiveJourneys(spark, messy_dir).catch_up()
    assert_same_table(
        result_df, run_reference_sql(messy_dir, "stream_visitor_journeys")
    )
    [plan] = (initial_plan(df) for df in written_dfs if "batch_id" in df.columns)
    assert "Exchange" not in plan and plan.count("Sort [") <= 2


def test_journeys_count_late_duplicate_and_incomplete_sessions_once(spark, tmp_path):
    # Weekly windows start on Thursdays at midnight, so all offsets below 168 hours update the same window.
    thursday = datetime(2022, 1, 6)
    raw_dir = tmp_path / "raw"
    data_dir = write_tables(raw_dir, {})
    stream = LiveJourneys(spark, data_dir, folder=str(tmp_path / "live"))
    assert stream.catch_up().isEmpty()
    for part, hour_offsets in enumerate([(50, 50, 300), (50, 60), (10, 150)], 1):
        times = [None, *(thursday + timedelta(hours=offset) for offset in hour_offsets)]
        sessions = [
            (visitor_id, time, None, None, "Direct")
            for visitor_id in ("V", "", None)
            for time in times
        ]
        write_part(raw_dir, "web_sessions", sessions, part)
        assert_same_table(
            stream.catch_up(), run_reference_sql(data_dir, "stream_visitor_journeys")
        )
    assert_rows(stream.read().select("client_id", "touches"), [("V", 5), ("", 5)])


@pytest.mark.parametrize("arrivals", [("recent", "final"), ("final", "recent")])
def test_final_feed_supersedes_recent_feed_in_either_arrival_order(
    spark, tmp_path, arrivals
):
    tables = generate_messy_tables(seed=1)
    settings = DEFAULT_SETTINGS.corrected(prefer_final_feed=True)
    data_dir = write_tables(tmp_path / "raw", {**tables, "ad_days": []})
    key_snapshots = []
    stream = LiveAdCosts(spark, data_dir, settings, str(tmp_path / "live"))
    for part, feed in enumerate(arrivals, 1):
        write_part(
            tmp_path / "raw",
            "ad_days",
            [row for row in tables["ad_days"] if row[0].endswith(feed)],
            part,
        )
        expected = run_reference_sql(data_dir, "stream_ad_costs", settings.corrections)
        assert_same_table(stream.catch_up(), expected)
        key_snapshots.append(set(to_tuples(expected.select(stream.key))))
    assert bool(key_snapshots[0] - key_snapshots[1]) == (
        arrivals[0] == "recent"
    ), "only stored rows of recent readings can vanish"
    assert_same_table(expected, run_reference_sql(data_dir, "stream_settled_ad_costs"))
    stream.compact()
    assert stream.table.read().count() == expected.num_rows
