"""Check that published tables stay consistent through interrupted writes, reruns and restatements."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendtrace.operators import publishing
from spendtrace.operators.report import REPORT_SCHEMA
from spendtrace.plans.costs import campaign_day_table
from spendtrace.plans.report import channel_roi_refresh, open_report_table
from spendtrace.sources import Sources
from spendtrace.sources.tables import VersionedTable
from tests.support import (
    Stopped,
    assert_rows,
    assert_same_table,
    run_reference_sql,
    stopping_at_commit,
)


def make_report_row(month, revenue=10, last_touch=None, customers=1):
    return (
        date(2022, month, 1),
        "T",
        last_touch,
        "Phone",
        Decimal(revenue),
        1,
        None,
        None,
        1,
        customers,
    )


def report(spark, *rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def get_partition_files(table, month):
    return table.read([date(2022, month, 1).isoformat()]).inputFiles()


def test_backfill_resumes_without_exposing_partial_months(spark, tmp_path):
    rows = [make_report_row(month) for month in (1, 2, 3)]
    with stopping_at_commit(2), pytest.raises(Stopped):
        publishing.backfill(
            open_report_table(spark, str(tmp_path)),
            report(spark, *rows),
            months_per_commit=1,
        )
    table = open_report_table(spark, str(tmp_path))
    assert_rows(table.read(), rows[:1])
    january_files = get_partition_files(table, 1)

    publishing.backfill(table, report(spark, *rows))
    final_version = table.version()
    publishing.backfill(table, report(spark, *rows))

    assert_rows(table.read(), rows)
    assert (
        get_partition_files(table, 1) == january_files
        and table.version() == final_version
    )


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    table = open_report_table(spark, str(tmp_path))
    publishing.backfill(
        table, report(spark, make_report_row(1), make_report_row(2), make_report_row(3))
    )
    january_files = get_partition_files(table, 1)

    restated_df = report(spark, make_report_row(1, 77), make_report_row(2, 88))
    publishing.backfill(table, restated_df, redo=[date(2022, 2, 14), date(2022, 3, 1)])

    assert_rows(table.read(), [make_report_row(1), make_report_row(2, 88)])
    assert get_partition_files(table, 1) == january_files


def test_refresh_is_atomic_and_idempotent(spark, tmp_path):
    table = open_report_table(spark, str(tmp_path))
    old_rows = [
        make_report_row(1),
        make_report_row(2),
        make_report_row(3),
        make_report_row(4),
    ]
    new_rows = [
        make_report_row(1),
        make_report_row(2, 20),
        make_report_row(2, last_touch="SEO"),
        make_report_row(4, customers=0),
    ]
    table.replace(report(spark, *old_rows))
    january_files = get_partition_files(table, 1)
    with stopping_at_commit(1), pytest.raises(Stopped):
        publishing.refresh(table, report(spark, *new_rows))
    assert_rows(table.read(), old_rows)

    changes_df = publishing.refresh(table, report(spark, *new_rows))
    refreshed_version = table.version()
    rerun_changes_df = publishing.refresh(table, report(spark, *new_rows))

    expected = [(1, "same"), (2, "update"), (2, "insert"), (3, "delete"), (4, "same")]
    assert_rows(changes_df.select(F.month("month"), "change"), expected)
    assert_rows(table.read(), new_rows)
    assert_rows(rerun_changes_df.select("change"), [("same",)] * 4)
    assert (
        get_partition_files(table, 1) == january_files
        and table.version() == refreshed_version
    )


def test_refreshed_table_matches_full_recompute(spark, messy_dir, tmp_path):
    channel_roi_refresh(spark, messy_dir, folder=str(tmp_path))
    assert_same_table(
        open_report_table(spark, str(tmp_path)).read(),
        run_reference_sql(messy_dir, "channel_roi_backfill"),
    )


def test_feed_upserts_are_order_independent(spark, messy_dir, tmp_path):
    sources = Sources.from_parquet(spark, messy_dir)
    table = campaign_day_table(spark, str(tmp_path))
    for feed in (
        "search_final",
        "social_recent",
        "social_final",
        "search_recent",
        "social_recent",
    ):
        publishing.upsert_feed(table, sources[feed])
    assert_same_table(table.read(), run_reference_sql(messy_dir, "ad_feed_upsert"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "IF(id = 99, raise_error('disk trouble'), id) AS id"
    )
    with pytest.raises(Exception, match="disk trouble"):
        table.replace(failing_df)
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_superseded_folders_stay_readable_and_are_listed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.superseded() == []
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(1))

    [folder] = table.superseded()
    assert all(folder in path for path in snapshot_df.inputFiles())
    assert_rows(snapshot_df, [(0,), (1,)])


def test_append_skips_replayed_batch_and_rejects_older_batch(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), "id bigint")

    for batch_id in (0, 1, 1, 2):
        open_table().append(spark.range(batch_id, batch_id + 1), batch_id)
    with pytest.raises(ValueError, match="another checkpoint"):
        open_table().append(spark.range(1), 0)

    assert_rows(open_table().read(), [(0,), (1,), (2,)])
