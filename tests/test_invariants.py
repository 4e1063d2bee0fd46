"""Tests for invariants on any input: results are independent of row order, and cost and revenue totals reconcile."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import functions as F

from spendtrace.jobs import discover_jobs
from spendtrace.plans import attribution, audits, returns
from spendtrace.plans.flow import Flow
from tests.messy import generate_messy_tables
from tests.support import (
    assert_rows,
    assert_same_table,
    run_reference_sql,
    to_tuples,
    write_part,
    write_tables,
)


def total(table, column):
    return sum(value for value in table[column].to_pylist() if value is not None)


def test_report_is_independent_of_row_order_file_layout_and_session_config(
    spark, messy_dir, tmp_path
):
    for table, rows in generate_messy_tables(seed=1).items():
        for part in range(3):
            write_part(tmp_path, table, rows[::-1][part::3], part)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.ansi.enabled", "false")
    assert_same_table(
        Flow.open(session, str(tmp_path)).report(),
        run_reference_sql(messy_dir, "channel_roi_backfill"),
    )


def test_reported_and_unattributed_costs_sum_to_total_spend(spark, messy_dir):
    reported_df = (
        Flow.open(spark, messy_dir)
        .report()
        .select("month", "tenant_id", "last_touch", "cost")
        .distinct()
    )
    unattributed_df = audits.unattributed_spend(spark, messy_dir)
    total_spend = total(run_reference_sql(messy_dir, "daily_channel_costs"), "cost")
    assert (
        total(reported_df.toArrow(), "cost") + total(unattributed_df.toArrow(), "cost")
        == total_spend
    )


def test_retainer_is_allocated_within_rounding_error_or_fully_unallocated(
    spark, messy_dir
):
    rows = to_tuples(
        audits.retainer_reconciliation(spark, messy_dir).select(
            "status", "billed", "difference"
        )
    )
    assert {status for status, *_ in rows} == {"spread", "lost"}
    for status, billed, difference in rows:
        assert (
            difference == billed
            if status == "lost"
            else abs(difference) <= Decimal("0.000016")
        )


def test_every_rollup_level_has_the_same_totals(spark, messy_dir):
    level_totals_df = (
        returns.roi_rollup(spark, messy_dir)
        .groupBy("level")
        .sum("conversions", "revenue", "cost")
    )
    totals = to_tuples(level_totals_df.drop("level"))
    assert totals == totals[:1] * 4


def test_every_attribution_model_allocates_all_revenue(spark, messy_dir):
    conversions = run_reference_sql(messy_dir, "conversions")
    credit_by_model = attribution.multi_touch_attribution(spark, messy_dir).groupBy(
        "model"
    )
    totals = float(conversions.num_rows), float(total(conversions, "revenue"))
    expected = [(model, *totals) for model in ("first", "last", "linear", "position")]
    assert_rows(credit_by_model.agg(F.sum("conversions"), F.sum("revenue")), expected)


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    jobs = discover_jobs()
    with ThreadPoolExecutor(5) as pool:
        row_counts = dict(
            zip(
                jobs,
                pool.map(
                    lambda job: len(job(spark, data_dir).collect()), jobs.values()
                ),
            )
        )
    assert {name: count for name, count in row_counts.items() if count} == {
        "load_sources": 17,
        "approx_channel_reach": 1,
    }
