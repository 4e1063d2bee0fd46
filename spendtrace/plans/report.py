"""Jobs that build the channel ROI report for one month or publish it for all months."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendtrace.operators import publishing
from spendtrace.operators.report import sort_report
from spendtrace.plans.flow import Flow
from spendtrace.plans.maintenance import (
    IncrementalReport,
    open_report_table,
    shared_bridge,
)
from spendtrace.settings import DEFAULT_SETTINGS, Corrections, Settings
from spendtrace.sources import Sources
from spendtrace.sources.scratch import new_scratch_path, scratch_scope

REPORT_MONTH = date(2022, 6, 1)
FIRST_LOAD_END = date(2022, 8, 1)


def channel_roi_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    month: date = REPORT_MONTH,
    agency_ledger: str | None = None,
    retainer_codes: Sequence[str] | None = None,
    **corrections: bool,
) -> DataFrame:
    """Return revenue from one month's leads by tenant, last-touch channel and method, with the channel's cost.

    Args:
        spark: The Spark session.
        data_dir: The directory containing the raw tables.
        settings: The agency's configuration.
        month: Any date in the lead month.
        agency_ledger: Overrides the ledger in which the agency bills its tenants.
        retainer_codes: Overrides the retainer product codes.
        **corrections: Any field of `Corrections`, such as `normalize_emails=True`.
    """
    if agency_ledger is not None:
        settings = replace(settings, agency_ledger=agency_ledger)
    if retainer_codes is not None:
        settings = replace(settings, retainer_codes=tuple(retainer_codes))
    flow = Flow.open(spark, data_dir, settings.corrected(**corrections))
    return sort_report(flow.report(month).drop("month"))


def channel_roi_corrected(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    month: date = REPORT_MONTH,
) -> DataFrame:
    """Return the channel ROI report with all corrections enabled."""
    return channel_roi_report(
        spark, data_dir, replace(settings, corrections=Corrections.all()), month=month
    )


def channel_roi_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill the report for every lead month and return the published rows.

    Pass the same `folder` to resume an interrupted run. Published months are skipped unless listed in `redo`.
    """
    report_table = open_report_table(
        spark, folder or new_scratch_path(spark, "channel-roi")
    )
    with scratch_scope():
        publishing.backfill(
            report_table, Flow.open(spark, data_dir, settings).report(), redo
        )
    return report_table.read()


def channel_roi_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
    load_dir: str | None = None,
    first_load_end: date = FIRST_LOAD_END,
) -> DataFrame:
    """Refresh the published report and return the restatements caused by new rows.

    A late-arriving invoice, sale or session can change any earlier month, so `data_dir` must contain the full
    history. If `load_dir` contains a copy of the newly added rows, only the results that depend on them are
    recomputed; otherwise the report is fully recomputed. If `folder` has no report yet, rows dated before
    `first_load_end` are published as the initial load, and the rest are applied as an incremental load.
    """
    sources = Sources.from_parquet(spark, data_dir)
    incremental_report = IncrementalReport(
        spark, folder or new_scratch_path(spark, "channel-roi"), settings
    )
    if incremental_report.report.version().number:
        return incremental_report.refresh(
            sources, Sources.from_load(spark, load_dir) if load_dir else None
        )
    with shared_bridge(sources, settings) as bridge:
        with scratch_scope():
            incremental_report.refresh(sources.before(first_load_end), bridge=bridge)
        return incremental_report.refresh(
            sources, sources.since(first_load_end), bridge=bridge
        )
