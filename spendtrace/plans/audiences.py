"""Jobs that estimate audience metrics from sketches of `web_sessions`, the largest table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendtrace.operators import audiences
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import read_table
from spendtrace.sources.scratch import new_scratch_path
from spendtrace.sources.tables import VersionedTable


def visitor_summary_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of visitor sketches stored in `folder`, with one row per day and channel."""
    return VersionedTable(
        spark, folder, "day date, channel string, sessions bigint, visitors binary"
    )


def approx_channel_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Estimate distinct visitors per channel and month, with totals, from stored daily sketches."""
    table = visitor_summary_table(
        spark, folder or new_scratch_path(spark, "visitor-summaries")
    )
    table.replace(
        audiences.build_daily_sketches(
            read_table(spark, data_dir, "web_sessions"), settings.session_rules
        )
    )
    return audiences.estimate_channel_reach(table.read())


def approx_channel_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate how many visitors each pair of channels has in common."""
    return audiences.estimate_channel_overlap(
        read_table(spark, data_dir, "web_sessions"), settings.session_rules
    )


def approx_heavy_visitors(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: visitor ids with a disproportionate share of sessions, such as bots and broken tags."""
    return audiences.find_heavy_hitters(
        read_table(spark, data_dir, "web_sessions"), one_in
    )
