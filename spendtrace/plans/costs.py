"""Jobs that combine ad feeds, site traffic and retainer fees into unified cost tables and analyse spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendtrace.operators import feeds, publishing, spend, traffic
from spendtrace.operators.joins import union_by_name
from spendtrace.operators.tenants import COST_ACCOUNTS
from spendtrace.plans.flow import Flow
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources, read_table
from spendtrace.sources.scratch import new_scratch_path
from spendtrace.sources.tables import VersionedTable

# Fraction of a day's advertising effect that carries over to the next day.
ADSTOCK_RETENTION = 0.7


def search_daily_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily clicks and grossed-up cost for each tenant's search, display and shopping campaigns."""
    return _open_cost_flow(spark, data_dir, settings).search_costs


def social_daily_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily clicks and grossed-up cost for social campaigns, using each day's most frequently reported values."""
    return _open_cost_flow(spark, data_dir, settings).social_costs


def pro_daily_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily clicks and grossed-up cost for professional-network campaigns."""
    return _open_cost_flow(spark, data_dir, settings).pro_costs


def traffic_channels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each site traffic source with its marketing channel and session count."""
    return traffic.summarize_traffic_channels(
        read_table(spark, data_dir, "site_traffic"), settings
    )


def daily_traffic_by_channel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate minute-level site traffic into sessions per tenant, day and channel."""
    return _open_cost_flow(spark, data_dir, settings).daily_traffic


def monthly_retainers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the SEO retainer billed by the agency per tenant and month."""
    return _open_cost_flow(spark, data_dir, settings).retainers


def organic_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with organic traffic per tenant and month."""
    flow = Flow.open(spark, data_dir, accounts=["traffic"])
    return traffic.count_active_days(flow.sources["site_traffic"], flow.bridge)


def amortized_retainer_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily site traffic not covered by an ad feed, with each retainer amortized over days with organic traffic."""
    return _open_cost_flow(spark, data_dir, settings).traffic_costs


def daily_channel_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union daily clicks and cost from the three ad platforms, site traffic and the retainer."""
    return _open_cost_flow(spark, data_dir, settings).daily_costs


def monthly_channel_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return total cost per tenant, channel and month."""
    return _open_cost_flow(spark, data_dir, settings).monthly_costs


def campaign_day_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table of daily search and social campaign records in `folder`, partitioned by month."""
    return VersionedTable(spark, folder, feeds.FEED_DAY_SCHEMA, dated_by="ad_date")


def ad_feed_upsert(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert the recent ad feeds, overwrite their days with the final feeds, and return one row per campaign and day."""
    sources = Sources.from_parquet(spark, data_dir)
    table = campaign_day_table(
        spark, folder or new_scratch_path(spark, "campaign-days")
    )
    for feed_type in ("recent", "final"):
        publishing.upsert_feed(
            table,
            union_by_name(
                sources[f"search_{feed_type}"], sources[f"social_{feed_type}"]
            ),
        )
    return table.read()


def spend_carryover(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    retention: float = ADSTOCK_RETENTION,
) -> DataFrame:
    """Return daily ad cost and adstock (decayed carryover) per tenant and channel, with missing dates filled in."""
    return spend.spend_carryover(
        spend.build_adstock_series(
            _open_cost_flow(spark, data_dir, settings).ad_costs, retention
        )
    )


def top_campaigns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    places: int = 5,
) -> DataFrame:
    """Return the top campaigns by cost per tenant and month, with cost per click and share of spend."""
    return spend.rank_top_campaigns(
        _open_cost_flow(spark, data_dir, settings).ad_costs, places
    )


def daily_spend_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the days on which a tenant's cost in a channel exceeds three times its trailing four-week median."""
    return spend.detect_spend_spikes(
        _open_cost_flow(spark, data_dir, settings).ad_costs
    )


def _open_cost_flow(spark: SparkSession, data_dir: str, settings: Settings) -> Flow:
    return Flow.open(spark, data_dir, settings, accounts=COST_ACCOUNTS)
