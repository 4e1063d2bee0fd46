"""Roll up minute-level site traffic by tenant, day and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, substring

from spendtrace.functions.channels import (
    DISPLAY,
    FACEBOOK_ADS,
    GOOGLE_ADS,
    LINKEDIN,
    with_normalized_source_medium,
)
from spendtrace.functions.dates import parse_date_prefix, truncate_to_month
from spendtrace.operators.joins import lookup_join
from spendtrace.operators.tenants import AccountBridge
from spendtrace.settings import Settings

TRAFFIC_DAY_KEY = ("tenant_id", "traffic_date", "channel")

# The ad account kind for each paid channel.
AD_ACCOUNT_BY_CHANNEL = {
    GOOGLE_ADS: "search",
    DISPLAY: "search",
    FACEBOOK_ADS: "social",
    LINKEDIN: "pro",
}


def classify_traffic(traffic: DataFrame, settings: Settings) -> DataFrame:
    """Add a `channel` column derived from each row's source, medium and ad network."""
    return (
        with_normalized_source_medium(traffic)
        .withColumn("channel", settings.traffic_rules.label())
        .drop("src", "med")
    )


def summarize_traffic_channels(traffic: DataFrame, settings: Settings) -> DataFrame:
    """Return the channel and total sessions for each distinct source, medium and network."""
    source_totals = traffic.groupBy("source", "medium", "network").agg(
        F.sum("sessions").alias("sessions")
    )
    return classify_traffic(source_totals, settings).select(
        "source", "medium", "network", "channel", "sessions"
    )


def aggregate_daily_sessions(
    traffic: DataFrame, bridge: AccountBridge, settings: Settings
) -> DataFrame:
    """Return `sessions` per `TRAFFIC_DAY_KEY`. Rows with an unparseable timestamp are kept with a null date."""
    daily_traffic = _aggregate_tenant_days(
        classify_traffic(traffic, settings), bridge, "channel"
    )
    return sum_sessions(
        daily_traffic.selectExpr(*TRAFFIC_DAY_KEY, "sessions * copies AS sessions")
    )


def sum_sessions(daily_traffic: DataFrame) -> DataFrame:
    """Sum sessions to one row per `TRAFFIC_DAY_KEY`."""
    return daily_traffic.groupBy(*TRAFFIC_DAY_KEY).agg(
        F.sum("sessions").alias("sessions")
    )


def filter_organic_traffic(traffic: DataFrame) -> DataFrame:
    """Keep only the rows from organic search."""
    return traffic.filter("medium = 'organic'")


def count_active_days(traffic: DataFrame, bridge: AccountBridge) -> DataFrame:
    """Return `(tenant_id, month, active_days)`, counting days with an organic row, even one with zero sessions."""
    organic_days = _aggregate_tenant_days(
        filter_organic_traffic(traffic), bridge
    ).filter("traffic_date IS NOT NULL")
    by_month = organic_days.groupBy(
        "tenant_id", truncate_to_month("traffic_date").alias("month")
    )
    return by_month.agg(
        expr(
            "CAST(bit_count(bit_or(shiftleft(1L, day(traffic_date)))) AS BIGINT) AS active_days"
        )
    )


def suppress_integrated_channels(
    daily_traffic: DataFrame, bridge: AccountBridge
) -> DataFrame:
    """Drop traffic for paid channels already covered by an ad feed, and traffic without a tenant.

    A channel is covered when its ad account is non-null, even if empty, in every registry row of the tenant.
    """
    kind_cases = " ".join(
        f"WHEN '{channel}' THEN '{kind}'"
        for channel, kind in AD_ACCOUNT_BY_CHANNEL.items()
    )
    with_kind = daily_traffic.selectExpr(
        "*", f"CASE channel {kind_cases} ELSE 'traffic' END AS kind"
    )
    uncovered = bridge.holdings("traffic", *AD_ACCOUNT_BY_CHANNEL.values()).filter(
        "kind = 'traffic' OR account IS NULL"
    )
    return lookup_join(with_kind, uncovered, ["tenant_id", "kind"], "left_semi").drop(
        "kind"
    )


def _aggregate_tenant_days(
    traffic: DataFrame, bridge: AccountBridge, *dimensions: str
) -> DataFrame:
    """Pre-aggregate minutes to days, so date parsing and the tenant lookup run once per profile and day."""
    day_stamp = substring("minute_stamp", 1, 8).alias("day_stamp")
    daily_traffic = traffic.groupBy("profile", day_stamp, *dimensions).agg(
        F.sum("sessions").alias("sessions")
    )
    with_tenant = bridge.attach(daily_traffic, "traffic", "profile")
    return with_tenant.withColumn("traffic_date", parse_date_prefix("day_stamp"))
