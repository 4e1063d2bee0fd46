"""Streaming daily campaign cost, updated as ad records arrive and final records supersede provisional ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, inline, lit, struct, when

from spendtrace.functions.channels import FACEBOOK_ADS
from spendtrace.operators import ads
from spendtrace.operators.joins import union_by_name
from spendtrace.operators.tenants import AccountBridge
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources
from spendtrace.streaming.live import TwoStageLiveTable

# Grouping key shared by all records that can be summed with or supersede each other.
_CAMPAIGN_DAY_KEY = ("tenant_id", "platform", "campaign_id", "cost_date")
# Columns that distinguish records within a campaign-day. Search metrics are summed; social metrics use the mode.
_READING_COLUMNS = (
    "named_account",
    "is_final",
    "channel",
    "campaign",
    "voted_clicks",
    "voted_spend",
)


class LiveAdCosts(TwoStageLiveTable):
    """Clicks and cost per search and social campaign-day.

    Rounded costs and modes are not additive. The first stage therefore counts and sums matching records, and the
    second keeps these partial aggregates in state per campaign-day and recomputes the cost whenever one changes.

    With `prefer_final_feed`, a final record supersedes the provisional ones for its account, campaign and day, in any
    arrival order. A stored row built only from superseded records, e.g. after a campaign rename, is retracted.
    """

    inputs = ("ad_days",)
    key = ads.CAMPAIGN_DAY_KEY
    schema = (
        "tenant_id string, cost_date date, channel string, campaign string, campaign_id string, "
        "clicks bigint, cost decimal(38,6)"
    )
    second_mode = "update"

    def changes(self, sources: Sources) -> DataFrame:
        bridge = AccountBridge.of(
            sources["registry"], self.settings, ["search", "social"]
        )
        ad_days_df = sources["ad_days"].selectExpr(
            "*",
            "account AS named_account",
            "ad_date AS cost_date",
            "endswith(feed, '_final') AS is_final",
        )
        # Excluded campaign types get a null channel, but their final records still supersede provisional ones.
        is_included_type = col("campaign_type").isin(*self.settings.campaign_types)
        search_df = ads.add_ad_channel(
            ads.combine_feed(ad_days_df, "search", ads.AD_DAY_KEY)
        )
        social_df = ads.get_social_feed(ad_days_df).withColumnsRenamed(
            {"clicks": "voted_clicks", "spend": "voted_spend"}
        )
        platform_dfs = {
            "search": search_df.withColumn(
                "channel", when(is_included_type, col("channel"))
            ),
            "social": social_df.withColumn("channel", lit(FACEBOOK_ADS)).drop(
                "cost_micros"
            ),
        }
        with_tenant_dfs = (
            bridge.attach(df, name).withColumn("platform", lit(name))
            for name, df in platform_dfs.items()
        )
        sum_exprs = (
            expr(f"sum({measure} * copies) AS {measure}")
            for measure in ("clicks", "cost_micros")
        )
        return (
            union_by_name(*with_tenant_dfs)
            .groupBy(*_CAMPAIGN_DAY_KEY, *_READING_COLUMNS)
            .agg(F.sum("copies").alias("votes"), *sum_exprs)
        )

    def second_step(self, changes: DataFrame, sources: Sources) -> DataFrame:
        partial_agg = struct(*changes.drop(*_CAMPAIGN_DAY_KEY).columns)
        return changes.groupBy(*_CAMPAIGN_DAY_KEY).agg(
            collect_set(partial_agg).alias("tallies")
        )

    def rows_of(self, changes: DataFrame) -> DataFrame:
        # A partial aggregate's `votes` count only increases, so the version with the highest count is the latest.
        latest_totals = F.max(struct("votes", "clicks", "cost_micros")).alias("fullest")
        versions_df = changes.select(*_CAMPAIGN_DAY_KEY, inline("tallies"))
        latest_df = (
            versions_df.groupBy(*_CAMPAIGN_DAY_KEY, *_READING_COLUMNS)
            .agg(latest_totals)
            .select(*_CAMPAIGN_DAY_KEY, *_READING_COLUMNS, "fullest.*")
        )

        partition_clause = f"PARTITION BY {', '.join(_CAMPAIGN_DAY_KEY)}"
        has_final = f"campaign_id IS NOT NULL AND cost_date IS NOT NULL AND any(is_final) OVER ({partition_clause}, named_account)"
        is_active = (
            f"is_final OR NOT ({has_final})"
            if self.settings.corrections.prefer_final_feed
            else "true"
        )
        flagged_df = latest_df.selectExpr("*", f"{is_active} AS stands").filter(
            "channel IS NOT NULL"
        )
        for column in ("voted_clicks", "voted_spend"):
            frequency = f"sum(IF(stands, votes, 0)) OVER ({partition_clause}, campaign, {column})"
            mode_candidate = f"IF(stands AND {column} IS NOT NULL, struct(-{frequency}, {column} AS value), NULL)"
            flagged_df = flagged_df.withColumn(column, expr(mode_candidate))
        daily_df = flagged_df.groupBy(*self.key, "platform").agg(
            expr(
                "coalesce(sum(clicks) FILTER (WHERE stands), min(voted_clicks).value) AS clicks"
            ),
            expr("sum(cost_micros) FILTER (WHERE stands) AS cost_micros"),
            expr("min(voted_spend).value AS spend"),
            expr("NOT any(stands) AS retracted"),
        )
        return ads.gross_up_spend(daily_df, self.settings)


def stream_ad_costs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Stream ad records into daily campaign cost, updating a day when its most frequent value changes."""
    return LiveAdCosts(spark, data_dir, settings, folder).catch_up()


def stream_settled_ad_costs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Stream ad records into daily campaign cost, retracting a day's provisional records once a final one arrives.

    This prevents double counting, whichever feed reports a day first. Do not share `folder` with `stream_ad_costs`.
    """
    return LiveAdCosts(
        spark, data_dir, settings.corrected(prefer_final_feed=True), folder
    ).catch_up()
