"""Find ad readings that are excluded from the tenants' daily costs, with the first reason that applies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnull, lit, when

from spendtrace.functions.dates import start_date
from spendtrace.functions.money import COST_TYPE, MICROS_PER_UNIT
from spendtrace.functions.text import extract_digits, normalize_social_account_id
from spendtrace.operators.ads import AD_DAY_KEY, PRO_DAY_KEY, combine_feed
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.ranking import sort_aggregate, count_votes, mode_by_votes
from spendtrace.settings import Settings
from spendtrace.sources import Sources
from spendtrace.sources.schemas import FEEDS

DROPPED_SPEND_KEY = ("account", "campaign_key", "cost_date", "reason")


def find_dropped_spend(sources: Sources, settings: Settings) -> DataFrame:
    """Return the `row_count`, `clicks` and `spend` missing from the cost tables, by `platform` and `DROPPED_SPEND_KEY`.

    Clicks and spend are summed, except on the social platform, which uses the mode. No gross-up is applied.
    """
    ad_days = sources["ad_days"]
    registry = sources["registry"]
    dropped_by_platform = {
        "search": _aggregate_dropped_search(
            _find_dropped_readings(ad_days, registry, "search", settings)
        ),
        "social": _aggregate_dropped_social(
            _find_dropped_readings(ad_days, registry, "social", settings)
        ),
        "pro": _find_dropped_pro_spend(
            sources["pro_days"], sources["pro_campaigns"], registry
        ),
    }
    measures = ("row_count", "clicks", col("spend").cast(COST_TYPE))
    return union_by_name(
        *(
            df.select(lit(name).alias("platform"), *DROPPED_SPEND_KEY, *measures)
            for name, df in dropped_by_platform.items()
        )
    )


def _get_registered_accounts(registry: DataFrame, platform: str) -> DataFrame:
    return (
        registry.dropna(subset="tenant_id")
        .selectExpr(f"{platform}_account AS claim", "true AS owned")
        .distinct()
    )


def _find_dropped_readings(
    ad_days: DataFrame, registry: DataFrame, platform: str, settings: Settings
) -> DataFrame:
    readings = combine_feed(ad_days, platform, AD_DAY_KEY)
    reason = when(isnull("owned"), "no_tenant")
    if platform == "search":
        readings = readings.withColumn("claim", col("account"))
        is_supported = (
            col("campaign_type").isin(*settings.campaign_types).eqNullSafe(True)
        )
        reason = reason.when(~is_supported, "unsupported_type")
    else:
        readings = readings.withColumn("claim", normalize_social_account_id("account"))
    return (
        lookup_join(readings, _get_registered_accounts(registry, platform), ["claim"])
        .withColumn("reason", reason.when(isnull("ad_date"), "bad_date"))
        .dropna(subset="reason")
        .withColumnsRenamed({"campaign_id": "campaign_key", "ad_date": "cost_date"})
    )


def _aggregate_dropped_search(readings: DataFrame) -> DataFrame:
    spend = F.sum(col("cost_micros").cast("decimal(20,0)")) / MICROS_PER_UNIT
    return readings.groupBy(*DROPPED_SPEND_KEY).agg(
        count("*").alias("row_count"),
        F.sum("clicks").alias("clicks"),
        spend.alias("spend"),
    )


def _aggregate_dropped_social(readings: DataFrame) -> DataFrame:
    measures = ("clicks", "spend")
    row_count = expr(f"sum(votes) div {len(measures)} AS row_count")
    modes = (mode_by_votes(measure).alias(measure) for measure in measures)
    return sort_aggregate(
        count_votes(readings, DROPPED_SPEND_KEY, measures, lit(1)),
        DROPPED_SPEND_KEY,
        row_count,
        *modes,
    )


def _find_dropped_pro_spend(
    pro_days: DataFrame, pro_campaigns: DataFrame, registry: DataFrame
) -> DataFrame:
    campaign_accounts = pro_campaigns.withColumn("claim", extract_digits("account"))
    with_ownership = lookup_join(
        campaign_accounts, _get_registered_accounts(registry, "pro"), ["claim"]
    )
    owner_counts = with_ownership.groupBy("campaign_id").agg(
        count("owned").alias("owners")
    )
    has_complete_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in PRO_DAY_KEY))
    daily_totals = (
        pro_days.filter(col("feed").isin(*FEEDS["pro_days"]))
        .groupBy(*PRO_DAY_KEY, expr("feed = 'pro_costs' AS is_cost"))
        .agg(
            count("*").alias("row_count"),
            F.sum("clicks").alias("clicks"),
            F.sum("spend").alias("spend"),
        )
        .withColumn(
            "has_clicks",
            has_complete_key
            & bool_or(~col("is_cost")).over(Window.partitionBy(*PRO_DAY_KEY)),
        )
        .withColumn("campaign_id", extract_digits("campaign_ref"))
    )
    reason = (
        when(isnull("owners"), "unlisted_campaign")
        .when(col("owners") == 0, "no_tenant")
        .when(expr("is_cost AND NOT has_clicks"), "no_click_row")
        .when(isnull(start_date()), "bad_date")
    )
    return (
        lookup_join(daily_totals, owner_counts, ["campaign_id"])
        .withColumns(
            dict(
                zip(
                    DROPPED_SPEND_KEY,
                    (
                        lit(None).cast("string"),
                        col("campaign_ref"),
                        start_date(),
                        reason,
                    ),
                )
            )
        )
        .dropna(subset="reason")
        .groupBy(*DROPPED_SPEND_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("sum(clicks) FILTER (WHERE NOT is_cost) AS clicks"),
            expr("sum(spend) FILTER (WHERE is_cost) AS spend"),
        )
    )
