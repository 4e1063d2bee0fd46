"""Daily clicks and cost from the search, social and professional ad platforms.

Every platform produces the same schema: `CAMPAIGN_DAY_KEY` with `clicks` and `cost`. Spend is summed first
and grossed up once per row, so rounding errors never accumulate within a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, initcap, lit, when

from spendtrace.functions.channels import FACEBOOK_ADS, GOOGLE_ADS, LINKEDIN
from spendtrace.functions.dates import start_date
from spendtrace.functions.money import MICROS_PER_UNIT, gross_up
from spendtrace.functions.text import extract_digits, normalize_social_account_id
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.ranking import mode_per_group
from spendtrace.operators.tenants import AccountBridge
from spendtrace.settings import Settings

CAMPAIGN_DAY_KEY = ("tenant_id", "cost_date", "channel", "campaign", "campaign_id")

# Key columns of a reading within a single feed of `ad_days` and `pro_days`, respectively.
AD_DAY_KEY = ("account", "campaign_id", "ad_date")
PRO_DAY_KEY = ("campaign_ref", "start_year", "start_month", "start_day")


def combine_feed(
    readings: DataFrame,
    platform: str,
    day_key: Sequence[str],
    prefer_final: bool = False,
) -> DataFrame:
    """Combine a platform's final and recent feeds. A day in both is double-counted unless `prefer_final` is set."""
    is_final, is_recent = (
        col("feed") == f"{platform}_{suffix}" for suffix in ("final", "recent")
    )
    if not prefer_final:
        return readings.filter(is_final | is_recent)
    final_readings = readings.filter(is_final)
    return union_by_name(
        final_readings,
        lookup_join(
            readings.filter(is_recent),
            final_readings.select(*day_key).distinct(),
            day_key,
            "left_anti",
        ),
    )


def filter_supported_campaigns(
    search_readings: DataFrame, settings: Settings
) -> DataFrame:
    """Keep the search readings whose campaign type is configured to count towards cost."""
    return search_readings.filter(col("campaign_type").isin(*settings.campaign_types))


def add_ad_channel(search_readings: DataFrame) -> DataFrame:
    """Add `channel`: Google Ads for search campaigns, otherwise the capitalised campaign type."""
    is_search = col("campaign_type") == "SEARCH"
    return search_readings.withColumn(
        "channel", when(is_search, GOOGLE_ADS).otherwise(initcap("campaign_type"))
    )


def get_search_readings(
    ad_days: DataFrame, bridge: AccountBridge, settings: Settings
) -> DataFrame:
    """Return `CAMPAIGN_DAY_KEY`, `clicks` and `cost_micros` for each reading of a tenant's search account."""
    search_feed = combine_feed(
        ad_days, "search", AD_DAY_KEY, settings.corrections.prefer_final_feed
    )
    with_channel = add_ad_channel(filter_supported_campaigns(search_feed, settings))
    with_tenant = bridge.attach(with_channel, "search")
    return with_tenant.withColumnRenamed("ad_date", "cost_date").selectExpr(
        *CAMPAIGN_DAY_KEY,
        "clicks * copies AS clicks",
        "cost_micros * copies AS cost_micros",
    )


def sum_search_readings(readings: DataFrame) -> DataFrame:
    """Sum search readings to one row per campaign-day."""
    totals = F.sum("clicks").alias("clicks"), F.sum("cost_micros").alias("cost_micros")
    return readings.groupBy(*CAMPAIGN_DAY_KEY).agg(*totals)


def gross_up_spend(charges: DataFrame, settings: Settings) -> DataFrame:
    """Add `cost`, the amount the tenant pays, by grossing up whichever of `cost_micros` or `spend` a row has."""
    divisors = {"cost_micros": MICROS_PER_UNIT, "spend": 1}
    costs = (
        gross_up(col(name), settings.media_share, divisors[name])
        for name in divisors
        if name in charges.columns
    )
    return charges.withColumn("cost", coalesce(*costs))


def compute_search_daily_cost(readings: DataFrame, settings: Settings) -> DataFrame:
    """Compute clicks and cost per campaign-day from the output of `get_search_readings`."""
    return gross_up_spend(sum_search_readings(readings), settings).drop("cost_micros")


def get_social_feed(ad_days: DataFrame, prefer_final: bool = False) -> DataFrame:
    """Return the social platform's readings, with `account` normalised to the registry format."""
    social_feed = combine_feed(ad_days, "social", AD_DAY_KEY, prefer_final)
    return social_feed.withColumn("account", normalize_social_account_id("account"))


def get_social_readings(
    ad_days: DataFrame, bridge: AccountBridge, settings: Settings
) -> DataFrame:
    """Return `CAMPAIGN_DAY_KEY`, `clicks`, `spend` and `votes` for each reading of a tenant's social account."""
    social_feed = get_social_feed(ad_days, settings.corrections.prefer_final_feed)
    with_tenant = bridge.attach(social_feed, "social")
    with_channel = with_tenant.withColumns(
        {"cost_date": col("ad_date"), "channel": lit(FACEBOOK_ADS)}
    )
    return with_channel.selectExpr(
        *CAMPAIGN_DAY_KEY, "clicks", "spend", "copies AS votes"
    )


def aggregate_social_readings(readings: DataFrame) -> DataFrame:
    """Take the mode per campaign-day, as the platform is polled several times a day and some readings are wrong."""
    return mode_per_group(readings, CAMPAIGN_DAY_KEY, ["clicks", "spend"], col("votes"))


def compute_social_daily_cost(readings: DataFrame, settings: Settings) -> DataFrame:
    """Compute clicks and cost per campaign-day from the output of `get_social_readings`."""
    return gross_up_spend(aggregate_social_readings(readings), settings).drop("spend")


def attach_daily_costs(pro_days: DataFrame, prefer_final: bool = False) -> DataFrame:
    """Return `PRO_DAY_KEY`, `clicks` and `spend` for each professional-network day that has a click reading.

    Clicks and costs arrive as separate feeds, and the totals are those of a many-to-many join on the day key.
    Multiplying each side's sum by the other side's row count computes them in one pass.
    Rows with a null key column never match rows in another feed.
    """
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in PRO_DAY_KEY)
    daily_totals = pro_days.groupBy(*PRO_DAY_KEY).agg(
        expr("count_if(feed IN ('pro_final', 'pro_recent')) AS click_rows"),
        expr(
            "sum(clicks) FILTER (WHERE feed IN ('pro_final', 'pro_recent')) AS clicks"
        ),
        expr(f"count_if(feed = 'pro_final' AND {key_not_null}) AS final_rows"),
        expr("sum(clicks) FILTER (WHERE feed = 'pro_final') AS final_clicks"),
        expr(f"count_if(feed = 'pro_costs' AND {key_not_null}) AS cost_rows"),
        expr(
            f"sum(spend) FILTER (WHERE feed = 'pro_costs' AND {key_not_null}) AS spend"
        ),
    )
    if prefer_final:
        daily_totals = daily_totals.withColumns(
            {
                "click_rows": expr("IF(final_rows > 0, final_rows, click_rows)"),
                "clicks": expr("IF(final_rows > 0, final_clicks, clicks)"),
            }
        )
    return daily_totals.filter("click_rows > 0").selectExpr(
        *PRO_DAY_KEY,
        "clicks * greatest(cost_rows, 1) AS clicks",
        "spend * click_rows AS spend",
    )


def attach_campaigns(daily_totals: DataFrame, pro_campaigns: DataFrame) -> DataFrame:
    """Add `campaign_id`, `campaign`, `account` and `listings`, the campaign's row count in `pro_campaigns`.

    Rows with no matching campaign are kept with `listings` set to 1 and a null name and account.
    """
    campaigns = pro_campaigns.groupBy(
        "campaign_id", "campaign", extract_digits("account").alias("account")
    )
    with_campaign_id = daily_totals.withColumn(
        "campaign_id", extract_digits("campaign_ref")
    )
    return lookup_join(
        with_campaign_id, campaigns.agg(count("*").alias("listings")), ["campaign_id"]
    ).fillna({"listings": 1})


def compute_pro_daily_spend(
    pro_days: DataFrame,
    pro_campaigns: DataFrame,
    bridge: AccountBridge,
    settings: Settings,
) -> DataFrame:
    """Sum professional-network `clicks` and `spend` per `CAMPAIGN_DAY_KEY`. Unsettled days have null spend."""
    campaign_days = attach_campaigns(
        attach_daily_costs(pro_days, settings.corrections.prefer_final_feed),
        pro_campaigns,
    )
    return (
        bridge.attach(campaign_days, "pro")
        .withColumns({"cost_date": start_date(), "channel": lit(LINKEDIN)})
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(
            *(
                expr(f"sum({metric} * listings * copies) AS {metric}")
                for metric in ("clicks", "spend")
            )
        )
    )


def compute_pro_daily_cost(
    pro_days: DataFrame,
    pro_campaigns: DataFrame,
    bridge: AccountBridge,
    settings: Settings,
) -> DataFrame:
    """Compute clicks and cost per campaign-day by grossing up the output of `compute_pro_daily_spend`."""
    return gross_up_spend(
        compute_pro_daily_spend(pro_days, pro_campaigns, bridge, settings), settings
    ).drop("spend")
