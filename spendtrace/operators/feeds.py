"""Data quality checks for the ad feeds: duplicate, conflicting and missing readings, and campaign renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    struct,
    substring_index,
    when,
)

from spendtrace.functions.dates import truncate_to_month, start_date
from spendtrace.functions.money import safe_divide
from spendtrace.operators.ads import AD_DAY_KEY, get_social_feed
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.ranking import (
    mode_per_group,
    sort_aggregate,
    count_votes,
    mode_by_votes,
)
from spendtrace.operators.traffic import AD_ACCOUNT_BY_CHANNEL
from spendtrace.sources.schemas import FEEDS

FEED_DAY_KEY = ("platform", *AD_DAY_KEY)
FEED_VALUE_COLUMNS = ("campaign", "campaign_type", "clicks", "cost_micros", "spend")
FEED_DAY_SCHEMA = (
    "platform string, account string, campaign_id string, ad_date date, settled boolean, campaign string, "
    "campaign_type string, clicks bigint, cost_micros bigint, spend decimal(18,2)"
)


def feed_platform() -> Column:
    """Return the platform of an `ad_days` row, or null for an unknown feed."""
    return when(col("feed").isin(*FEEDS["ad_days"]), substring_index("feed", "_", 1))


def aggregate_feed_days(ad_days: DataFrame) -> DataFrame:
    """Return one row per `FEED_DAY_KEY` and `settled` flag, with the mode of each value column."""
    with_platform = ad_days.withColumns(
        {"platform": feed_platform(), "settled": col("feed").endswith("_final")}
    )
    return mode_per_group(
        with_platform.filter("platform IS NOT NULL"),
        [*FEED_DAY_KEY, "settled"],
        FEED_VALUE_COLUMNS,
        lit(1),
    )


def merge_feed_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `existing` by `FEED_DAY_KEY`, preferring settled rows first and incoming rows second."""
    combined = union_by_name(
        existing.withColumn("incoming", lit(False)),
        incoming.withColumn("incoming", lit(True)),
    )
    deduplicated = sort_aggregate(
        combined,
        FEED_DAY_KEY,
        F.max(struct("settled", "incoming", *FEED_VALUE_COLUMNS)).alias("best"),
    )
    return deduplicated.select(*FEED_DAY_KEY, "best.*").drop("incoming")


def audit_feed_overlap(reported: DataFrame, settled: DataFrame) -> DataFrame:
    """Compare reported monthly ad cost and clicks with the totals after deduplicating overlapping feed days."""

    def prefix_metrics(daily_costs: DataFrame, prefix: str) -> DataFrame:
        return daily_costs.withColumnsRenamed(
            {"cost": f"{prefix}_cost", "clicks": f"{prefix}_clicks"}
        )

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    combined = union_by_name(
        prefix_metrics(reported, "reported"), prefix_metrics(settled, "settled")
    )
    return combined.groupBy(
        "tenant_id", "channel", truncate_to_month("cost_date").alias("month")
    ).agg(
        sum_or_zero("reported_cost").alias("reported_cost"),
        sum_or_zero("settled_cost").alias("settled_cost"),
        (sum_or_zero("reported_cost") - sum_or_zero("settled_cost")).alias(
            "overstated_cost"
        ),
        sum_or_zero("reported_clicks").alias("reported_clicks"),
        sum_or_zero("settled_clicks").alias("settled_clicks"),
    )


def find_social_anomalies(ad_days: DataFrame) -> DataFrame:
    """Return the social campaign-days with conflicting spend or click readings."""
    day_key = ("account", "ad_date", "campaign", "campaign_id")
    # Structs compare null fields as equal, so a struct key makes the join null-safe and consistent with the grouping.
    readings = get_social_feed(ad_days).select(
        struct(*day_key).alias("day"), "clicks", "spend"
    )
    max_modal_spend = expr(
        "(max(struct(votes, spend)) FILTER (WHERE spend IS NOT NULL)).spend"
    )
    conflicting_days = sort_aggregate(
        count_votes(readings, ["day"], ["clicks", "spend"], lit(1)),
        ["day"],
        mode_by_votes("spend").alias("usual_spend"),
        mode_by_votes("clicks").alias("usual_clicks"),
        coalesce(max_modal_spend > mode_by_votes("spend"), lit(False)).alias(
            "spend_tied"
        ),
        greatest(count("spend"), count("clicks")).alias("opinions"),
    ).filter("opinions > 1")
    return (
        lookup_join(readings, conflicting_days, ["day"], "inner")
        .groupBy("day", "usual_spend", "usual_clicks", "spend_tied")
        .agg(
            count("*").alias("readings"),
            expr(
                "count_if(spend <> usual_spend OR clicks <> usual_clicks) AS odd_readings"
            ),
            F.max("spend").alias("max_spend"),
        )
        .select(
            "day.*",
            "readings",
            "usual_spend",
            "usual_clicks",
            "odd_readings",
            "max_spend",
            "spend_tied",
        )
    )


def find_feed_gaps(ad_days: DataFrame, pro_days: DataFrame) -> DataFrame:
    """Return each range of missing dates between two observed days of a campaign's feed."""
    pro_series = "CASE WHEN feed IN ('pro_final', 'pro_recent') THEN 'pro' WHEN feed = 'pro_costs' THEN feed END"
    columns = ("series", "campaign_key", "day")
    observed_days = union_by_name(
        ad_days.select(feed_platform(), "campaign_id", "ad_date").toDF(*columns),
        pro_days.select(expr(pro_series), "campaign_ref", start_date()).toDF(*columns),
    )
    # Days are deduplicated before the window, so each partition has at most one row per calendar day.
    next_day = lead("day").over(
        Window.partitionBy("campaign_key", "series").orderBy("day")
    )
    with_next_day = observed_days.dropna().distinct().withColumn("next_day", next_day)
    return with_next_day.selectExpr(
        "series",
        "campaign_key",
        "date_add(day, 1) AS gap_start",
        "date_sub(next_day, 1) AS gap_end",
        "datediff(next_day, day) - 1 AS missing_days",
    ).filter("missing_days > 0")


def build_name_history(ad_days: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a search or social campaign had one name, with the previous name.

    Each day uses the most frequent name in its readings. Days without a name are not counted and do not end a period.
    """
    campaign_key = ["platform", "campaign_id"]
    valid_readings = ad_days.withColumn("platform", feed_platform()).dropna(
        subset=[*campaign_key, "ad_date", "campaign"]
    )
    campaign_window = Window.partitionBy(*campaign_key).orderBy("ad_date")
    is_renamed = col("campaign") != col("name_before")
    return (
        mode_per_group(valid_readings, [*campaign_key, "ad_date"], ["campaign"], lit(1))
        .withColumn("name_before", lag("campaign").over(campaign_window))
        .withColumn("renamings", count_if(is_renamed).over(campaign_window))
        .groupBy(*campaign_key, "renamings", "campaign")
        .agg(
            F.max(when(is_renamed, col("name_before"))).alias("previous_name"),
            F.min("ad_date").alias("first_day"),
            F.max("ad_date").alias("last_day"),
            count("*").alias("days"),
        )
    )


def compare_clicks_to_sessions(
    ad_costs: DataFrame, daily_traffic: DataFrame
) -> DataFrame:
    """Compare billed clicks with recorded sessions for each tenant, day and paid channel found in either input."""
    combined = union_by_name(
        ad_costs.withColumns({"activity_date": col("cost_date"), "billed": lit(True)}),
        daily_traffic.withColumns(
            {"activity_date": col("traffic_date"), "billed": lit(False)}
        ),
    )
    seen_in = (
        when(bool_and("billed"), "ads")
        .when(bool_or("billed"), "both")
        .otherwise("site")
    )
    return (
        combined.dropna(subset=["tenant_id", "activity_date"])
        .filter(col("channel").isin(*AD_ACCOUNT_BY_CHANNEL))
        .groupBy("tenant_id", "activity_date", "channel")
        .agg(
            *(F.sum(name).alias(name) for name in ("clicks", "cost", "sessions")),
            safe_divide(F.sum("sessions"), F.sum("clicks")).alias("sessions_per_click"),
            seen_in.alias("seen_in"),
        )
    )
