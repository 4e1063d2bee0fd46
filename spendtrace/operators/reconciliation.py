"""Where the report's numbers part from the books: inflated revenue, lost cost and misrouted accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from spendtrace.functions.channels import SEO, ChannelRules
from spendtrace.functions.dates import truncate_to_month
from spendtrace.functions.money import COST_TYPE, REVENUE_TYPE
from spendtrace.functions.text import (
    extract_digits,
    split_distinct_entries,
    normalize_social_account_id,
)
from spendtrace.operators.feeds import feed_platform
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.ledger import revenue_invoices
from spendtrace.operators.retainers import filter_agency_invoices
from spendtrace.operators.tenants import (
    ACCOUNTS,
    LISTED_ACCOUNTS,
    AccountBridge,
    get_account_owners,
)
from spendtrace.settings import Settings
from spendtrace.sources import Sources


def audit_revenue(
    credited: DataFrame, factors: DataFrame, invoices: DataFrame, registry: DataFrame
) -> DataFrame:
    """Take the uncorrected revenue of each credited `(tenant_id, contact_id)` apart.

    `corrected_revenue` is `reported_revenue / repeat_factor - foreign_revenue + null_status_revenue`.
    """
    customer = ["contact_id", "tenant_id"]
    anywhere = (
        revenue_invoices(invoices)
        .groupBy("contact_id")
        .agg(F.sum("amount").cast(REVENUE_TYPE).alias("pooled"))
    )
    owners = get_account_owners(registry, ACCOUNTS["ledger"]).withColumnRenamed(
        "account", "ledger_id"
    )
    own = (
        lookup_join(
            revenue_invoices(invoices, null_status=True), owners, ["ledger_id"], "inner"
        )
        .groupBy(*customer)
        .agg(
            expr("sum(amount) FILTER (WHERE status IS NOT NULL)")
            .cast(REVENUE_TYPE)
            .alias("booked"),
            expr("sum(amount) FILTER (WHERE status IS NULL)")
            .cast(REVENUE_TYPE)
            .alias("unbooked"),
        )
    )
    parts = credited.select(*customer).join(
        factors.join(anywhere, "contact_id", "left"), customer
    )
    return parts.join(own, customer, "left").selectExpr(
        "tenant_id",
        "contact_id",
        "pooled * repeat_factor AS reported_revenue",
        "repeat_factor",
        "coalesce(pooled, 0) - coalesce(booked, 0) AS foreign_revenue",
        "coalesce(unbooked, 0) AS null_status_revenue",
        "coalesce(booked, 0) + coalesce(unbooked, 0) AS corrected_revenue",
    )


def find_conflicting_sales(sales: DataFrame, credited: DataFrame) -> DataFrame:
    """The sale ids that were uploaded with different dates or amounts, and the version that the report took."""
    sale = ["tenant_id", "sale_id"]
    conflicts = (
        sales.dropna(subset=sale)
        .groupBy(*sale)
        .agg(
            count("*").alias("uploads"),
            count_distinct(struct("sale_date", "revenue")).alias("versions"),
            F.min("revenue").alias("lowest_revenue"),
            F.max("revenue").alias("highest_revenue"),
        )
        .filter("versions > 1")
    )
    reported = credited.selectExpr(
        "tenant_id",
        "entity_id AS sale_id",
        "sale_date AS reported_date",
        "revenue AS reported_revenue",
    )
    return conflicts.join(reported, sale, "left")


def get_external_accounts(sources: Sources, settings: Settings) -> DataFrame:
    """`(kind, account, row_count)` for every account that a source names, spelled as in the registry."""
    platform = feed_platform()
    ad_account = when(
        platform == "social", normalize_social_account_id("account")
    ).otherwise(col("account"))
    mentions = (
        sources["contacts"].select(lit("ledger"), "ledger_id"),
        sources["phone_calls"].select(lit("call"), "account"),
        filter_agency_invoices(sources["invoices"], settings).select(
            lit("billing"), "contact_id"
        ),
        sources["ad_days"].select(platform, ad_account),
        sources["pro_campaigns"].select(lit("pro"), extract_digits("account")),
        sources["site_traffic"].select(lit("traffic"), "profile"),
    )
    named = union_by_name(*(rows.toDF("kind", "account") for rows in mentions)).dropna()
    return named.groupBy("kind", "account").agg(count("*").alias("row_count"))


def audit_accounts(accounts: DataFrame, bridge: AccountBridge) -> DataFrame:
    """For each of the `outside_accounts`, how many tenants it reaches, how many list it, and a verdict."""
    is_entry = array_contains(split_distinct_entries("listing"), col("account"))
    claims = (
        bridge.attach(
            accounts.filter(col("kind") == kind), kind, "account", "listing"
        ).withColumn("listed", is_entry if kind in LISTED_ACCOUNTS else lit(True))
        for kind in ACCOUNTS
    )
    tenants = (
        union_by_name(*claims)
        .filter("tenant_id IS NOT NULL")
        .groupBy("kind", "account", "tenant_id")
    )
    counted = (
        accounts.join(
            tenants.agg(bool_or("listed").alias("listed")), ["kind", "account"], "left"
        )
        .groupBy("kind", col("account").alias("account_id"), "row_count")
        .agg(
            count("tenant_id").alias("matched_tenants"),
            count_if("listed").alias("listed_tenants"),
        )
    )
    matched = col("matched_tenants")
    verdict = (
        when(matched == 0, "unmapped")
        .when(matched > col("listed_tenants"), "false_match")
        .when(matched > 1, "shared")
        .otherwise("ok")
    )
    return counted.withColumn("verdict", verdict)


def find_unattributed_spend(
    monthly_costs: DataFrame, conversions: DataFrame, rules: ChannelRules
) -> DataFrame:
    """The monthly costs that no conversion carries into the report, each with a `reason`."""
    shown = conversions.selectExpr(
        "tenant_id", "last_touch AS channel", "month"
    ).distinct()
    reason = (
        when(isnull("tenant_id") | isnull("month"), "incomplete")
        .when(~col("channel").isin(*rules.channels), "unreachable_channel")
        .otherwise("no_conversion")
    )
    # An anti join would be pushed into every branch of the costs, and match the conversions once for each.
    marked = monthly_costs.join(
        shown.withColumn("shown", lit(True)), shown.columns, "left"
    )
    return (
        marked.filter("cost IS NOT NULL AND shown IS NULL")
        .drop("shown")
        .withColumn("reason", reason)
    )


def reconcile_retainers(retainers: DataFrame, traffic_costs: DataFrame) -> DataFrame:
    """Each billed retainer beside what arrived in the daily costs, and whether it was spread or lost."""
    arrived = (
        traffic_costs.filter(col("channel") == SEO)
        .groupBy("tenant_id", truncate_to_month("cost_date").alias("month"))
        .agg(count("*").alias("days"), F.sum("cost").alias("cost"))
    )
    return (
        retainers.filter("amount IS NOT NULL")
        .join(arrived, ["tenant_id", "month"], "left")
        .selectExpr(
            "tenant_id",
            "month",
            "amount AS billed",
            "coalesce(days, 0) AS active_days",
            "coalesce(cost, 0) AS amortized",
            f"CAST(amount AS {COST_TYPE}) - coalesce(cost, 0) AS difference",
            "IF(days IS NULL, 'lost', 'spread') AS status",
        )
    )
