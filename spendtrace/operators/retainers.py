"""Amortize the monthly search optimisation retainer into daily costs for the SEO channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, isnotnull, when

from spendtrace.functions.channels import SEO
from spendtrace.functions.dates import truncate_to_month
from spendtrace.functions.money import COST_TYPE, REVENUE_TYPE
from spendtrace.operators.ledger import APPROVED_STATUSES
from spendtrace.operators.tenants import AccountBridge
from spendtrace.operators.traffic import suppress_integrated_channels
from spendtrace.settings import Settings


def filter_agency_invoices(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Return the invoice lines in the agency's own ledger, where the contacts are its tenants."""
    return invoices.filter(col("ledger_id") == settings.agency_ledger)


def filter_retainer_invoices(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Return the agency's approved invoice lines that have a retainer product code."""
    is_retainer = col("product_code").isin(*settings.retainer_codes)
    return filter_agency_invoices(invoices, settings).filter(
        is_retainer & col("status").isin(*APPROVED_STATUSES)
    )


def join_retainers_to_tenants(
    invoices: DataFrame, bridge: AccountBridge, settings: Settings
) -> DataFrame:
    """Return retainer lines with `tenant_id` and `copies` for every registry list that contains the billed contact."""
    return bridge.attach(
        filter_retainer_invoices(invoices, settings), "billing", "contact_id"
    )


def aggregate_monthly_retainers(
    invoices: DataFrame, bridge: AccountBridge, settings: Settings
) -> DataFrame:
    """Sum the billed retainers to `(tenant_id, month, amount)`. Retainers are not grossed up."""
    retainer_lines = join_retainers_to_tenants(invoices, bridge, settings)
    by_month = retainer_lines.groupBy(
        "tenant_id", truncate_to_month("invoice_date").alias("month")
    )
    return by_month.agg(expr("sum(amount * copies)").cast(REVENUE_TYPE).alias("amount"))


def attach_monthly_retainer(
    daily_traffic: DataFrame, retainers: DataFrame
) -> DataFrame:
    """Add the month's retainer `amount` and `active_days` to dated SEO rows. Other rows get nulls.

    `daily_traffic` has one row per tenant, day and channel, so a month's SEO rows are its active days. Counting
    them avoids a second scan of the traffic, and each window partition holds at most 31 rows per channel.
    """
    tenant_month_key = ["tenant_id", "month"]
    is_active = (col("channel") == SEO) & isnotnull("month")
    return (
        daily_traffic.withColumn("month", truncate_to_month("traffic_date"))
        .withColumn(
            "active_days",
            count_if(is_active).over(Window.partitionBy(*tenant_month_key)),
        )
        .join(retainers, tenant_month_key, "left")
        .select(
            *daily_traffic.columns,
            *(
                when(is_active, col(name)).alias(name)
                for name in ("amount", "active_days")
            ),
        )
    )


def amortize_retainer(
    daily_traffic: DataFrame, retainers: DataFrame, bridge: AccountBridge
) -> DataFrame:
    """Convert site traffic to the ad cost schema, spreading each retainer evenly over its active days.

    Other channels have null cost. A month without organic traffic has no SEO rows, so its retainer is dropped.
    """
    return attach_monthly_retainer(
        suppress_integrated_channels(daily_traffic, bridge), retainers
    ).selectExpr(
        "tenant_id",
        "traffic_date AS cost_date",
        "channel",
        "channel AS campaign",
        "channel AS campaign_id",
        "sessions AS clicks",
        f"CAST(amount / active_days AS {COST_TYPE}) AS cost",
    )
