"""Revenue and cost analyses that extend the monthly report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    lag,
    lit,
    percentile_approx,
    sequence,
)

from spendtrace.functions.channels import fill_unknown_channel
from spendtrace.functions.dates import month_index, truncate_to_month
from spendtrace.functions.money import COST_TYPE, REVENUE_TYPE, safe_divide
from spendtrace.operators.joins import union_by_name
from spendtrace.operators.ledger import get_revenue_join_keys
from spendtrace.operators.matching import LEDGER, UPLOAD
from spendtrace.operators.report import COHORT_KEY, attach_monthly_cost

CHANNEL_MONTH_KEY = ("tenant_id", "month", "channel")


def compute_channel_returns(
    conversions: DataFrame, monthly_costs: DataFrame
) -> DataFrame:
    """Sum `conversions`, `revenue` and `cost` per `CHANNEL_MONTH_KEY`, including spend without a conversion."""
    revenue_rows = conversions.select(
        "tenant_id",
        "month",
        fill_unknown_channel("last_touch").alias("channel"),
        lit(1).alias("conversions"),
        "revenue",
    )
    cost_rows = monthly_costs.dropna(subset=["tenant_id", "month", "cost"]).withColumn(
        "conversions", lit(0)
    )
    return (
        union_by_name(revenue_rows, cost_rows)
        .groupBy(*CHANNEL_MONTH_KEY)
        .agg(*_sum_columns("conversions", "revenue", "cost"))
    )


def compute_roi_rollup(channel_returns: DataFrame) -> DataFrame:
    """Roll up `compute_channel_returns` output with monthly subtotals per tenant, per channel and for the agency."""
    levels = {
        "tenant_channel": ["month", "tenant_id", "channel"],
        "tenant": ["month", "tenant_id"],
        "channel": ["month", "channel"],
        "agency": ["month"],
    }
    # The levels are listed in the order of their grouping ids.
    level = get(lit(list(levels)), grouping_id().cast("int")).alias("level")
    totals = channel_returns.groupingSets(
        list(levels.values()), "month", "tenant_id", "channel"
    ).agg(level, *_sum_columns("conversions", "revenue", "cost"))
    columns = (
        "month",
        "level",
        "tenant_id",
        "channel",
        "conversions",
        "revenue",
        "cost",
    )
    return totals.select(*columns, safe_divide("revenue", "cost").alias("roi"))


def compute_roi_trend(
    channel_returns: DataFrame, trailing_months: int = 3
) -> DataFrame:
    """Compute current, previous-month, trailing and cumulative ROI from `compute_channel_returns` output."""
    month_window = Window.partitionBy("tenant_id", "channel").orderBy("month_number")

    def roi_over(window: WindowSpec) -> Column:
        return safe_divide(F.sum("revenue").over(window), F.sum("cost").over(window))

    return channel_returns.withColumn("month_number", month_index("month")).select(
        "tenant_id",
        "channel",
        "month",
        "revenue",
        "cost",
        safe_divide("revenue", "cost").alias("roi"),
        roi_over(month_window.rangeBetween(-1, -1)).alias("previous_roi"),
        roi_over(month_window.rangeBetween(1 - trailing_months, 0)).alias(
            "trailing_roi"
        ),
        roi_over(month_window.rangeBetween(Window.unboundedPreceding, 0)).alias(
            "cumulative_roi"
        ),
    )


def compute_channel_funnel(enquirers: DataFrame, daily_costs: DataFrame) -> DataFrame:
    """Compute clicks, cost, enquirers and buyers per `CHANNEL_MONTH_KEY`, with conversion rate and unit costs."""
    enquirer_rows = enquirers.select(
        "tenant_id",
        truncate_to_month("lead_date").alias("month"),
        fill_unknown_channel("last_touch").alias("channel"),
        "lead_date",
        "sale_date",
    )
    cost_rows = daily_costs.dropna(subset=["tenant_id", "cost_date"]).withColumn(
        "month", truncate_to_month("cost_date")
    )
    totals = (
        union_by_name(enquirer_rows, cost_rows)
        .groupBy(*CHANNEL_MONTH_KEY)
        .agg(
            *_sum_columns("clicks", "cost"),
            count("lead_date").alias("enquirers"),
            count("sale_date").alias("buyers"),
        )
    )
    return totals.withColumns(
        {
            "conversion_rate": safe_divide("buyers", "enquirers"),
            "cost_per_enquirer": safe_divide("cost", "enquirers"),
            "cost_per_buyer": safe_divide("cost", "buyers"),
        }
    )


def compute_cohort_payback(
    conversions: DataFrame, revenue_lines: DataFrame, monthly_costs: DataFrame
) -> DataFrame:
    """Compute each cohort's revenue by `age` in months, and whether its cumulative revenue covers the channel's cost.

    Args:
        conversions: Credited buyers with `last_touch`. Revenue from an uploaded sale is recognized on its sale date.
        revenue_lines: `ledger.scope_revenue_lines` output for ledger conversions, each recognized on its invoice date.
        monthly_costs: Cost per tenant, channel and month.
    """
    # Join fan-out is bounded: a contact id has at most one row per month here, and one per tenant in `conversions`.
    monthly_revenue = (
        revenue_lines.dropna(subset=["amount", "invoice_date"])
        .groupBy(
            *get_revenue_join_keys(revenue_lines),
            truncate_to_month("invoice_date").alias("invoice_month"),
        )
        .agg(F.sum("amount").alias("amount"))
        .withColumn("path", lit(LEDGER))
    )
    revenue_date = expr(f"IF(path = '{UPLOAD}', sale_date, invoice_month)")
    revenue_by_age = (
        conversions.withColumnRenamed("entity_id", "contact_id")
        .join(monthly_revenue, [*get_revenue_join_keys(revenue_lines), "path"], "left")
        .withColumn("amount", expr(f"IF(path = '{UPLOAD}', revenue, amount)"))
        .filter("amount IS NOT NULL")
        .groupBy(
            *COHORT_KEY,
            greatest(month_index(revenue_date) - month_index("month"), lit(0)).alias(
                "earned_at"
            ),
        )
        .agg(F.sum("amount").cast(REVENUE_TYPE).alias("earned"))
    )
    age_window = Window.partitionBy(*COHORT_KEY).orderBy("earned_at")
    # To fill gaps, each row also covers the ages without revenue since the previous row.
    age_ranges = revenue_by_age.withColumns(
        {
            "since": lag("earned_at", default=-1).over(age_window) + 1,
            "total": F.sum("earned").over(age_window),
        }
    )
    return (
        attach_monthly_cost(age_ranges, monthly_costs)
        .withColumn("age", explode(sequence("since", "earned_at")))
        .selectExpr(
            *COHORT_KEY,
            "age",
            "IF(age = earned_at, earned, 0) AS revenue",
            "IF(age = earned_at, total, total - earned) AS cumulative_revenue",
            "cost",
        )
        # Without the explicit cast, Spark would round the cost to two decimal places for this comparison.
        .withColumn(
            "paid_back", col("cumulative_revenue").cast(COST_TYPE) >= col("cost")
        )
    )


def estimate_revenue_quantiles(
    conversions: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of revenue per tenant and channel, and per channel overall.

    Each estimate is an observed revenue value with a relative rank error of at most `1 / accuracy`.
    """
    with_revenue = conversions.filter("revenue IS NOT NULL").withColumn(
        "channel", fill_unknown_channel("last_touch")
    )
    quantiles = with_revenue.groupingSets(
        [["tenant_id", "channel"], ["channel"]], "tenant_id", "channel"
    ).agg(
        count("*").alias("conversions"),
        percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return quantiles.selectExpr(
        "tenant_id",
        "channel",
        "conversions",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99",
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
