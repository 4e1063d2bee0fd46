"""Build the monthly ROI report from conversions and daily costs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from spendtrace.functions.dates import truncate_to_month
from spendtrace.functions.money import safe_divide
from spendtrace.operators.joins import union_by_name

COHORT_KEY = ("tenant_id", "month", "last_touch")
REPORT_KEY = ("month", "tenant_id", "last_touch", "method")
REPORT_SCHEMA = (
    "month date, tenant_id string, last_touch string, method string, revenue decimal(38,2), "
    "conversions bigint, cost decimal(38,6), roi double, distinct_businesses bigint, "
    "distinct_customers bigint"
)


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    """Add `month`, which is `date_col` truncated to the first day of its month."""
    return df.withColumn("month", truncate_to_month(date_col))


def filter_month(df: DataFrame, month: date) -> DataFrame:
    """Filter to the month that contains the given date."""
    return df.filter(col("month") == month.replace(day=1))


def daily_costs(**costs_by_origin: DataFrame) -> DataFrame:
    """Union daily cost tables, using each keyword as the `origin` of its rows."""
    return union_by_name(
        *(
            df.select(lit(origin).alias("origin"), "*")
            for origin, df in costs_by_origin.items()
        )
    )


def aggregate_monthly_cost(costs: DataFrame) -> DataFrame:
    """Sum daily costs to `(tenant_id, channel, month, cost)`. A channel with no cost keeps its row, with null cost."""
    by_month = with_month(costs, "cost_date").groupBy("tenant_id", "channel", "month")
    return by_month.agg(F.sum("cost").alias("cost"))


def attach_monthly_cost(
    cohorts: DataFrame, monthly_costs: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the `cost` of each row's last-touch channel. Aggregate first so that each cohort has few rows."""
    return cohorts.join(
        monthly_costs.withColumnRenamed("channel", "last_touch"), list(COHORT_KEY), how
    )


def compute_channel_roi(conversions: DataFrame, monthly_costs: DataFrame) -> DataFrame:
    """Compute revenue, cost and ROI per `REPORT_KEY`.

    Each method's row repeats the channel's full cost, so cost is not additive across rows, and
    spend without a conversion is omitted. `returns.compute_roi_rollup` has neither limitation.
    """
    totals = conversions.groupBy(*REPORT_KEY).agg(
        F.sum("revenue").alias("revenue"),
        count("*").alias("conversions"),
        count_distinct("client_id").alias("distinct_customers"),
    )
    with_roi = attach_monthly_cost(totals, monthly_costs).withColumn(
        "roi", safe_divide("revenue", "cost")
    )
    # The tenant is part of the key, so every row covers exactly one business.
    return with_roi.selectExpr(
        *REPORT_KEY,
        "revenue",
        "conversions",
        "cost",
        "roi",
        "1L AS distinct_businesses",
        "distinct_customers",
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a single month's report by tenant, channel and method."""
    return report.orderBy("tenant_id", "last_touch", "method")
