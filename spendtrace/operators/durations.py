"""Time-to-conversion statistics from lead to sale.

Durations are whole days, so each group is first aggregated into a histogram. Window functions then run over one
row per day of history, regardless of group size, and the results are exact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    least,
    lit,
    product,
)


def days_to_sale_distribution(conversions: DataFrame) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum of `days_to_sale` per tenant, last touch and method."""
    group_keys = ("tenant_id", "last_touch", "method")
    group_window = Window.partitionBy(*group_keys)
    histogram = conversions.groupBy(*group_keys, "days_to_sale").count()
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("days_to_sale")),
            "total": F.sum("count").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"min(days_to_sale) FILTER (WHERE reached * 100 >= total * {percent})"
        )

    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("conversions"),
        expr("sum(IF(days_to_sale = 0, count, 0)) AS same_day"),
        expr("sum(days_to_sale * count) / sum(count) AS mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days_to_sale").alias("max_days"),
    )


def compute_conversion_curve(enquirers: DataFrame, as_of_date: date) -> DataFrame:
    """Compute the Kaplan-Meier cumulative conversion rate by days since the lead, per tenant and method.

    Enquirers who have not converted by `as_of_date` are right-censored at that date.
    """
    cutoff = lit(as_of_date)
    is_converted = col("sale_date") <= cutoff
    histogram = (
        enquirers.filter(col("lead_date") <= cutoff)
        .groupBy(
            "tenant_id",
            "method",
            datediff(least("sale_date", cutoff), "lead_date").alias("days"),
        )
        .agg(count("*").alias("leaving"), count_if(is_converted).alias("buyers"))
    )
    group_window = Window.partitionBy("tenant_id", "method")
    survival = product(expr("1 - buyers / at_risk")).over(group_window.orderBy("days"))
    return (
        histogram.withColumn(
            "at_risk", F.sum("leaving").over(group_window.orderBy(desc("days")))
        )
        .filter("buyers > 0")
        .select(
            "tenant_id",
            "method",
            "days",
            "at_risk",
            "buyers",
            (1 - survival).alias("converted_share"),
        )
    )
