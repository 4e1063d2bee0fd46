"""Estimate the lift in leads after a campaign launch, using tenants with no launch as the control group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, expr, lit, sequence

from spendtrace.functions.dates import to_local_date
from spendtrace.functions.money import safe_divide
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.settings import Settings

CAMPAIGN_KEY = ("tenant_id", "channel", "campaign_id")


def find_campaign_launches(ad_costs: DataFrame) -> DataFrame:
    """Return one row per `CAMPAIGN_KEY` with its `launch_date`, the first day with a positive cost."""
    paid_days = ad_costs.filter("cost > 0").dropna(
        subset=["tenant_id", "campaign_id", "cost_date"]
    )
    return paid_days.groupBy(*CAMPAIGN_KEY).agg(F.min("cost_date").alias("launch_date"))


def estimate_launch_lift(
    launches: DataFrame, identities: DataFrame, window_days: int, settings: Settings
) -> DataFrame:
    """Add tenant and control lead counts before and after each launch, and the estimated lift as `extra_leads`.

    Each period is `window_days` long, and the launch date falls in the second. The control group is the tenants
    with no launch in either period. To avoid joining every launch to every control tenant, daily counts are
    exploded to the launch dates whose windows contain them, and control totals are summed once per date.
    """
    leads = identities.dropna(subset=["tenant_id", "lead_utc"])
    events = union_by_name(
        leads.select(
            "tenant_id",
            to_local_date("lead_utc", settings.time_zone).alias("day"),
            lit(1).alias("lead"),
        ),
        launches.selectExpr("tenant_id", "launch_date AS day", "1 AS launch"),
    )
    period_counts = (
        events.groupBy("tenant_id", "day")
        .agg(count("lead").alias("leads"), count("launch").alias("launches"))
        .withColumn(
            "offset", explode(sequence(lit(-window_days), lit(window_days - 1)))
        )
        .groupBy("tenant_id", date_sub("day", "offset").alias("launch_date"))
        .agg(
            expr("sum(IF(offset < 0, leads, 0)) AS leads_before"),
            expr("sum(IF(offset < 0, 0, leads)) AS leads_after"),
            F.sum("launches").alias("launches"),
        )
    )
    control_columns = {
        f"control_{period}": expr(
            f"sum(IF(launches = 0, leads_{period}, 0)) OVER (PARTITION BY launch_date)"
        )
        for period in ("before", "after")
    }
    lift = col("leads_after") - col("leads_before") * safe_divide(
        "control_after", "control_before"
    )
    return lookup_join(
        launches,
        period_counts.withColumns(control_columns),
        ["tenant_id", "launch_date"],
        "inner",
    ).select(
        *launches.columns,
        "leads_before",
        "leads_after",
        *control_columns,
        (col("launches") - 1).alias("other_launches"),
        lift.alias("extra_leads"),
    )
