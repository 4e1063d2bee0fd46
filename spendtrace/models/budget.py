"""Budget allocation across channels with diminishing returns.

Monthly enquirers for a tenant and channel are modelled as `scale * cost ** elasticity`. Elasticity is estimated
per channel, pooled across all tenants; scale and revenue per enquirer are tenant-specific.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from spendtrace.functions.dates import add_months, truncate_to_month
from spendtrace.functions.kernels import run_kernel
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.returns import CHANNEL_MONTH_KEY

ELASTICITY_GRID = [step / 20 for step in range(1, 19)]
# Prior strength, in enquirers, for shrinking a channel's revenue per enquirer towards the tenant average.
PRIOR_ENQUIRERS = 20
# Number of months averaged to set the budget, and the maximum factor by which a channel's spend may change.
BASELINE_MONTHS = 3
MAX_SHIFT = 2.0


def build_channel_history(outcomes: DataFrame, monthly_costs: DataFrame) -> DataFrame:
    """Aggregate `cost`, `enquirers` and `revenue` by `CHANNEL_MONTH_KEY`, keeping months with a positive cost.

    Args:
        outcomes: Rows with a `last_touch` and a `lead_date`: enquirers, flagged by `enquired`, and
            conversions, with their `revenue`.
        monthly_costs: Cost per tenant, channel and month.
    """
    attributed = outcomes.withColumns(
        {"month": truncate_to_month("lead_date"), "channel": col("last_touch")}
    )
    totals = (
        union_by_name(attributed, monthly_costs)
        .groupBy(*CHANNEL_MONTH_KEY)
        .agg(
            F.sum("cost").cast("double").alias("cost"),
            count_if("enquired").alias("enquirers"),
            coalesce(F.sum("revenue").cast("double"), lit(0.0)).alias("revenue"),
        )
    )
    return totals.dropna().filter("cost > 0")


def estimate_elasticities(history: DataFrame) -> DataFrame:
    """Return `(channel, elasticity)` from a grid search that maximises the Poisson likelihood under a weak prior.

    Each tenant's scale is profiled out, so only within-tenant variation in spend informs the estimate, and
    months with zero enquirers need no special handling.
    """
    candidates = history.withColumn("elasticity", explode(lit(ELASTICITY_GRID)))
    log_likelihood = "elasticity * sum(enquirers * ln(cost)) - sum(enquirers) * ln(sum(pow(cost, elasticity)))"
    return (
        candidates.groupBy("tenant_id", "channel", "elasticity")
        .agg(expr(log_likelihood).alias("likelihood"))
        .groupBy("channel", "elasticity")
        .agg(expr("sum(likelihood) + ln(elasticity * (1 - elasticity)) AS posterior"))
        .groupBy("channel")
        .agg(max_by("elasticity", "posterior").alias("elasticity"))
    )


def allocate_budget(
    history: DataFrame, month: date, measurable_channels: Collection[str]
) -> DataFrame:
    """Reallocate each tenant's recent monthly budget to equalise the marginal return across channels.

    Args:
        history: Materialised output of `build_channel_history`. Only the months before `month` are used.
        month: The month to plan.
        measurable_channels: Channels that can appear as a last touch. All others keep their current spend.
    """
    past_months = history.filter(col("month") < month)
    is_recent = col("month") >= add_months(month, -BASELINE_MONTHS)
    channel_stats = (
        lookup_join(
            past_months, estimate_elasticities(past_months), ["channel"], "inner"
        )
        .groupBy("tenant_id", "channel", "elasticity")
        .agg(
            (F.sum(when(is_recent, col("cost"))) / BASELINE_MONTHS).alias(
                "current_spend"
            ),
            expr("sum(enquirers) / sum(pow(cost, elasticity)) AS scale"),
            F.sum("enquirers").alias("enquirers"),
            greatest(F.sum("revenue"), lit(0.0)).alias("revenue"),
        )
    )
    tenant_window = Window.partitionBy("tenant_id")
    tenant_avg = coalesce(
        try_divide(
            F.sum("revenue").over(tenant_window), F.sum("enquirers").over(tenant_window)
        ),
        lit(0.0),
    )
    revenue_per_enquirer = (col("revenue") + PRIOR_ENQUIRERS * tenant_avg) / (
        col("enquirers") + PRIOR_ENQUIRERS
    )
    revenue_scale = when(
        col("channel").isin(*measurable_channels), col("scale") * revenue_per_enquirer
    )
    response_curves = (
        channel_stats.withColumn("earning", revenue_scale)
        .filter("current_spend IS NOT NULL")
        .groupBy("tenant_id")
        .agg(
            collect_list(
                struct("channel", "current_spend", "elasticity", "earning")
            ).alias("curves")
        )
    )
    proposed_spend = run_kernel(
        _rebalance, "curves.current_spend", "curves.elasticity", "curves.earning"
    )
    proposals = response_curves.withColumn("proposed_spend", proposed_spend).select(
        "tenant_id", inline(arrays_zip("curves", "proposed_spend"))
    )
    return proposals.select("*", "curves.*").selectExpr(
        "tenant_id",
        f"DATE '{month}' AS month",
        "channel",
        "IF(earning IS NULL, NULL, elasticity) AS elasticity",
        "current_spend",
        "proposed_spend",
        "earning * pow(current_spend, elasticity) AS current_revenue",
        "earning * pow(proposed_spend, elasticity) AS expected_revenue",
        "earning * elasticity * pow(proposed_spend, elasticity - 1) AS marginal_return",
    )


def _rebalance(
    current: np.ndarray, power: np.ndarray, earning: np.ndarray
) -> np.ndarray:
    """Return one tenant's spend per channel, bisecting on the marginal return until the total equals the budget."""
    if not (earning > 0).any():
        return current
    max_log_shift = np.where(np.isnan(earning), 0, np.log(MAX_SHIFT))
    # Floor the coefficient so that a zero-revenue channel has the lowest priority but can absorb leftover budget.
    log_gain = np.log(np.fmax(earning, 1e-12) * power)

    def compute_spend(log_return: float) -> np.ndarray:
        log_shift = (log_gain - log_return) / (1 - power) - np.log(current)
        return current * np.exp(np.clip(log_shift, -max_log_shift, max_log_shift))

    low, high = -200.0, 200.0
    for _ in range(56):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if compute_spend(mid).sum() > current.sum() else (low, mid)
        )
    return compute_spend(high)
