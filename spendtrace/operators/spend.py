"""Analyses of daily ad cost. Each tenant and channel's time series has one row per day, so it is always small."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    posexplode,
    row_number,
    size,
    unix_date,
)

from spendtrace.functions.dates import truncate_to_month
from spendtrace.functions.money import COST_TYPE, safe_divide
from spendtrace.sources.scratch import materialize

SERIES_KEY = ("tenant_id", "channel")


def aggregate_daily_cost(ad_costs: DataFrame) -> DataFrame:
    """Sum `cost` per tenant, channel and day, dropping rows with a null tenant or date."""
    valid_costs = ad_costs.dropna(subset=["tenant_id", "cost_date"])
    return valid_costs.groupBy(*SERIES_KEY, "cost_date").agg(
        F.sum("cost").alias("cost")
    )


def build_adstock_series(ad_costs: DataFrame, retention_rate: float) -> DataFrame:
    """Return one row per tenant and channel, with daily arrays of length `days` from the tenant's first date, `opens`.

    `costs` is zero-filled on days without spend. `carried` is the adstock: each day's cost plus `retention_rate`
    times the previous day's `carried`, a recurrence that window functions cannot express.
    """
    series = (
        aggregate_daily_cost(ad_costs)
        .groupBy(*SERIES_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(cost_date AS day, coalesce(cost, 0) AS cost))) AS spent"
            ),
            F.min("cost_date").alias("first_day"),
            F.max("cost_date").alias("last_day"),
        )
    )
    tenant_window = Window.partitionBy("tenant_id")
    zero_sql = f"CAST(0 AS {COST_TYPE})"
    gap_days_sql = (
        "datediff(today.day, coalesce(date_add(get(spent, index - 1).day, 1), opens))"
    )
    padded_cost_sql = (
        f"array_append(array_repeat({zero_sql}, {gap_days_sql}), today.cost)"
    )
    filled_costs_sql = f"flatten(transform(spent, (today, index) -> {padded_cost_sql}))"
    return (
        series.withColumns(
            {
                "opens": F.min("first_day").over(tenant_window),
                "closes": F.max("last_day").over(tenant_window),
            }
        )
        .selectExpr(
            *SERIES_KEY,
            "opens",
            "datediff(closes, opens) + 1 AS days",
            f"concat({filled_costs_sql}, array_repeat({zero_sql}, datediff(closes, last_day))) AS costs",
        )
        .withColumn("carried", _adstock(col("costs"), retention_rate))
    )


def _adstock(costs: Column, retention_rate: float) -> Column:
    """Compute adstock for a batch of series with a vectorized prefix scan. Each pass doubles the lookback."""

    def compute_adstock(series: pa.Array) -> pa.Array:
        adstock = series.flatten().to_numpy().copy()
        lengths = series.value_lengths().to_numpy()
        offsets = np.concatenate([[0], lengths.cumsum()])
        day_index = np.arange(len(adstock)) - np.repeat(offsets[:-1], lengths)
        for lag in 2 ** np.arange(int(day_index.max(initial=0)).bit_length()):
            adstock[lag:] += np.where(
                day_index[lag:] >= lag, retention_rate**lag * adstock[:-lag], 0
            )
        return pa.ListArray.from_arrays(offsets, adstock)

    return arrow_udf(compute_adstock, "array<double>")(costs.cast("array<double>"))


def spend_carryover(series: DataFrame) -> DataFrame:
    """Explode `build_adstock_series` output to one row per day."""
    exploded = series.select(
        *SERIES_KEY,
        "opens",
        posexplode(arrays_zip("costs", "carried")).alias("day", "spend"),
    )
    return exploded.selectExpr(
        *SERIES_KEY,
        "date_add(opens, day) AS cost_date",
        "spend.costs AS cost",
        "spend.carried",
    )


def rank_top_campaigns(ad_costs: DataFrame, places: int) -> DataFrame:
    """Return the top `places` campaigns by cost per tenant and month, with their latest names and share of cost."""
    tenant_month_key = ["tenant_id", "month"]
    latest_name_sql = "(min(struct(-unix_date(cost_date), campaign)) FILTER (WHERE campaign IS NOT NULL)).campaign"
    campaigns = materialize(
        ad_costs.dropna(subset=["tenant_id", "cost_date", "campaign_id", "cost"])
        .groupBy(
            "tenant_id",
            truncate_to_month("cost_date").alias("month"),
            "channel",
            "campaign_id",
        )
        .agg(
            expr(latest_name_sql).alias("campaign"),
            F.sum("clicks").alias("clicks"),
            F.sum("cost").alias("cost"),
        ),
        "campaign-months",
    )
    # Spark applies the limit on `place` in every task before the shuffle, so large tenants do not cause skew.
    rank_window = Window.partitionBy(*tenant_month_key).orderBy(
        desc("cost"), "channel", "campaign_id"
    )
    top_campaigns = campaigns.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= places)
    totals = campaigns.groupBy(*tenant_month_key).agg(F.sum("cost").alias("total"))
    return top_campaigns.join(totals, tenant_month_key).select(
        *tenant_month_key,
        "place",
        "channel",
        "campaign_id",
        "campaign",
        "clicks",
        "cost",
        safe_divide("cost", "clicks").alias("cost_per_click"),
        safe_divide("cost", "total").alias("cost_share"),
    )


def detect_spend_spikes(
    ad_costs: DataFrame,
    lookback_days: int = 28,
    min_days: int = 7,
    spike_factor: int = 3,
) -> DataFrame:
    """Return the days whose cost exceeds `spike_factor` times the series' median over the preceding `lookback_days`."""
    day_window = Window.partitionBy(*SERIES_KEY).orderBy(unix_date("cost_date"))
    history = collect_list("cost").over(day_window.rangeBetween(-lookback_days, -1))
    return (
        aggregate_daily_cost(ad_costs.filter("cost IS NOT NULL"))
        .withColumn("history", history)
        .filter(size("history") >= min_days)
        .selectExpr(
            *SERIES_KEY,
            "cost_date",
            "cost",
            "CAST(size(history) AS BIGINT) AS history_days",
            "get(sort_array(history), CAST((size(history) - 1) div 2 AS INT)) AS usual_cost",
        )
        .filter(
            (col("cost") > spike_factor * col("usual_cost")) & (col("usual_cost") > 0)
        )
        .withColumn("ratio", safe_divide("cost", "usual_cost"))
    )
