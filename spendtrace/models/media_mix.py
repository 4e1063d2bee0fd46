"""Media mix model: the effect of daily ad spend on new leads, estimated without visitor tracking."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    map_from_arrays,
    sort_array,
    struct,
    unix_date,
)

from spendtrace.functions.dates import to_local_date
from spendtrace.functions.kernels import run_kernel
from spendtrace.settings import Settings

# Coefficients are expressed as new leads per this amount of adstocked spend.
SPEND_UNIT = 100


def fit_media_mix(
    adstock_series: DataFrame,
    identities: DataFrame,
    settings: Settings,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit one ridge regression per tenant, with an unpenalised intercept, returning `(tenant_id, term, coefficient, days)`.

    `adstock_series` comes from `spend.build_adstock_series`. Leads are also aggregated by day, so the size of each
    fit is bounded by the number of days, however large the tenant.
    """
    spend = adstock_series.groupBy("tenant_id", "opens", "days").agg(
        sort_array(collect_list(struct("channel", "carried"))).alias("inputs")
    )
    daily_leads = (
        identities.filter("lead_utc IS NOT NULL")
        .groupBy(
            "tenant_id",
            unix_date(to_local_date("lead_utc", settings.time_zone)).alias("day"),
        )
        .count()
        .groupBy("tenant_id")
        .agg(collect_list(struct("day", "count")).alias("leads"))
    )
    coefficients = run_kernel(
        partial(_fit_ridge, penalty),
        "inputs.carried",
        unix_date("opens"),
        "leads.day",
        "leads.count",
    )
    terms = map_from_arrays(array_append("inputs.channel", "intercept"), coefficients)
    return spend.join(daily_leads, "tenant_id", "left").select(
        "tenant_id",
        explode(terms).alias("term", "coefficient"),
        col("days").cast("bigint"),
    )


def _fit_ridge(
    penalty: float,
    carried: np.ndarray,
    opens: int,
    lead_days: np.ndarray | None,
    counts: np.ndarray | None,
) -> np.ndarray:
    """Return the ridge coefficient of each channel, followed by the intercept."""
    spend = np.stack(carried, axis=1) / SPEND_UNIT
    leads = np.zeros(len(spend))
    if lead_days is not None:
        in_range = (lead_days >= opens) & (lead_days < opens + len(spend))
        leads[lead_days[in_range] - opens] = counts[in_range]
    centred = spend - spend.mean(axis=0)
    slopes = np.linalg.solve(
        centred.T @ centred + penalty * np.eye(len(carried)),
        centred.T @ (leads - leads.mean()),
    )
    return np.append(slopes, leads.mean() - spend.mean(axis=0) @ slopes)
