"""Revenue, cost and time-to-sale analysis jobs that complement the monthly report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendtrace.models.bootstrap import bootstrap_roi_intervals
from spendtrace.operators import durations, launches, returns
from spendtrace.plans.flow import Flow
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources.scratch import materialize

OBSERVED_ON = date(2022, 10, 31)


def roi_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly ROI with tenant, channel and overall totals, counting each cost once."""
    flow = Flow.open(spark, data_dir, settings)
    return returns.compute_roi_rollup(
        returns.compute_channel_returns(flow.attributed, flow.monthly_costs)
    )


def roi_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly ROI by tenant and channel, with previous-month, trailing-quarter and cumulative values."""
    flow = Flow.open(spark, data_dir, settings)
    return returns.compute_roi_trend(
        returns.compute_channel_returns(flow.attributed, flow.monthly_costs)
    )


def channel_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the funnel of spend, clicks, enquirers and buyers by tenant, month and channel."""
    flow = Flow.open(spark, data_dir, settings)
    return returns.compute_channel_funnel(
        flow.with_last_touch(flow.enquirers), flow.daily_costs
    )


def cohort_payback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute cumulative revenue for each monthly lead cohort and when it pays back the channel's spend."""
    flow = Flow.open(spark, data_dir, settings)
    return returns.compute_cohort_payback(
        flow.attributed, flow.revenue_lines, flow.monthly_costs
    )


def days_to_sale_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the distribution of days from lead to sale by tenant, last-touch channel and method."""
    flow = Flow.open(spark, data_dir, settings)
    return durations.days_to_sale_distribution(flow.attributed)


def lead_conversion_curve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    observed_on: date = OBSERVED_ON,
) -> DataFrame:
    """Compute the cumulative conversion rate of enquirers by elapsed days, accounting for right-censored leads."""
    return durations.compute_conversion_curve(
        Flow.open(spark, data_dir, settings).enquirers, observed_on
    )


def approx_revenue_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate conversion revenue quantiles by tenant and channel, and across all tenants."""
    return returns.estimate_revenue_quantiles(
        Flow.open(spark, data_dir, settings).attributed
    )


def roi_bootstrap_interval(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bootstrap a 90% confidence interval for each channel's monthly ROI, which a few large sales can dominate."""
    flow = Flow.open(spark, data_dir, settings)
    return bootstrap_roi_intervals(flow.attributed, flow.monthly_costs)


def campaign_launch_lift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    days: int = 14,
) -> DataFrame:
    """Estimate the lift in leads after each campaign launch, using tenants with no launch in that window as controls."""
    flow = Flow.open(spark, data_dir, settings)
    campaign_launches = materialize(
        launches.find_campaign_launches(flow.ad_costs), "launches"
    )
    return launches.estimate_launch_lift(
        campaign_launches, flow.identities, days, settings
    )
