"""Jobs that attribute conversions to marketing channels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spendtrace.models import channel_value
from spendtrace.operators import attribution, sessions, touches
from spendtrace.plans.flow import Flow
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import read_table
from spendtrace.sources.scratch import materialize

LOOKBACK = timedelta(hours=720)
HALF_LIFE = timedelta(hours=168)

_LEAD_COLUMNS = ("client_id", "lead_utc")


def session_channels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each web session with its detailed marketing channel and the coarser label used in the report."""
    classified = sessions.classify_sessions(
        read_table(spark, data_dir, "web_sessions"), settings
    )
    return classified.select("client_id", "start_time", "session_channel", "last_touch")


def visitor_last_touch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the time and channel of each web visitor's latest session."""
    return sessions.get_latest_sessions(
        read_table(spark, data_dir, "web_sessions"), settings.last_touch_rules
    )


def last_touch_before_lead(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each conversion's latest session at or before its lead, so later visits receive no credit."""
    flow = Flow.open(spark, data_dir, settings)
    output_columns = (
        "path",
        "tenant_id",
        "entity_id",
        "month",
        "revenue",
        "last_touch",
    )
    conversions = materialize(
        flow.attributed.select(*output_columns, *_LEAD_COLUMNS), "conversions"
    )
    return touches.prior_touch(
        conversions, flow.sources["web_sessions"], settings.last_touch_rules
    ).selectExpr(
        *output_columns,
        "prior_time",
        "prior_touch",
        "NOT prior_touch <=> last_touch AS changed",
    )


def multi_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Attribute revenue to pre-lead sessions using first-touch, last-touch, linear and position-based models."""
    flow = Flow.open(spark, data_dir, settings)
    return attribution.compute_multi_touch_credit(
        _with_touches(flow, _materialize_converting_leads(flow), lookback),
        settings.session_rules,
    )


def time_decay_attribution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Attribute revenue across all of a visitor's earlier sessions, weighting recent ones more heavily."""
    flow = Flow.open(spark, data_dir, settings)
    leads = _materialize_converting_leads(flow)
    web_sessions = flow.sources["web_sessions"]
    return attribution.sum_shares(
        touches.compute_time_decay_shares(
            leads, web_sessions, settings.session_rules, half_life
        )
    )


def conversion_routes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Aggregate each tenant's conversion count and revenue by conversion path (sequence of channels)."""
    flow = Flow.open(spark, data_dir, settings)
    return attribution.aggregate_conversion_paths(
        _with_touches(flow, _materialize_converting_leads(flow), lookback),
        settings.session_rules,
    )


def markov_attribution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Compute each channel's removal effect: the drop in a tenant's conversion probability without that channel."""
    flow = Flow.open(spark, data_dir, settings)
    return channel_value.compute_removal_effects(
        _with_touches(flow, _materialize_enquirers(flow), lookback),
        settings.session_rules,
    )


def shapley_attribution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Split each tenant's conversion rate across channels by Shapley value (average marginal contribution)."""
    flow = Flow.open(spark, data_dir, settings)
    return channel_value.compute_shapley_values(
        _with_touches(flow, _materialize_enquirers(flow), lookback),
        settings.session_rules,
    )


def _materialize_converting_leads(flow: Flow) -> DataFrame:
    return materialize(
        attribution.aggregate_converting_leads(flow.conversions), "winning-leads"
    )


def _materialize_enquirers(flow: Flow) -> DataFrame:
    return materialize(
        flow.enquirers.select("tenant_id", "sale_date", *_LEAD_COLUMNS), "enquirers"
    )


def _with_touches(flow: Flow, leads: DataFrame, lookback: timedelta) -> DataFrame:
    return touches.summarize_lookback_touches(
        leads, flow.sources["web_sessions"], flow.settings.session_rules, lookback
    )
