"""Data quality and reconciliation jobs that measure and explain discrepancies in the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendtrace.operators import feeds, lost_spend, matching, reconciliation
from spendtrace.plans.flow import Flow
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources, read_table
from spendtrace.sources.scratch import materialize


def ledger_revenue_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how much of each contact's reported revenue is duplicated or from foreign ledgers, and what is missed."""
    flow = Flow.open(spark, data_dir, settings.corrected(count_revenue_once=False))
    credited = flow.credit(flow.ledger_buyers).withColumnRenamed(
        "entity_id", "contact_id"
    )
    return reconciliation.audit_revenue(
        credited, flow.contact_values, flow.sources["invoices"], flow.registry
    )


def unmatched_buyers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List buyers excluded from the report and why: no match key, no lead, no sale date, or a lead after the sale."""
    return matching.find_unmatched_buyers(
        Flow.open(spark, data_dir, settings).buyer_sightings
    )


def conflicting_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find sales re-uploaded with a different date or amount, and show which version the report counts."""
    flow = Flow.open(spark, data_dir, settings)
    return reconciliation.find_conflicting_sales(
        flow.sources["uploaded_sales"], flow.credit(flow.upload_buyers)
    )


def account_match_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Identify external accounts that match no tenant, multiple tenants, or the wrong tenant by substring."""
    flow = Flow.open(spark, data_dir, settings.corrected(whole_account_ids=False))
    accounts = materialize(
        reconciliation.get_external_accounts(flow.sources, settings), "accounts"
    )
    return reconciliation.audit_accounts(accounts, flow.bridge)


def feed_overlap_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the change in monthly ad cost caused by days that appear in both the final and the recent feed."""
    reported_flow = Flow.open(
        spark, data_dir, settings.corrected(prefer_final_feed=False)
    )
    corrected_flow = reported_flow.over(reported_flow.sources, prefer_final_feed=True)
    return feeds.audit_feed_overlap(reported_flow.ad_costs, corrected_flow.ad_costs)


def social_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find social campaign-days with conflicting readings, and flag whether the most frequent one is unambiguous."""
    return feeds.find_social_anomalies(read_table(spark, data_dir, "ad_days"))


def ad_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from each campaign's feed, where spend may be unreported."""
    sources = Sources.from_parquet(spark, data_dir)
    return feeds.find_feed_gaps(sources["ad_days"], sources["pro_days"])


def campaign_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of each campaign name, since the daily cost tables split a renamed campaign."""
    return feeds.build_name_history(read_table(spark, data_dir, "ad_days"))


def unattributed_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find monthly spend omitted from the report because no conversion is attributed to its channel."""
    flow = Flow.open(spark, data_dir, settings)
    conversions = flow.with_last_touch(flow.conversions)
    return reconciliation.find_unattributed_spend(
        flow.monthly_costs, conversions, settings.last_touch_rules
    )


def retainer_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile billed retainers against the daily costs, showing the months in which they are dropped."""
    flow = Flow.open(spark, data_dir, settings)
    return reconciliation.reconcile_retainers(flow.retainers, flow.traffic_costs)


def paid_clicks_vs_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare clicks billed by ad platforms with sessions recorded on the site to detect broken tracking."""
    flow = Flow.open(spark, data_dir, settings)
    return feeds.compare_clicks_to_sessions(flow.ad_costs, flow.daily_traffic)


def dropped_ad_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List campaign-days on all three ad platforms whose clicks or spend are in no tenant's dated costs, and why."""
    return lost_spend.find_dropped_spend(
        Sources.from_parquet(spark, data_dir), settings
    )
