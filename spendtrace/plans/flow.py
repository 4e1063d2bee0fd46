"""Pipeline that composes the operators, from the raw tables to the report."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from spendtrace.operators import (
    ads,
    keys,
    leads,
    ledger,
    matching,
    report,
    retainers,
    sessions,
    traffic,
)
from spendtrace.operators.joins import union_by_name
from spendtrace.operators.tenants import ACCOUNTS, AccountBridge
from spendtrace.session import run_concurrently
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources
from spendtrace.sources.scratch import materialize


class Flow:
    """Intermediate tables shared between jobs, exposed as lazy DataFrames over one set of sources.

    Each table's plan is built on first access, so a job reads only the sources it needs. Pass `accounts` to limit
    the bridge table to the external account types that a job uses, which makes it smaller.
    """

    def __init__(
        self,
        sources: Sources,
        settings: Settings = DEFAULT_SETTINGS,
        accounts: Collection[str] = tuple(ACCOUNTS),
    ):
        self.sources = sources
        self.settings = settings
        self._accounts = accounts
        self._bridge: AccountBridge | None = None
        self._bridging = Lock()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        **options,
    ) -> Flow:
        """Create a flow from a directory of Parquet tables."""
        return cls(Sources.from_parquet(spark, data_dir), settings, **options)

    @classmethod
    def through(
        cls,
        bridge: AccountBridge,
        sources: Sources,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> Flow:
        """Create a flow that looks up tenants in an already materialized bridge table."""
        flow = cls(sources, settings)
        flow._bridge = bridge
        return flow

    def over(self, sources: Sources, **corrections: bool) -> Flow:
        """Create a flow over different sources that reuses this flow's bridge table, regardless of `corrections`."""
        new_flow = Flow(sources, self.settings.corrected(**corrections))
        new_flow._bridge = self.bridge
        return new_flow

    def with_accounts_of(self, tenants: DataFrame) -> Flow:
        """Create a flow whose external accounts, and therefore costs, are limited to the `tenant_id`s in `tenants`."""
        new_flow = Flow(self.sources, self.settings)
        new_flow._bridge = self.bridge.of_tenants(tenants)
        return new_flow

    @property
    def registry(self) -> DataFrame:
        """Each tenant's accounts in external systems."""
        return self.sources["registry"]

    @property
    def bridge(self) -> AccountBridge:
        """Mapping from external accounts to tenants. Materialized on first access because all sources share it."""
        with self._bridging:
            self._bridge = self._bridge or AccountBridge.of(
                self.registry, self.settings, self._accounts
            )
        return self._bridge

    @cached_property
    def form_records(self) -> DataFrame:
        """Cleaned form submissions, before deduplication."""
        return leads.form_records(self.sources["web_forms"], self.settings)

    @cached_property
    def call_records(self) -> DataFrame:
        """Identified calls joined to their tenants, before deduplication."""
        return leads.call_records(self.sources["phone_calls"], self.bridge)

    @cached_property
    def lead_records(self) -> DataFrame:
        """Union of form and call records, before deduplication."""
        return union_by_name(self.form_records, self.call_records)

    @cached_property
    def leads(self) -> DataFrame:
        """Deduplicated leads, with one row per form submission or call."""
        return leads.deduplicate_leads(self.lead_records)

    @cached_property
    def identities(self) -> DataFrame:
        """One row per tenant, phone, email, method and visitor."""
        return leads.lead_identities(self.leads)

    @cached_property
    def ledger_summary(self) -> DataFrame:
        """Match keys and totals per ledger contact, written on first access and bucketed for all downstream steps."""
        tables = (
            self.sources[name] for name in ("contacts", "contact_phones", "invoices")
        )
        return ledger.bucket_by_contact(ledger.ledger_summary(*tables, self.settings))

    @cached_property
    def ledger_buyers(self) -> DataFrame:
        """Buyer match keys of invoiced ledger contacts. The lead records they join to are prepared concurrently."""
        summary, _ = run_concurrently(
            self.registry.sparkSession,
            lambda: self.ledger_summary,
            lambda: self.lead_records,
        )
        return matching.ledger_buyers(
            ledger.customer_match_keys(summary, self.bridge, self.settings)
        )

    @cached_property
    def upload_buyers(self) -> DataFrame:
        """Buyer match keys of uploaded sales."""
        return matching.upload_buyers(
            keys.extract_sale_match_keys(self.sources["uploaded_sales"], self.settings)
        )

    @cached_property
    def buyers(self) -> DataFrame:
        """Union of ledger and upload buyer keys, so that leads are scanned and aggregated only once."""
        return union_by_name(self.ledger_buyers, self.upload_buyers)

    def credit(self, buyers: DataFrame) -> DataFrame:
        """Join each buyer to its earliest matching lead and add the lead's `month`, dropping unmatched buyers."""
        return report.with_month(
            matching.match_first_leads(buyers, self.lead_records, self.settings),
            "lead_date",
        )

    @cached_property
    def contact_values(self) -> DataFrame:
        """Lifetime revenue per tenant and contact, with the number of times it is counted."""
        return ledger.contact_values(self.ledger_summary, self.bridge, self.settings)

    @cached_property
    def revenue_lines(self) -> DataFrame:
        """Individual invoice lines that count towards contact revenue. See `ledger.scope_revenue_lines`."""
        invoice_lines = ledger.revenue_invoices(
            self.sources["invoices"], self.settings.corrections.count_null_status
        )
        return ledger.scope_revenue_lines(invoice_lines, self.bridge, self.settings)

    @cached_property
    def conversions(self) -> DataFrame:
        """All conversions with their matched lead and revenue."""
        return self.credit(self.buyers)

    def with_last_touch(self, df: DataFrame) -> DataFrame:
        """Add the `last_touch` for each row's `client_id`, based on the full session history."""
        return sessions.attach_last_touch(
            df, self.sources["web_sessions"], self.settings.last_touch_rules
        )

    @cached_property
    def attributed(self) -> DataFrame:
        """All conversions with their matched lead, revenue and last-touch attribution."""
        return self.with_last_touch(self.conversions)

    @cached_property
    def enquirers(self) -> DataFrame:
        """All enquirers with their first lead and first sale, if any."""
        return matching.enquirers(self.buyers, self.lead_records, self.settings)

    @cached_property
    def buyer_sightings(self) -> DataFrame:
        """All buyers with their lead match status and match type."""
        return matching.buyer_sightings(
            self.buyers,
            self.sources["uploaded_sales"],
            self.lead_records,
            self.settings,
        )

    @cached_property
    def search_costs(self) -> DataFrame:
        """Daily cost on the search platform."""
        readings = ads.get_search_readings(
            self.sources["ad_days"], self.bridge, self.settings
        )
        return ads.compute_search_daily_cost(readings, self.settings)

    @cached_property
    def social_costs(self) -> DataFrame:
        """Daily cost on the social platform."""
        readings = ads.get_social_readings(
            self.sources["ad_days"], self.bridge, self.settings
        )
        return ads.compute_social_daily_cost(readings, self.settings)

    @cached_property
    def pro_costs(self) -> DataFrame:
        """Daily cost on the professional network."""
        daily_stats = self.sources["pro_days"]
        campaigns = self.sources["pro_campaigns"]
        return ads.compute_pro_daily_cost(
            daily_stats, campaigns, self.bridge, self.settings
        )

    @cached_property
    def ad_costs(self) -> DataFrame:
        """Daily cost on all three ad platforms."""
        return report.daily_costs(
            search=self.search_costs, social=self.social_costs, pro=self.pro_costs
        )

    @cached_property
    def daily_traffic(self) -> DataFrame:
        """Sessions per tenant, day and channel."""
        return traffic.aggregate_daily_sessions(
            self.sources["site_traffic"], self.bridge, self.settings
        )

    @cached_property
    def retainers(self) -> DataFrame:
        """Retainer billed per tenant and month."""
        return retainers.aggregate_monthly_retainers(
            self.sources["invoices"], self.bridge, self.settings
        )

    @cached_property
    def traffic_costs(self) -> DataFrame:
        """Daily site traffic not covered by an ad feed, with the amortized retainer as the SEO cost."""
        return retainers.amortize_retainer(
            self.daily_traffic, self.retainers, self.bridge
        )

    @cached_property
    def daily_costs(self) -> DataFrame:
        """Daily clicks and cost for all channels."""
        return union_by_name(
            self.ad_costs, report.daily_costs(traffic=self.traffic_costs)
        )

    @cached_property
    def monthly_costs(self) -> DataFrame:
        """Cost per tenant, channel and month."""
        return report.aggregate_monthly_cost(self.daily_costs)

    def report(self, month: date | None = None) -> DataFrame:
        """Build the channel ROI report for one lead month, or for all months if none is given.

        First leads, lifetime revenue and last touches always require the full history. Only the cost sources
        can be filtered to the month.
        """

        def build_conversions() -> DataFrame:
            return (
                self.with_last_touch(report.filter_month(self.conversions, month))
                if month
                else self.attributed
            )

        def build_costs() -> DataFrame:
            cost_flow = (
                self.over(self.sources.during(month.replace(day=1))) if month else self
            )
            return materialize(cost_flow.monthly_costs, "monthly-costs")

        return report.compute_channel_roi(
            *run_concurrently(
                self.registry.sparkSession, build_conversions, build_costs
            )
        )
