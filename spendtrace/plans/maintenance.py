"""Incremental refresh of the published report, recomputing only the rows that a new batch can affect.

The report is stored alongside the two tables it aggregates: conversions and monthly costs. Each changed record in a
batch is mapped to its keys, and from those to the dependent rows:

    form or call          buyers with the same phone or email
    invoice or contact    buyers with that contact id
    uploaded sale         that sale
    web session           that visitor's conversions
    ad or traffic row     that month's costs

Affected rows are recomputed from their full history, with the raw tables filtered to that history before aggregation.
Stored values are replaced rather than incremented, so it is safe to replay a batch or to include unchanged rows in it.

The registry is updated in place rather than appended to, so batches cannot be relied on to capture its changes. Instead,
a snapshot of the accounts used for the report is stored, and any tenant whose accounts differ from the snapshot has its
buyers and all its costs recomputed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from spendtrace.functions.text import extract_digits
from spendtrace.operators import keys, ledger, matching, publishing, report, retainers
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.keys import MATCH_KEY_COLUMNS
from spendtrace.operators.matching import LEDGER, UPLOAD
from spendtrace.operators.tenants import AccountBridge
from spendtrace.plans.flow import Flow
from spendtrace.session import run_concurrently
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources
from spendtrace.sources.dating import ROW_DATE_EXPRESSIONS
from spendtrace.sources.files import SharedPath
from spendtrace.sources.scratch import (
    detach_from_scope,
    materialize,
    materialize_concurrently,
    release_tables,
    scratch_scope,
)
from spendtrace.sources.tables import (
    UNDATED_PARTITION,
    VersionedTable,
    to_month_partition,
    collect_month_partitions,
)

_CONVERSIONS_SCHEMA = (
    "path string, tenant_id string, entity_id string, month date, method string, client_id string, "
    "revenue decimal(38,2), last_touch string"
)
_COSTS_SCHEMA = "tenant_id string, channel string, month date, cost decimal(38,6)"
_LISTINGS_SCHEMA = "tenant_id string, kind string, listing string, copies bigint"
_TENANT_MONTH_KEY = ("tenant_id", "month")


def open_report_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the report table in `folder`, partitioned by lead month."""
    return VersionedTable(spark, folder, report.REPORT_SCHEMA, dated_by="month")


@contextmanager
def shared_bridge(sources: Sources, settings: Settings) -> Iterator[AccountBridge]:
    """Yield a bridge table that can be reused across refreshes with the same registry, and delete it on exit."""
    with scratch_scope():
        bridge = Flow(sources, settings).bridge.by_kind()
        detach_from_scope(bridge.table)
    try:
        yield bridge
    finally:
        release_tables(bridge.table)


class IncrementalReport:
    """The published report (see `open_report_table`) and the stored tables used to refresh it.

    The report is updated in one atomic commit, so an interrupted run leaves either the old or the new version. A commit
    marker, written last, identifies the versions of all four tables and the settings. If there is no matching marker,
    the next refresh recomputes everything.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.report = open_report_table(spark, folder)
        self.conversions = VersionedTable(
            spark, f"{folder}/conversions", _CONVERSIONS_SCHEMA, dated_by="month"
        )
        self.costs = VersionedTable(
            spark, f"{folder}/costs", _COSTS_SCHEMA, dated_by="month"
        )
        self.listings = VersionedTable(spark, f"{folder}/listings", _LISTINGS_SCHEMA)
        self._spark = spark
        self._folder = folder
        self._settings = settings

    def refresh(
        self,
        sources: Sources,
        batch: Sources | None = None,
        bridge: AccountBridge | None = None,
    ) -> DataFrame:
        """Bring the report up to date with `sources` and return the result of `publishing.refresh`.

        That small result is the only scratch table left behind, so a long-running application can process many batches.

        Args:
            sources: The full history, including the batch.
            batch: At least the rows inserted or deleted since the last refresh, excluding registry changes.
                If omitted, everything is recomputed.
            bridge: The `shared_bridge` for the registry in `sources`, if it is already materialized.
        """
        flow = (
            Flow.through(bridge, sources, self._settings)
            if bridge
            else Flow(sources, self._settings)
        )
        changes = (
            self._patch(flow, batch) if self._seal().exists() else self._rebuild(flow)
        )
        if not (commit_marker := self._seal()).exists():
            commit_marker.publish_text(repr(self._settings))
        return changes

    def _patch(self, flow: Flow, batch: Sources | None) -> DataFrame:
        """Refresh only the changed tenant-months. The report must already be consistent with its stored tables."""
        with scratch_scope():
            restatements = self._restate(flow, batch)
            changed_keys = union_by_name(
                *(
                    restatement.changes.select(*_TENANT_MONTH_KEY)
                    for restatement in restatements
                )
            )
            stale_keys = detach_from_scope(
                materialize(changed_keys.distinct(), "stale-months")
            )
        months = {month for restatement in restatements for month in restatement.months}
        changes = publishing.refresh(
            self.report, self._patched_report(stale_keys, months)
        )
        release_tables(stale_keys)
        return changes

    def _rebuild(self, flow: Flow) -> DataFrame:
        """Run a full refresh. New tables are written directly, since there is no previous version to diff against."""
        with scratch_scope():
            if any(
                table.version().number
                for table in (self.conversions, self.costs, self.listings)
            ):
                self._restate(flow, None)
            else:
                run_concurrently(
                    self._spark,
                    lambda: self.conversions.replace(flow.attributed),
                    lambda: self.costs.replace(
                        _drop_incomplete_costs(flow.monthly_costs)
                    ),
                )
                self.listings.replace(flow.bridge.listings())
        return publishing.refresh(self.report, self._whole_report())

    def _restate(
        self, flow: Flow, batch: Sources | None
    ) -> Sequence[publishing.Restatement]:
        """Commit the changed conversions and costs, and return the restatement of each table."""
        changed_tenants = self._changed_tenants(flow)
        if batch is not None:
            tasks = (
                partial(func, flow, batch, changed_tenants)
                for func in (self._restated_conversions, self._restated_costs)
            )
        else:
            tasks = (
                lambda: publishing.Restatement(
                    self.conversions, self.conversions.read(), flow.attributed
                ),
                lambda: publishing.Restatement(
                    self.costs,
                    self.costs.read(),
                    _drop_incomplete_costs(flow.monthly_costs),
                ),
            )
        restatements = run_concurrently(self._spark, *tasks)
        run_concurrently(
            self._spark, *(restatement.commit for restatement in restatements)
        )
        if changed_tenants is not None:
            self.listings.replace(flow.bridge.listings())
        return restatements

    def _changed_tenants(self, flow: Flow) -> DataFrame | None:
        """Return tenants with an account added, removed or duplicated since the last refresh, or None if there are none."""
        all_listings = union_by_name(self.listings.read(), flow.bridge.listings())
        changed_listings = (
            all_listings.groupBy(*all_listings.columns)
            .count()
            .filter("count = 1 AND tenant_id IS NOT NULL")
        )
        tenants = materialize(
            changed_listings.select("tenant_id").distinct(), "changed-tenants"
        )
        return None if tenants.isEmpty() else tenants

    def _restated_conversions(
        self, flow: Flow, batch: Sources, tenants: DataFrame | None
    ) -> publishing.Restatement:
        existing_df = self.conversions.read()
        buyer_hash = when(
            col("path") == LEDGER, _hash_contact_buyer("entity_id")
        ).otherwise(_hash_sale_buyer("entity_id"))
        changed_buyers = _get_changed_buyers(flow, flow.over(batch))
        if tenants is not None:
            # Once a ledger is removed from a tenant, its buyers can only be found in the stored conversions.
            changed_buyers = changed_buyers.union(
                _filter_by_tenants(existing_df, tenants).select(buyer_hash)
            ).union(_get_current_buyers(flow, tenants))
        buyers, visitors = materialize_concurrently(
            changed_buyers=changed_buyers.distinct(),
            changed_visitors=batch["web_sessions"].select("client_id").distinct(),
        )
        affected_df = materialize(
            _get_affected_conversions(existing_df, buyer_hash, buyers, visitors),
            "touched-conversions",
        )
        visitor_only_df = affected_df.filter("NOT rematched").drop(
            "rematched", "last_touch"
        )
        recomputed_df = flow.with_last_touch(
            union_by_name(visitor_only_df, _compute_buyer_conversions(buyers, flow))
        )
        return publishing.Restatement(
            self.conversions, affected_df.drop("rematched"), recomputed_df
        )

    def _restated_costs(
        self, flow: Flow, batch: Sources, tenants: DataFrame | None
    ) -> publishing.Restatement:
        months = _get_affected_cost_months(flow, batch)
        is_affected_month = to_month_partition("month").isin(*months)
        cost_flow = flow.over(flow.sources.during(*map(date.fromisoformat, months)))
        existing_df = self.costs.read(months)
        recomputed_df = cost_flow.monthly_costs.filter(is_affected_month)
        if tenants is not None:
            existing_df = union_by_name(
                existing_df,
                _filter_by_tenants(self.costs.read(), tenants).filter(
                    ~is_affected_month
                ),
            )
            recomputed_df = union_by_name(
                recomputed_df,
                flow.with_accounts_of(tenants).monthly_costs.filter(~is_affected_month),
            )
        return publishing.Restatement(
            self.costs, existing_df, _drop_incomplete_costs(recomputed_df)
        )

    def _whole_report(self) -> DataFrame:
        return report.compute_channel_roi(self.conversions.read(), self.costs.read())

    def _patched_report(self, stale_keys: DataFrame, months: set[str]) -> DataFrame:
        """Return the published report with the tenant-months in `stale_keys` re-aggregated."""
        tables = (self.conversions, self.costs)
        input_dfs = (
            lookup_join(table.read(months), stale_keys, _TENANT_MONTH_KEY, "left_semi")
            for table in tables
        )
        return union_by_name(
            lookup_join(self.report.read(), stale_keys, _TENANT_MONTH_KEY, "left_anti"),
            report.compute_channel_roi(*input_dfs),
        )

    def _seal(self) -> SharedPath:
        versions = "-".join(
            str(table.version().number)
            for table in (self.report, self.conversions, self.costs)
        )
        settings_hash = hashlib.sha256(repr(self._settings).encode()).hexdigest()
        return SharedPath(
            self._spark, f"{self._folder}/seals/{versions}-{settings_hash}"
        )


def _hash_contact_buyer(contact_id: str) -> Column:
    """Return one hash key for all ledger buyers with the same contact id, since their revenue may be pooled."""
    return xxhash64(lit(LEDGER), contact_id)


def _hash_sale_buyer(sale_id: str) -> Column:
    return xxhash64(lit(UPLOAD), "tenant_id", sale_id)


def _filter_by_buyers(
    rows: DataFrame, buyer_hash: Column, buyers: DataFrame
) -> DataFrame:
    """Filter rows to the given buyers. Hash collisions are safe, as the extra buyer is also recomputed in full."""
    return lookup_join(
        rows.withColumn("buyer", buyer_hash), buyers, ["buyer"], "left_semi"
    ).drop("buyer")


def _get_affected_conversions(
    conversions: DataFrame, buyer_hash: Column, buyers: DataFrame, visitors: DataFrame
) -> DataFrame:
    """Return conversions that match `buyers` (flagged as `rematched`) or `visitors`. Both must be deduplicated."""
    flagged_df = lookup_join(
        conversions.withColumn("buyer", buyer_hash),
        buyers.withColumn("rematched", lit(True)),
        ["buyer"],
    )
    flagged_df = lookup_join(
        flagged_df.drop("buyer"),
        visitors.withColumn("revisited", lit(True)),
        ["client_id"],
    )
    return (
        flagged_df.filter("rematched OR revisited")
        .drop("revisited")
        .fillna({"rematched": False})
    )


def _filter_by_tenants(rows: DataFrame, tenants: DataFrame) -> DataFrame:
    return lookup_join(rows, tenants, ["tenant_id"], "left_semi")


def _get_current_buyers(flow: Flow, tenants: DataFrame) -> DataFrame:
    """Return buyer hashes for the tenants' ledger contacts and their uploaded sales, which may now match different calls."""
    contacts = _filter_by_tenants(
        ledger.join_contacts_to_tenants(flow.sources["contacts"], flow.bridge), tenants
    )
    return _union_buyer_hashes(
        contacts, _filter_by_tenants(flow.sources["uploaded_sales"], tenants)
    )


def _union_buyer_hashes(contacts: DataFrame, sales: DataFrame) -> DataFrame:
    return contacts.select(_hash_contact_buyer("contact_id").alias("buyer")).union(
        sales.select(_hash_sale_buyer("sale_id"))
    )


def _get_changed_buyers(flow: Flow, arrived: Flow) -> DataFrame:
    """Return hashes of the buyers that have a row in the batch or share a match key with a lead in the batch."""
    sources, settings = flow.sources, flow.settings
    lead_keys = materialize(
        keys.extract_lead_match_keys(arrived.lead_records)
        .select(*MATCH_KEY_COLUMNS)
        .distinct(),
        "changed-keys",
    )
    contact_keys = union_by_name(
        keys.extract_contact_phones(
            sources["contact_phones"], settings
        ).withColumnRenamed("phone", "match_key"),
        sources["contacts"].withColumn(
            "match_key", keys.buyer_email_key("email", settings)
        ),
    )
    contacts = union_by_name(
        lookup_join(contact_keys, lead_keys, ["match_key"], "left_semi"),
        *(
            arrived.sources[table]
            for table in ("contacts", "contact_phones", "invoices")
        ),
    )
    sales = union_by_name(
        lookup_join(
            keys.extract_sale_match_keys(sources["uploaded_sales"], settings),
            lead_keys,
            MATCH_KEY_COLUMNS,
            "left_semi",
        ),
        arrived.sources["uploaded_sales"],
    )
    return _union_buyer_hashes(contacts, sales)


def _compute_buyer_conversions(buyers: DataFrame, flow: Flow) -> DataFrame:
    """Compute conversions for the given buyers, using only their own rows and the leads that share a match key."""
    buyer_hash_by_table = dict.fromkeys(
        ("contacts", "contact_phones", "invoices"), _hash_contact_buyer("contact_id")
    )
    buyer_hash_by_table["uploaded_sales"] = _hash_sale_buyer("sale_id")
    filtered_tables = {
        table: _filter_by_buyers(flow.sources[table], buyer_hash, buyers)
        for table, buyer_hash in buyer_hash_by_table.items()
    }
    buyer_keys = materialize(
        flow.over(flow.sources.but(**filtered_tables)).buyers, "buyer-keys"
    )
    conversions = matching.match_first_leads(
        buyer_keys, flow.lead_records, flow.settings, few_buyers=True
    )
    return report.with_month(conversions, "lead_date")


def _get_affected_cost_months(flow: Flow, batch: Sources) -> list[str]:
    """Return the months in which the batch has a cost row or a campaign listed in the batch was active."""
    pro_days = flow.sources["pro_days"].withColumn(
        "campaign_id", extract_digits("campaign_ref")
    )
    cost_inputs = [
        (
            "invoices",
            retainers.filter_retainer_invoices(batch["invoices"], flow.settings),
        ),
        (
            "pro_days",
            lookup_join(
                pro_days,
                batch["pro_campaigns"].select("campaign_id"),
                ["campaign_id"],
                "left_semi",
            ),
        ),
        *((table, batch[table]) for table in ("ad_days", "pro_days", "site_traffic")),
    ]
    dates_df = union_by_name(
        *(
            df.select(ROW_DATE_EXPRESSIONS[table]().alias("day"))
            for table, df in cost_inputs
        )
    )
    return sorted(collect_month_partitions(dates_df, "day") - {UNDATED_PARTITION})


def _drop_incomplete_costs(monthly_costs: DataFrame) -> DataFrame:
    return monthly_costs.dropna(subset=[*_TENANT_MONTH_KEY, "cost"])
