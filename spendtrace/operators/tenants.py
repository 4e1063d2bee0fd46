"""Map external account ids to tenants using the registry.

A single registry scan builds a bridge table that every source joins to in order to resolve its tenants. A tenant can
have several registry rows, and facts count once per row. Duplicate mappings are collapsed into a `copies` weight, so
duplicates in the registry never fan out the rows of a large table.

The standard report matches an id as a substring of a registry list, and testing every id against every list would be a
cross join. The bridge therefore indexes each list by its n-grams of a few fixed widths, called *anchors*. An id joins
on its suffix of the largest width that fits, and only those candidate lists are searched for the full id. The index
depends only on the registry and grows linearly with it, so it works for both streaming and batch jobs.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, explode_outer, expr, when

from spendtrace.functions.text import split_distinct_entries
from spendtrace.operators.joins import lookup_join
from spendtrace.settings import Settings
from spendtrace.sources.scratch import materialize, materialize_partitioned

# Registry expressions for each kind of external account, split into list-valued and single-valued columns.
# The second accounting system is a fallback, used only when the first one's column is null.
LISTED_ACCOUNTS = {
    "ledger": "coalesce(ledger_ids, alt_ledger_ids)",
    "call": "call_accounts",
    "billing": "billing_contacts",
}
SINGLE_ACCOUNTS = {
    "search": "search_account",
    "social": "social_account",
    "pro": "pro_account",
    "traffic": "traffic_profile",
}
ACCOUNTS = LISTED_ACCOUNTS | SINGLE_ACCOUNTS
CONVERSION_ACCOUNTS = ("ledger", "call")
COST_ACCOUNTS = ("billing", *SINGLE_ACCOUNTS)
ANCHOR_WIDTHS = (8, 4, 2, 1, 0)
_INDEX_TASKS = 8


@dataclass(frozen=True)
class AccountBridge:
    """A materialized bridge table `(kind, anchor, listing, tenant_id, copies, registry_rows)` with join helpers.

    `copies` is how many of the tenant's `registry_rows` have `listing` for this account kind. A null listing has a
    null anchor.
    """

    table: DataFrame
    kinds: Collection[str]
    whole_ids: bool

    @classmethod
    def of(
        cls,
        registry: DataFrame,
        settings: Settings,
        kinds: Collection[str] = tuple(ACCOUNTS),
    ) -> AccountBridge:
        """Build and materialize the bridge, so Spark knows its size and broadcasts it only if it is small enough."""
        whole_ids = settings.corrections.whole_account_ids
        stack_args = ", ".join(f"'{kind}', {ACCOUNTS[kind]}" for kind in kinds)
        mappings = (
            registry.selectExpr(
                "tenant_id", f"stack({len(kinds)}, {stack_args}) AS (kind, listing)"
            )
            .repartition(_INDEX_TASKS, "kind", "tenant_id")
            .groupBy("kind", "tenant_id", "listing")
            .agg(expr("count(*) AS copies"))
            .selectExpr(
                "*", "sum(copies) OVER (PARTITION BY kind, tenant_id) AS registry_rows"
            )
        )
        ngrams = ", ".join(
            f"transform(sequence(0, greatest(length(listing) - {width}, 0)), at -> substr(listing, at + 1, {width}))"
            for width in ANCHOR_WIDTHS
        )
        list_anchors = (
            split_distinct_entries("listing")
            if whole_ids
            else expr(f"array_distinct(concat({ngrams}))")
        )
        anchors = when(col("kind").isin(*LISTED_ACCOUNTS), list_anchors).otherwise(
            array("listing")
        )
        return cls(
            materialize(
                mappings.withColumn("anchor", explode_outer(anchors)), "bridge"
            ),
            kinds,
            whole_ids,
        )

    def attach(
        self, df: DataFrame, kind: str, id_column: str = "account", *extra_columns: str
    ) -> DataFrame:
        """Add `tenant_id`, `copies` and any `extra_columns`, returning one row per matching account mapping.

        Rows with a null or unknown account are dropped.
        """
        owners = self._of_kind(kind).selectExpr(
            "anchor", "listing AS holder", "tenant_id", "copies", *extra_columns
        )
        anchor, condition = id_column, None
        if kind in LISTED_ACCOUNTS and not self.whole_ids:
            width_cases = " ".join(
                f"WHEN length({id_column}) >= {width} THEN {width}"
                for width in ANCHOR_WIDTHS
            )
            anchor = f"right({id_column}, CASE {width_cases} END)"
            condition = f"contains(holder, {id_column})"
        keyed_df = df.selectExpr("*", f"{anchor} AS anchor")
        return lookup_join(keyed_df, owners, ["anchor"], "inner", condition).drop(
            "anchor", "holder"
        )

    def holdings(self, *kinds: str) -> DataFrame:
        """Return `(kind, tenant_id, account)` for the given `SINGLE_ACCOUNTS` kinds. A missing account is null."""
        return self._of_kind(*kinds).selectExpr(
            "kind", "tenant_id", "listing AS account"
        )

    def listings(self) -> DataFrame:
        """Return the distinct `(tenant_id, kind, listing, copies)`: everything the joins depend on, minus the index."""
        return self.table.select("tenant_id", "kind", "listing", "copies").distinct()

    def of_tenants(self, tenants: DataFrame) -> AccountBridge:
        """Return a bridge filtered to the `tenant_id` values in `tenants`."""
        return replace(
            self,
            table=materialize(
                lookup_join(self.table, tenants, ["tenant_id"], "left_semi"), "bridge"
            ),
        )

    def by_kind(self) -> AccountBridge:
        """Return a copy partitioned by `kind`, so jobs that join to it many times benefit from partition pruning."""
        return replace(
            self, table=materialize_partitioned(self.table, "bridge", "kind")
        )

    def _of_kind(self, *kinds: str) -> DataFrame:
        if missing := set(kinds).difference(self.kinds):
            raise ValueError(
                f"this bridge was built without {', '.join(sorted(missing))} accounts"
            )
        return self.table.filter(col("kind").isin(*kinds))


def get_account_owners(registry: DataFrame, list_expr: str) -> DataFrame:
    """Explode the registry list given by the SQL `list_expr` into distinct `(account, tenant_id)` pairs."""
    return registry.select(
        explode(split_distinct_entries(expr(list_expr))).alias("account"), "tenant_id"
    ).distinct()
