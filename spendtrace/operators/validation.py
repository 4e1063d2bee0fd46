"""Data quality checks for the raw tables: row counts and validation of the fields the report requires."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, when

from spendtrace.sources.dating import ROW_DATE_EXPRESSIONS
from spendtrace.sources.schemas import FEEDS

ACCEPTED = "ok"


class RowCheck(NamedTuple):
    """SQL expressions for a row's required fields besides its date: an owner id and, optionally, a numeric measure."""

    owner: str
    measure: str | None = None


ROW_CHECKS = {
    "invoices": RowCheck("ledger_id", "amount"),
    "uploaded_sales": RowCheck("tenant_id", "revenue"),
    "web_forms": RowCheck("tenant_id"),
    "phone_calls": RowCheck("account"),
    "ad_days": RowCheck(
        "account", "IF(startswith(feed, 'search'), cost_micros, spend)"
    ),
    "pro_days": RowCheck("campaign_ref", "IF(feed = 'pro_costs', spend, clicks)"),
    "site_traffic": RowCheck("profile", "sessions"),
    "web_sessions": RowCheck("client_id"),
}


def with_validation_status(df: DataFrame, table: str) -> DataFrame:
    """Add `verdict`: the first of `missing_owner`, `bad_date` and `missing_measure` that applies, or `ok`."""
    check = ROW_CHECKS[table]
    status = when(expr(f"coalesce({check.owner}, '') = ''"), "missing_owner")
    status = status.when(ROW_DATE_EXPRESSIONS[table]().isNull(), "bad_date")
    if check.measure:
        status = status.when(expr(check.measure).isNull(), "missing_measure")
    return df.withColumn("verdict", status.otherwise(ACCEPTED))


def count_rows(df: DataFrame, table: str) -> DataFrame:
    """Return `(source_name, row_count, distinct_rows)` for a table, or for each of its feeds, including empty ones."""
    source_predicates = {feed: f"feed = '{feed}'" for feed in FEEDS.get(table, ())} or {
        table: "true"
    }
    count_exprs = ", ".join(
        f"struct('{name}' AS source_name, coalesce(sum(IF({predicate}, count, 0)), 0) AS row_count, "
        f"count_if({predicate}) AS distinct_rows)"
        for name, predicate in source_predicates.items()
    )
    totals = (
        df.groupBy(*df.columns).count().selectExpr(f"array({count_exprs}) AS sources")
    )
    return totals.select(inline("sources"))
