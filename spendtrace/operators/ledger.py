"""Derive customers and their lifetime revenue from the tenants' accounting ledgers.

The three ledger tables are aggregated into one summary, which is bucketed by contact. A customer's keys, repeat factor
and revenue are all computed within its bucket, so they share a single shuffle. Revenue is then attached to the keys
so that it is available during matching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from spendtrace.functions.money import REVENUE_TYPE
from spendtrace.functions.phones import normalize_ledger_phone
from spendtrace.operators.joins import lookup_join, repeat_rows, union_by_name
from spendtrace.operators.keys import (
    CONTACT_KEY,
    CONTACT_PHONE_COLUMNS,
    buyer_email_key,
)
from spendtrace.operators.tenants import AccountBridge
from spendtrace.settings import Settings
from spendtrace.sources.scratch import materialize_bucketed

# Line types and statuses as defined by the accounting system.
INVOICE = "Invoices"
CREDIT_NOTE = "Credit Notes"
APPROVED_STATUSES = ("PAID", "AUTHORISED")
BOOKED_STATUSES = (*APPROVED_STATUSES, "")

ROWS_PER_SALT = 250_000
_BUCKET_COLUMNS = ("contact_id", "slice")
_CONTACT_PARTITION_CLAUSE = f"PARTITION BY {', '.join(_BUCKET_COLUMNS)}"


def is_booked(or_null: bool = False) -> Column:
    """Return whether a line has a booked status. A null status qualifies only when `or_null` is set."""
    booked = col("status").isin(*BOOKED_STATUSES)
    return booked | isnull("status") if or_null else booked


def filter_converting_invoices(invoices: DataFrame) -> DataFrame:
    """Keep lines that convert a contact into a customer: invoices with a booked or null status."""
    return invoices.filter((col("source") == INVOICE) & is_booked(or_null=True))


def revenue_invoices(invoices: DataFrame, null_status: bool = False) -> DataFrame:
    """Keep lines that count towards revenue: booked invoices and credit notes. Amounts keep their stored sign."""
    return invoices.filter(
        col("source").isin(INVOICE, CREDIT_NOTE) & is_booked(or_null=null_status)
    )


def get_first_invoice_dates(invoices: DataFrame) -> DataFrame:
    """Return `(ledger_id, contact_id, first_invoice_date)`, the date on which each contact became a customer."""
    by_contact = filter_converting_invoices(invoices).groupBy("ledger_id", "contact_id")
    return by_contact.agg(F.min("invoice_date").alias("first_invoice_date"))


def join_contacts_to_tenants(
    contacts: DataFrame, bridge: AccountBridge, *extra_columns: str
) -> DataFrame:
    """Add `tenant_id` and `copies` for each owner of the row's ledger."""
    return bridge.attach(contacts, "ledger", "ledger_id", *extra_columns)


def get_converted_contacts(
    contacts: DataFrame, invoices: DataFrame, bridge: AccountBridge
) -> DataFrame:
    """Return each invoiced contact row once per registry row that owns its ledger."""
    invoiced_contacts = lookup_join(
        contacts, get_first_invoice_dates(invoices), CONTACT_KEY, "inner"
    )
    tenant_contacts = repeat_rows(join_contacts_to_tenants(invoiced_contacts, bridge))
    return tenant_contacts.select(
        "tenant_id", "ledger_id", "contact_id", "email", "first_invoice_date"
    )


def ledger_summary(
    contacts: DataFrame,
    contact_phones: DataFrame,
    invoices: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Aggregate the three ledger tables for the report, with one scan of each and a single shuffle.

    Each `CONTACT_KEY` has one row per `(key_type, match_key)` with its `key_rows` count, plus a totals row with a
    null `key_type` that holds `contact_rows`, `phone_rows`, `converting_lines`, `first_invoice_date`, `revenue_lines`
    and their `amount`. A contact without an email has an email row with a null `match_key`. Rows with a null
    `contact_id` are dropped.
    """

    def unpivot_keys(
        df: DataFrame, origin: str, value_columns: Sequence[str]
    ) -> DataFrame:
        stack_args = "".join(f", '{origin}', {field}" for field in value_columns)
        return df.selectExpr(
            *CONTACT_KEY,
            f"'{origin}' AS origin",
            f"stack({len(value_columns) + 1}, NULL, NULL{stack_args}) AS (key_type, value)",
        )

    emails = unpivot_keys(contacts, "email", ["email"]).withColumn(
        "match_key", buyer_email_key("value", settings)
    )
    phones = unpivot_keys(contact_phones, "phone", CONTACT_PHONE_COLUMNS).filter(
        "key_type IS NULL OR value <> ''"
    )
    phones = phones.withColumn(
        "match_key", normalize_ledger_phone("value", settings.phone_plan)
    )
    is_converting_line = col("source") == INVOICE
    is_revenue_line = isnotnull("source") & is_booked(
        or_null=settings.corrections.count_null_status
    )
    return (
        union_by_name(emails, phones, revenue_invoices(invoices, null_status=True))
        .filter("contact_id IS NOT NULL")
        .groupBy(*CONTACT_KEY, "key_type", "match_key")
        .agg(
            count("key_type").alias("key_rows"),
            expr("count_if(origin = 'email') AS contact_rows"),
            expr("count_if(origin = 'phone') AS phone_rows"),
            count_if(is_converting_line).alias("converting_lines"),
            F.min(when(is_converting_line, col("invoice_date"))).alias(
                "first_invoice_date"
            ),
            count_if(is_revenue_line).alias("revenue_lines"),
            F.sum(when(is_revenue_line, col("amount"))).alias("amount"),
        )
    )


def bucket_by_contact(
    summary: DataFrame, rows_per_slice: int = ROWS_PER_SALT
) -> DataFrame:
    """Materialize the `ledger_summary` bucketed by `contact_id` and `slice`, a salt that is 0 except for skewed ids.

    Duplicate rows and invoices are already aggregated, but a placeholder id can still cause skew when it covers many
    people with distinct keys, in one ledger or across many. Those keys are salted by hash, and the id's totals rows
    from every ledger are replicated to each salt value.
    """
    bucketed = materialize_bucketed(
        summary.withColumn("slice", lit(0)), "ledger-summary", _BUCKET_COLUMNS
    )
    salt_count_expr = f"int(ceil(count(key_type) / {rows_per_slice})) AS slices"
    skewed_ids = (
        bucketed.groupBy(*_BUCKET_COLUMNS)
        .agg(expr(salt_count_expr))
        .filter("slices > 1")
        .drop("slice")
    )
    if not skewed_ids.count():
        return bucketed
    with_salt_counts = lookup_join(bucketed, skewed_ids, ["contact_id"]).fillna(
        {"slices": 1}
    )
    key_salt_expr = "pmod(hash(ledger_id, match_key), slices)"
    salt = expr(
        f"explode(IF(key_type IS NULL, sequence(0, slices - 1), array({key_salt_expr})))"
    )
    return materialize_bucketed(
        with_salt_counts.withColumn("slice", salt).drop("slices"),
        "ledger-summary",
        _BUCKET_COLUMNS,
    )


def attach_lifetime_revenue(
    summary: DataFrame, bridge: AccountBridge, settings: Settings
) -> DataFrame:
    """Join the output of `bucket_by_contact` to tenants and add each contact's lifetime `revenue` per tenant.

    `revenue` is `base_revenue` times `repeat_factor`. The base sums the contact id's `earning_lines` across all
    ledgers, or only the tenant's ledgers under `own_ledgers_only`. Each of the tenant's registry rows adds 1 to the
    factor, except that a row whose ledgers contain the contact adds 1 per combination of contact row and phone row.
    This join fan-out is calculated from counts rather than materialized. Under `count_revenue_once` the factor is 1.
    """
    tenant_partition = f"{_CONTACT_PARTITION_CLAUSE}, tenant_id"
    weighted = summary.selectExpr(
        "*", "IF(key_type IS NULL, contact_rows * greatest(phone_rows, 1), 0) AS weight"
    )

    def add_base_revenue(df: DataFrame, condition: str, window: str) -> DataFrame:
        lines_expr, amount_expr = (
            f"sum(IF({condition}, {name}, NULL)) OVER ({window})"
            for name in ("revenue_lines", "amount")
        )
        return df.selectExpr(
            "*",
            f"{lines_expr} AS earning_lines",
            f"CAST({amount_expr} AS {REVENUE_TYPE}) AS base_revenue",
        )

    def join_tenants(df: DataFrame) -> DataFrame:
        return join_contacts_to_tenants(df, bridge, "listing", "registry_rows").filter(
            "tenant_id IS NOT NULL"
        )

    if settings.corrections.own_ledgers_only:
        with_first_listing = join_tenants(weighted).selectExpr(
            "*", f"min(listing) OVER ({tenant_partition}, ledger_id) AS first_listing"
        )
        with_base_revenue = add_base_revenue(
            with_first_listing, "listing = first_listing", tenant_partition
        )
    else:
        with_base_revenue = join_tenants(
            add_base_revenue(weighted, "true", _CONTACT_PARTITION_CLAUSE)
        )
    # Exclude each listing's first combination, which `registry_rows` already counts.
    is_first_combination = f"weight > 0 AND row_number() OVER ({tenant_partition}, listing ORDER BY weight DESC) = 1"
    repeat_factor_expr = (
        f"registry_rows + sum(copies * further) OVER ({tenant_partition})"
    )
    return (
        with_base_revenue.selectExpr(
            "*", f"weight - int({is_first_combination}) AS further"
        )
        .selectExpr(
            "*",
            f"{'1L' if settings.corrections.count_revenue_once else repeat_factor_expr} AS repeat_factor",
        )
        .selectExpr("*", "base_revenue * repeat_factor AS revenue")
    )


def customer_match_keys(
    summary: DataFrame, bridge: AccountBridge, settings: Settings
) -> DataFrame:
    """Return the email and phone keys of each tenant's converted contacts, with their `revenue`.

    Converted contacts are defined as in `get_converted_contacts`. Duplicates are counted in `copies`.
    """
    contact_window = f"OVER ({_CONTACT_PARTITION_CLAUSE}, ledger_id)"
    with_contact_totals = summary.selectExpr(
        "*",
        f"max(contact_rows) {contact_window} AS listed_rows",
        f"max(converting_lines) {contact_window} > 0 AS is_invoiced",
        f"min(first_invoice_date) {contact_window} AS converted_on",
    )
    with_revenue = attach_lifetime_revenue(with_contact_totals, bridge, settings)
    return with_revenue.filter(
        "key_type IS NOT NULL AND listed_rows > 0 AND is_invoiced"
    ).selectExpr(
        "tenant_id",
        "contact_id",
        "converted_on AS first_invoice_date",
        "revenue",
        "key_type",
        "match_key",
        # An email counts once per contact row that contains it; a phone counts once for every row of the contact.
        "copies * IF(key_type = 'email', key_rows, listed_rows) AS copies",
    )


def contact_values(
    summary: DataFrame, bridge: AccountBridge, settings: Settings
) -> DataFrame:
    """Return the `attach_lifetime_revenue` measures for each `(tenant_id, contact_id)` in the tenant's ledgers."""
    with_revenue = attach_lifetime_revenue(
        summary.filter("key_type IS NULL AND slice = 0"), bridge, settings
    ).filter("weight > 0")
    measures = ("earning_lines", "base_revenue", "repeat_factor", "revenue")
    return (
        with_revenue.select("tenant_id", *_BUCKET_COLUMNS, *measures)
        .distinct()
        .drop("slice")
    )


def scope_revenue_lines(
    lines: DataFrame, bridge: AccountBridge, settings: Settings
) -> DataFrame:
    """Prepare revenue lines for joining to a tenant's contacts on the keys from `get_revenue_join_keys`.

    Under `own_ledgers_only`, each line appears once per `tenant_id` that owns its ledger. Otherwise lines are
    returned unchanged, so revenue is pooled by contact id across all ledgers.
    """
    if not settings.corrections.own_ledgers_only:
        return lines
    ledger_owners = (
        join_contacts_to_tenants(lines.select("ledger_id").distinct(), bridge)
        .drop("copies")
        .distinct()
    )
    return lookup_join(lines, ledger_owners, ["ledger_id"], "inner")


def get_revenue_join_keys(lines: DataFrame) -> list[str]:
    """Return the keys for joining the output of `scope_revenue_lines` to contacts."""
    return [name for name in ("contact_id", "tenant_id") if name in lines.columns]
