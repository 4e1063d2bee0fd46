"""Consistent normalisation of phone numbers, emails and visitor ids across forms, calls, contacts and sales."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    nullif,
    struct,
)

from spendtrace.functions.phones import normalize_complete_phone
from spendtrace.functions.text import identity_email, normalize_visitor_id
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.keys import (
    CONTACT_PHONE_COLUMNS,
    MATCH_KEY_COLUMNS,
    SALE_EMAIL_COLUMNS,
    SALE_PHONE_COLUMNS,
)
from spendtrace.operators.matching import LEDGER, UPLOAD
from spendtrace.operators.tenants import get_account_owners
from spendtrace.settings import PhonePlan
from spendtrace.sources import Sources

FORM = "form"
CALL = "call"
CONTACT = "contact"
SALE = "sale"
LEAD_RECORD_TYPES = (FORM, CALL)
BUYER_RECORD_TYPES = (CONTACT, SALE)
KEY_TYPES = ("phone", "email", "visitor")
# Placeholder that a broken tracking tag sends instead of a visitor id.
MISSING_VISITOR = "undefined"


class _SourceSpec(NamedTuple):
    """A source table's id and key columns, plus the account column and registry list used to look up its tenant."""

    record_type: str
    id_column: str
    phone: Sequence[str] = ()
    email: Sequence[str] = ()
    visitor: Sequence[str] = ()
    owned_by: tuple[str, str] | None = None


_ANY_LEDGER_ACCOUNT = "ledger_id", "concat_ws(',', ledger_ids, alt_ledger_ids)"
_CALL_ACCOUNT = "account", "call_accounts"
_SOURCE_SPECS = {
    "web_forms": _SourceSpec(
        FORM, "lead_id", phone=["caller"], email=["email"], visitor=["client_id"]
    ),
    "phone_calls": _SourceSpec(
        CALL, "lead_id", phone=["caller"], visitor=["client_id"], owned_by=_CALL_ACCOUNT
    ),
    "contacts": _SourceSpec(
        CONTACT, "contact_id", email=["email"], owned_by=_ANY_LEDGER_ACCOUNT
    ),
    "contact_phones": _SourceSpec(
        CONTACT, "contact_id", phone=CONTACT_PHONE_COLUMNS, owned_by=_ANY_LEDGER_ACCOUNT
    ),
    "uploaded_sales": _SourceSpec(
        SALE, "sale_id", phone=SALE_PHONE_COLUMNS, email=SALE_EMAIL_COLUMNS
    ),
}


def get_key_normalizers(phone_plan: PhonePlan) -> dict[str, Callable[[str], Column]]:
    """Map each of the `KEY_TYPES` to its normaliser, which returns null or an empty string for invalid values."""
    return {
        "phone": lambda column: normalize_complete_phone(column, phone_plan),
        "email": identity_email,
        "visitor": lambda column: nullif(
            normalize_visitor_id(column), lit(MISSING_VISITOR)
        ),
    }


def extract_record_keys(
    sources: Sources, phone_plan: PhonePlan, key_types: Sequence[str] = KEY_TYPES
) -> DataFrame:
    """Return `(tenant_id, record_type, record_id, key_type, match_key)` for every valid key, including duplicates.

    Unlike the report, this matches accounts only to exact list entries, and checks both ledger columns.
    """
    normalizers = get_key_normalizers(phone_plan)
    key_dfs = []
    for table, spec in _SOURCE_SPECS.items():
        key_structs = [
            struct(
                lit(key_type).alias("key_type"),
                normalizers[key_type](column).alias("match_key"),
            )
            for key_type in key_types
            for column in getattr(spec, key_type)
        ]
        if not key_structs:
            continue
        records = read_with_tenant_id(sources, table)
        record_columns = lit(spec.record_type).alias("record_type"), col(
            spec.id_column
        ).alias("record_id")
        key_dfs.append(
            records.select("tenant_id", *record_columns, inline(array(*key_structs)))
        )
    return union_by_name(*key_dfs).filter(
        "tenant_id IS NOT NULL AND record_id IS NOT NULL AND match_key <> ''"
    )


def find_shared_keys(
    record_keys: DataFrame, min_contacts: int = 2, min_records: int = 10
) -> DataFrame:
    """Return the keys shared by at least `min_contacts` contacts or `min_records` records, with candidate pair counts.

    `record_keys` must already be deduplicated.
    """
    count_columns = {"forms": FORM, "calls": CALL, "contacts": CONTACT, "uploads": SALE}
    return (
        record_keys.groupBy("tenant_id", "key_type", "match_key")
        .agg(
            *(
                count_if(col("record_type") == record_type).alias(name)
                for name, record_type in count_columns.items()
            )
        )
        .filter(
            f"contacts >= {min_contacts:d} OR forms + calls + contacts + uploads >= {min_records:d}"
        )
        .withColumn("candidate_pairs", expr("(forms + calls) * (contacts + uploads)"))
    )


def find_cross_path_duplicates(
    credited: DataFrame, record_keys: DataFrame
) -> DataFrame:
    """Return the credited uploaded sales that share a key with a credited ledger contact.

    Each key is first reduced to its minimum credited contact id, avoiding a many-to-many join of sales and contacts.
    """

    def select_keys(record_type: str, id_column: str) -> DataFrame:
        return record_keys.filter(col("record_type") == record_type).selectExpr(
            *MATCH_KEY_COLUMNS, f"record_id AS {id_column}"
        )

    customers = credited.filter(col("path") == LEDGER).selectExpr(
        "entity_id AS contact_id", "tenant_id"
    )
    contact_per_key = (
        lookup_join(
            select_keys(CONTACT, "contact_id"), customers, customers.columns, "inner"
        )
        .groupBy(*MATCH_KEY_COLUMNS)
        .agg(F.min("contact_id").alias("contact_id"))
    )
    overlaps = (
        lookup_join(
            select_keys(SALE, "sale_id"), contact_per_key, MATCH_KEY_COLUMNS, "inner"
        )
        .groupBy("sale_id", "tenant_id")
        .agg(
            F.min("contact_id").alias("contact_id"),
            expr("bool_or(key_type = 'phone') AS by_phone"),
            expr("bool_or(key_type = 'email') AS by_email"),
        )
    )
    uploads = credited.filter(col("path") == UPLOAD)
    sales = uploads.selectExpr(
        "tenant_id", "entity_id AS sale_id", "CAST(revenue AS DECIMAL(18,2)) AS revenue"
    )
    return overlaps.join(sales, ["tenant_id", "sale_id"])


def read_with_tenant_id(sources: Sources, table: str) -> DataFrame:
    """Read an identity source table, adding `tenant_id` if it has none.

    In that case each row is joined to every tenant whose registry list has its account as an exact entry.
    """
    if not _SOURCE_SPECS[table].owned_by:
        return sources[table]
    account_column, account_list_expr = _SOURCE_SPECS[table].owned_by
    owners = get_account_owners(
        sources["registry"], account_list_expr
    ).withColumnRenamed("account", account_column)
    return lookup_join(sources[table], owners, [account_column], "inner")
