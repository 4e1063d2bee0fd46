"""Erase PII from expired enquiries that never converted.

An *enquirer* is a phone number within one tenant. If any of an enquirer's leads matches a buyer, all their rows are
retained unchanged. No other row can be credited with a conversion, so erasing the rest does not affect attribution.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from spendtrace.operators import leads, matching
from spendtrace.operators.joins import lookup_join
from spendtrace.operators.tenants import AccountBridge
from spendtrace.settings import Settings

PII_COLUMNS = ("caller", "email", "client_id")
_ENQUIRER_KEY = ("tenant_id", "phone")


def find_converted_enquirers(
    buyers: DataFrame, lead_records: DataFrame, settings: Settings
) -> DataFrame:
    """Return the distinct `(tenant_id, phone)` of leads that match a buyer, without generating lead-buyer pairs."""
    keyed_leads = lead_records.withColumn("phone", _phone_or_email())
    return (
        matching.enquirers(buyers, keyed_leads, settings)
        .filter("sale_date IS NOT NULL")
        .select(*_ENQUIRER_KEY)
    )


def purge_forms(
    forms: DataFrame,
    converted_enquirers: DataFrame,
    cutoff: datetime,
    settings: Settings,
) -> DataFrame:
    """Return all raw forms, with `PII_COLUMNS` nulled on expired forms that are not from `converted_enquirers`."""
    with_raw_email = forms.withColumn("typed", col("email"))
    normalized = with_raw_email.transform(leads.form_phone_keys, settings).transform(
        leads.form_email_keys, settings
    )
    keyed_forms = normalized.withColumns(
        {"phone": _phone_or_email(), "email": col("typed")}
    )
    return _erase_expired_pii(keyed_forms, converted_enquirers, cutoff).select(
        *forms.columns
    )


def purge_calls(
    calls: DataFrame,
    converted_enquirers: DataFrame,
    cutoff: datetime,
    bridge: AccountBridge,
) -> DataFrame:
    """Purge calls like `purge_forms`, retaining those whose caller converted for any tenant that has the account."""
    callers = (
        leads.filter_identified_calls(calls)
        .selectExpr("account", "caller AS phone")
        .distinct()
    )
    converted_callers = lookup_join(
        leads.join_calls_to_tenants(callers, bridge),
        converted_enquirers,
        _ENQUIRER_KEY,
        "left_semi",
    )
    return _erase_expired_pii(
        calls,
        converted_callers.selectExpr("account", "phone AS caller").distinct(),
        cutoff,
    )


def is_erased(cutoff: datetime) -> Column:
    """Check whether a row of a purged table was erased. A retained row still has the phone or email it matched on."""
    return _is_expired(cutoff) & isnull("caller") & isnull("email")


def _is_expired(cutoff: datetime) -> Column:
    return expr(f"lead_utc IS NULL OR lead_utc < TIMESTAMP_NTZ '{cutoff.isoformat()}'")


def _phone_or_email() -> Column:
    """Return the phone, falling back to the email, since `keep_forms_without_phone` allows email-only matches."""
    return coalesce("phone", concat(lit("mailto:"), "email"))


def _erase_expired_pii(
    df: DataFrame, retained_keys: DataFrame, cutoff: datetime
) -> DataFrame:
    flagged = lookup_join(
        df, retained_keys.withColumn("is_needed", lit(True)), retained_keys.columns
    )
    is_retained = isnotnull("is_needed") | ~_is_expired(cutoff)
    masked_columns = {
        name: when(is_retained, col(name)) for name in PII_COLUMNS if name in df.columns
    }
    return flagged.withColumns(masked_columns).drop("is_needed")
