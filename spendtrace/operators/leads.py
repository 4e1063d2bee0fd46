"""Clean web forms and tracked calls into a single table of leads.

A *record* is a cleaned form or call, before deduplication. A *lead* is the earliest record of a submission
or call. An *identity* is the earliest lead with the same phone, email, method and visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, when

from spendtrace.functions.dates import to_local_time
from spendtrace.functions.phones import normalize_form_phone
from spendtrace.functions.text import (
    blank_to_null,
    has_digit,
    normalized_email,
    normalize_visitor_id,
)
from spendtrace.operators.tenants import AccountBridge
from spendtrace.settings import Settings

CALL_METHOD = "Phone"
FORM_METHOD = "Form Fill"
# Placeholder values that call tracking logs when the caller ID is withheld.
WITHHELD_CALLERS = ("anonymous", "")

LEAD_KEY = ("tenant_id", "lead_id", "phone", "email", "method", "client_id")
IDENTITY_KEY = ("tenant_id", "phone", "email", "method", "client_id")


def filter_forms_with_phone(forms: DataFrame) -> DataFrame:
    """Keep forms whose phone field contains a digit."""
    return forms.filter(has_digit("caller"))


def form_phone_keys(forms: DataFrame, settings: Settings) -> DataFrame:
    """Add `phone`, the submitted number normalised as a match key, or null if the field has no digits."""
    return forms.withColumn(
        "phone", blank_to_null(normalize_form_phone("caller", settings.phone_plan))
    )


def form_email_keys(forms: DataFrame, settings: Settings) -> DataFrame:
    """Trim spaces from `email`. Case is preserved unless `normalize_emails` is enabled."""
    clean_email = normalized_email if settings.corrections.normalize_emails else trim
    return forms.withColumn("email", clean_email("email"))


def lead_method(forms: DataFrame, settings: Settings) -> DataFrame:
    """Add `method`, which distinguishes the chat widget from all other forms."""
    is_chat = col("form_name") == settings.chat_form
    return forms.withColumn(
        "method", when(is_chat, settings.chat_form).otherwise(FORM_METHOD)
    )


def clean_client_ids(forms: DataFrame) -> DataFrame:
    """Strip the cookie prefix from `client_id` so that it can be joined to web sessions."""
    return forms.withColumn("client_id", normalize_visitor_id("client_id"))


def form_records(forms: DataFrame, settings: Settings) -> DataFrame:
    """Clean forms into records, dropping those with no phone digits unless `keep_forms_without_phone` is enabled."""
    if not settings.corrections.keep_forms_without_phone:
        forms = filter_forms_with_phone(forms)
    return (
        forms.transform(form_phone_keys, settings)
        .transform(form_email_keys, settings)
        .transform(lead_method, settings)
        .transform(clean_client_ids)
        .selectExpr(*LEAD_KEY, "lead_utc")
    )


def filter_identified_calls(calls: DataFrame) -> DataFrame:
    """Keep calls that have a caller ID."""
    return calls.filter(~col("caller").isin(*WITHHELD_CALLERS))


def join_calls_to_tenants(calls: DataFrame, bridge: AccountBridge) -> DataFrame:
    """Add `tenant_id` and `copies` for each registry list that contains the call's tracking account."""
    return bridge.attach(calls, "call")


def call_records(calls: DataFrame, bridge: AccountBridge) -> DataFrame:
    """Return identified calls as records, joined to their tenants. The phone and visitor id are not normalised."""
    return filter_identified_calls(join_calls_to_tenants(calls, bridge)).selectExpr(
        "tenant_id",
        "lead_id",
        "caller AS phone",
        "CAST(NULL AS STRING) AS email",
        f"'{CALL_METHOD}' AS method",
        "client_id",
        "lead_utc",
    )


def deduplicate_leads(records: DataFrame) -> DataFrame:
    """Deduplicate records on `LEAD_KEY`, keeping the earliest timestamp."""
    return records.groupBy(*LEAD_KEY).agg(F.min("lead_utc").alias("lead_utc"))


def lead_identities(leads: DataFrame) -> DataFrame:
    """Return one row per identity, with its count of `leads` and their earliest timestamp."""
    return leads.groupBy(*IDENTITY_KEY).agg(
        count("*").alias("leads"), F.min("lead_utc").alias("lead_utc")
    )


def localize_leads(leads: DataFrame, settings: Settings) -> DataFrame:
    """Add `lead_local`. Sort by `lead_utc` instead, because local time goes backwards when DST ends."""
    return leads.withColumn("lead_local", to_local_time("lead_utc", settings.time_zone))
