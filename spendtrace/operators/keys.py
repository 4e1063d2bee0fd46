"""Unpivot wide, uncleaned contact columns into long-format tables of match keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from spendtrace.functions.phones import normalize_ledger_phone, normalize_sale_phone
from spendtrace.functions.text import has_digit, normalized_email
from spendtrace.settings import Settings

MATCH_KEY_COLUMNS = ("match_key", "tenant_id", "key_type")

CONTACT_KEY = ("contact_id", "ledger_id")
CONTACT_PHONE_COLUMNS = ("phone_default", "phone_direct", "phone_mobile", "phone_fax")

SALE_COLUMNS = ("tenant_id", "sale_id", "client_name", "sale_date", "revenue")
SALE_PHONE_COLUMNS = ("mobile", "landline", "other_phone")
SALE_EMAIL_COLUMNS = ("email", "other_email")


def unpivot_non_null_fields(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot `value_columns` into one `(id_columns..., field, value)` row per non-null value."""
    # Use `stack`: Spark optimises two uses of the same `unpivot` differently, which prevents shuffle reuse.
    stack_args = ", ".join(f"'{field}', {field}" for field in value_columns)
    return df.selectExpr(
        *id_columns, f"stack({len(value_columns)}, {stack_args}) AS (field, value)"
    ).filter("value IS NOT NULL")


def drop_blank_keys(unpivoted: DataFrame, need_digit: bool = False) -> DataFrame:
    """Keep rows whose `value` is non-empty or, if `need_digit` is set, contains a digit."""
    return unpivoted.filter(has_digit("value") if need_digit else "value <> ''")


def buyer_email_key(column: str, settings: Settings) -> Column:
    """Return the match key for a contact or sale email: the raw value, unless `normalize_emails` is enabled."""
    return (
        normalized_email(column)
        if settings.corrections.normalize_emails
        else col(column)
    )


def unpivot_contact_phones(contact_phones: DataFrame) -> DataFrame:
    """Return `(ledger_id, contact_id, field, value)` for each phone number of a ledger contact, including fax."""
    return unpivot_non_null_fields(
        contact_phones, ["ledger_id", "contact_id"], CONTACT_PHONE_COLUMNS
    )


def extract_contact_phones(contact_phones: DataFrame, settings: Settings) -> DataFrame:
    """Return `(ledger_id, contact_id, phone)` for each non-empty number, normalised but not deduplicated."""
    phone = normalize_ledger_phone("value", settings.phone_plan).alias("phone")
    return drop_blank_keys(unpivot_contact_phones(contact_phones)).select(
        "ledger_id", "contact_id", phone
    )


def extract_contact_phone_keys(
    contact_phones: DataFrame, settings: Settings
) -> DataFrame:
    """Return the distinct phone keys of each ledger contact."""
    return extract_contact_phones(contact_phones, settings).distinct()


def unpivot_sale_phones(sales: DataFrame) -> DataFrame:
    """Unpivot uploaded sales into one row with `(field, value)` per non-null phone field."""
    return unpivot_non_null_fields(sales, SALE_COLUMNS, SALE_PHONE_COLUMNS)


def extract_sale_phone_keys(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return each uploaded sale with `(field, key_type, match_key)` for every phone field that contains a digit."""
    match_key = normalize_sale_phone(
        "value", settings.phone_plan, settings.corrections.strict_sale_phones
    )
    return _to_match_keys(
        drop_blank_keys(unpivot_sale_phones(sales), need_digit=True), "phone", match_key
    )


def extract_sale_email_keys(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return each uploaded sale with `(field, key_type, match_key)` for every non-empty email field."""
    emails = drop_blank_keys(
        unpivot_non_null_fields(sales, SALE_COLUMNS, SALE_EMAIL_COLUMNS)
    )
    return _to_match_keys(emails, "email", buyer_email_key("value", settings))


def extract_sale_match_keys(sales: DataFrame, settings: Settings) -> DataFrame:
    """Extract the phone and email keys of uploaded sales in a single scan. Duplicate rows and keys are preserved."""
    is_phone = col("field").isin(*SALE_PHONE_COLUMNS)
    unpivoted = drop_blank_keys(
        unpivot_non_null_fields(
            sales, SALE_COLUMNS, SALE_PHONE_COLUMNS + SALE_EMAIL_COLUMNS
        )
    )
    phone = normalize_sale_phone(
        "value", settings.phone_plan, settings.corrections.strict_sale_phones
    )
    key_columns = {
        "key_type": when(is_phone, "phone").otherwise("email"),
        "match_key": when(is_phone, phone).otherwise(
            buyer_email_key("value", settings)
        ),
    }
    return (
        unpivoted.filter(~is_phone | has_digit("value"))
        .withColumns(key_columns)
        .drop("value")
    )


def extract_lead_match_keys(leads: DataFrame) -> DataFrame:
    """Unpivot each lead's non-null phone and email into `match_key`, dropping leads with no tenant or timestamp."""
    valid_leads = leads.filter("tenant_id IS NOT NULL AND lead_utc IS NOT NULL")
    stack_expr = "stack(2, 'phone', phone, 'email', email) AS (key_type, match_key)"
    return (
        valid_leads.selectExpr("*", stack_expr)
        .drop("email")
        .filter("match_key IS NOT NULL")
    )


def _to_match_keys(unpivoted: DataFrame, key_type: str, match_key: Column) -> DataFrame:
    return unpivoted.withColumns(
        {"key_type": lit(key_type), "match_key": match_key}
    ).drop("value")
