"""Schemas for the twelve raw tables, which hold seventeen sources.

No other constraints are assumed: every column except `feed` is nullable, rows may be duplicated and IDs are not unique.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
UTC_TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "registry": _table(
        tenant_id=TEXT,
        ledger_ids=TEXT,
        alt_ledger_ids=TEXT,
        call_accounts=TEXT,
        search_account=TEXT,
        social_account=TEXT,
        pro_account=TEXT,
        traffic_profile=TEXT,
        billing_contacts=TEXT,
    ),
    "contacts": _table(ledger_id=TEXT, contact_id=TEXT, email=TEXT),
    "contact_phones": _table(
        ledger_id=TEXT,
        contact_id=TEXT,
        phone_default=TEXT,
        phone_direct=TEXT,
        phone_mobile=TEXT,
        phone_fax=TEXT,
    ),
    "invoices": _table(
        ledger_id=TEXT,
        contact_id=TEXT,
        invoice_date=DATE,
        source=TEXT,
        status=TEXT,
        amount=MONEY,
        product_code=TEXT,
    ),
    "uploaded_sales": _table(
        sale_id=TEXT,
        tenant_id=TEXT,
        client_name=TEXT,
        sale_date=DATE,
        revenue=MONEY,
        mobile=TEXT,
        landline=TEXT,
        other_phone=TEXT,
        email=TEXT,
        other_email=TEXT,
    ),
    "web_forms": _table(
        tenant_id=TEXT,
        lead_id=TEXT,
        caller=TEXT,
        email=TEXT,
        form_name=TEXT,
        client_id=TEXT,
        lead_utc=UTC_TIME,
    ),
    "phone_calls": _table(
        lead_id=TEXT, account=TEXT, caller=TEXT, client_id=TEXT, lead_utc=UTC_TIME
    ),
    "ad_days": _table(
        feed=TEXT,
        account=TEXT,
        ad_date=DATE,
        campaign_type=TEXT,
        campaign=TEXT,
        campaign_id=LONG,
        clicks=LONG,
        cost_micros=LONG,
        spend=MONEY,
    ),
    "pro_days": _table(
        feed=TEXT,
        campaign_ref=TEXT,
        start_year=INT,
        start_month=INT,
        start_day=INT,
        clicks=LONG,
        spend=MONEY,
    ),
    "pro_campaigns": _table(campaign_id=TEXT, campaign=TEXT, account=TEXT),
    "site_traffic": _table(
        profile=TEXT,
        minute_stamp=TEXT,
        source=TEXT,
        medium=TEXT,
        network=TEXT,
        sessions=LONG,
    ),
    "web_sessions": _table(
        client_id=TEXT, start_time=UTC_TIME, source=TEXT, medium=TEXT, channel=TEXT
    ),
}

# Tables that hold multiple sources, distinguished by the `feed` column. A final feed contains finalized history;
# a recent feed contains provisional metrics for a campaign's latest days.
FEEDS = {
    "ad_days": ("search_final", "search_recent", "social_final", "social_recent"),
    "pro_days": ("pro_final", "pro_recent", "pro_costs"),
}

# ID columns that are stored as numbers and cast to strings on read, for consistency with all other IDs.
NUMERIC_ID_COLUMNS = {"ad_days": ("campaign_id",)}
