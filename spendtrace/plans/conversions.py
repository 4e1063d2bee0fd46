"""Jobs for each stage of the pipeline from raw contact data to conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendtrace.operators import keys, leads, ledger, matching
from spendtrace.operators.tenants import CONVERSION_ACCOUNTS
from spendtrace.plans.flow import Flow
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import read_table

CONVERSION_COLUMNS = (
    "path",
    "tenant_id",
    "entity_id",
    "client_id",
    "method",
    "lead_utc",
    "month",
    "days_to_sale",
    "revenue",
)

_CREDITED_LEAD_COLUMNS = ("lead_utc", "client_id", "method", "days_to_sale")
_CONTACT_COLUMNS = ("tenant_id", "entity_id AS contact_id")
_SALE_COLUMNS = (
    "tenant_id",
    "entity_id AS sale_id",
    "client_name",
    "sale_date",
    "revenue",
)


def contact_phone_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract distinct match keys from the four phone columns of ledger contacts."""
    return keys.extract_contact_phone_keys(
        read_table(spark, data_dir, "contact_phones"), settings
    )


def sale_match_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract match keys, one per row, from the free-text phone and email columns of uploaded sales."""
    return keys.extract_sale_match_keys(
        read_table(spark, data_dir, "uploaded_sales"), settings
    )


def form_leads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return web form submissions as cleaned leads with local time, deduplicated to the earliest record."""
    records = _open_conversion_flow(spark, data_dir, settings).form_records
    return leads.localize_leads(leads.deduplicate_leads(records), settings)


def call_leads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return identified calls with their tenant and local time, deduplicated to the earliest record."""
    records = _open_conversion_flow(spark, data_dir, settings).call_records
    calls = leads.localize_leads(leads.deduplicate_leads(records), settings)
    return calls.selectExpr(
        "tenant_id", "lead_id", "phone", "client_id", "method", "lead_utc", "lead_local"
    )


def lead_identities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first contact time for each combination of tenant, phone, email, method and visitor."""
    return leads.localize_leads(
        _open_conversion_flow(spark, data_dir, settings).identities, settings
    )


def first_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger contact's first invoice date, when it became a customer."""
    return ledger.get_first_invoice_dates(read_table(spark, data_dir, "invoices"))


def converted_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return invoiced ledger contacts joined to every tenant whose registry row lists their ledger."""
    flow = _open_conversion_flow(spark, data_dir, settings)
    return ledger.get_converted_contacts(
        flow.sources["contacts"], flow.sources["invoices"], flow.bridge
    )


def contact_lead_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every call or form that shares a match key with a ledger contact, on or before its first invoice."""
    flow = _open_conversion_flow(spark, data_dir, settings)
    return matching.find_contact_matches(flow.ledger_buyers, flow.leads, settings)


def sale_lead_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every caller or form identity that shares a match key with an uploaded sale, on or before that sale."""
    flow = _open_conversion_flow(spark, data_dir, settings)
    return matching.find_sale_matches(flow.upload_buyers, flow.identities, settings)


def first_lead_per_contact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the earliest matching lead and the days to sale for each tenant and ledger contact."""
    flow = _open_conversion_flow(spark, data_dir, settings)
    return flow.credit(flow.ledger_buyers).selectExpr(
        *_CONTACT_COLUMNS, "lead_id", *_CREDITED_LEAD_COLUMNS
    )


def ledger_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each invoiced contact's lifetime revenue to its earliest call or form."""
    flow = _open_conversion_flow(spark, data_dir, settings)
    return flow.credit(flow.ledger_buyers).selectExpr(
        *_CONTACT_COLUMNS, "lead_id", *_CREDITED_LEAD_COLUMNS, "revenue"
    )


def upload_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each uploaded sale to its earliest matching call or form."""
    flow = Flow.open(spark, data_dir, settings, accounts=["call"])
    return flow.credit(flow.upload_buyers).selectExpr(
        *_SALE_COLUMNS, *_CREDITED_LEAD_COLUMNS
    )


def attributed_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all ledger and upload conversions, each assigned to its lead's month and last-touch channel."""
    return _open_conversion_flow(spark, data_dir, settings).attributed.selectExpr(
        *CONVERSION_COLUMNS, "last_touch"
    )


def nearest_lead_conversions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    lookback_days: int = 90,
) -> DataFrame:
    """Attribute each conversion to its latest lead within the lookback window, instead of its earliest overall."""
    flow = _open_conversion_flow(spark, data_dir, settings)
    nearest_leads = matching.match_nearest_leads(
        flow.buyers, flow.leads, lookback_days, settings
    )
    return nearest_leads.selectExpr(
        "path", "tenant_id", "entity_id", "lead_id", *_CREDITED_LEAD_COLUMNS
    )


def enquirer_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every enquirer, converted or not, with their first lead, last touch and first matched sale."""
    flow = _open_conversion_flow(spark, data_dir, settings)
    lead_columns = ("method", "client_id", "lead_utc", "lead_date")
    outcomes = flow.with_last_touch(flow.enquirers)
    return outcomes.selectExpr(
        "tenant_id", "phone", *lead_columns, "last_touch", "sale_date", "days_to_sale"
    )


def lead_match_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of each tenant's buyers that match a lead, with a breakdown by match key type."""
    return matching.compute_match_coverage(
        _open_conversion_flow(spark, data_dir, settings).buyer_sightings
    )


def _open_conversion_flow(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Flow:
    """Open a flow whose bridge omits billing, ad and traffic accounts, since no job in this module reads costs."""
    return Flow.open(spark, data_dir, settings, accounts=CONVERSION_ACCOUNTS)
