"""Views of individual report stages over the full tables, for tracing a value's lineage or finding dropped rows.

Each view calls the same operator as the report. Where the report collapses duplicates into a weight, the view
returns one row per duplicate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spendtrace.functions.dates import parse_date_prefix, start_date
from spendtrace.operators import (
    ads,
    keys,
    leads,
    ledger,
    matching,
    reconciliation,
    report,
    retainers,
    tenants,
    traffic,
)
from spendtrace.operators.joins import repeat_rows, union_by_name
from spendtrace.plans.conversions import CONVERSION_COLUMNS
from spendtrace.plans.flow import Flow
from spendtrace.plans.report import REPORT_MONTH
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources, read_table
from spendtrace.sources.dating import ROW_DATE_EXPRESSIONS


def unpivot_contact_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per populated phone column of each ledger contact."""
    return keys.unpivot_contact_phones(read_table(spark, data_dir, "contact_phones"))


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank contact phone values, which are usable as match keys."""
    return keys.drop_blank_keys(unpivot_contact_phones(spark, data_dir))


def unpivot_sale_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per populated phone column of each uploaded sale."""
    return keys.unpivot_sale_phones(read_table(spark, data_dir, "uploaded_sales"))


def sale_phone_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the first number in each phone field of an uploaded sale as a match key."""
    return keys.extract_sale_phone_keys(
        read_table(spark, data_dir, "uploaded_sales"), settings
    )


def sale_email_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract each email of an uploaded sale as a match key."""
    return keys.extract_sale_email_keys(
        read_table(spark, data_dir, "uploaded_sales"), settings
    )


def forms_with_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forms eligible for the report: those with a digit in the phone field."""
    return leads.filter_forms_with_phone(read_table(spark, data_dir, "web_forms"))


def form_phone_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each form's raw phone number and its match key."""
    forms = leads.form_phone_keys(read_table(spark, data_dir, "web_forms"), settings)
    return forms.select("tenant_id", "lead_id", "caller", "phone")


def form_email_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each form's email match key."""
    forms = leads.form_email_keys(read_table(spark, data_dir, "web_forms"), settings)
    return forms.select("tenant_id", "lead_id", "email")


def lead_method(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each form's name and the lead method it is reported under."""
    forms = leads.lead_method(read_table(spark, data_dir, "web_forms"), settings)
    return forms.select("tenant_id", "lead_id", "form_name", "method")


def clean_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's cleaned client ID, the join key for web sessions."""
    return leads.clean_client_ids(read_table(spark, data_dir, "web_forms")).select(
        "tenant_id", "lead_id", "client_id"
    )


def identified_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls eligible for the report: those with a caller ID."""
    return leads.filter_identified_calls(read_table(spark, data_dir, "phone_calls"))


def tenant_calls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join calls to tenants by tracking account, with one row per matching registry row."""
    flow = Flow.open(spark, data_dir, settings, accounts=["call"])
    calls = flow.sources["phone_calls"]
    return _expand_per_registry_row(
        leads.join_calls_to_tenants(calls, flow.bridge), calls
    )


def localize_leads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return form and call leads with the local time that determines their date and month."""
    return leads.localize_leads(Flow.open(spark, data_dir, settings).leads, settings)


def form_identities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the form lead identities that uploaded sales are matched against."""
    return leads.localize_leads(
        _build_lead_identities(Flow.open(spark, data_dir, settings).form_records),
        settings,
    )


def call_identities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the call lead identities that uploaded sales are matched against."""
    return leads.localize_leads(
        _build_lead_identities(Flow.open(spark, data_dir, settings).call_records),
        settings,
    )


def converting_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines that qualify a contact as a customer."""
    return ledger.filter_converting_invoices(read_table(spark, data_dir, "invoices"))


def revenue_invoices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the invoice and credit note lines that count toward revenue."""
    return ledger.revenue_invoices(
        read_table(spark, data_dir, "invoices"), settings.corrections.count_null_status
    )


def tenant_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join contacts to tenants by ledger, with one row per matching registry row."""
    flow = Flow.open(spark, data_dir, settings)
    contacts = flow.sources["contacts"]
    return _expand_per_registry_row(
        ledger.join_contacts_to_tenants(contacts, flow.bridge), contacts
    )


def contact_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return attributable lifetime revenue per tenant and contact, before and after fan-out from duplicate rows."""
    return (
        Flow.open(spark, data_dir, settings)
        .contact_values.filter("earning_lines > 0")
        .drop("earning_lines")
    )


def match_calls_to_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match calls to ledger contacts by phone, for leads up to the contact's first invoice."""
    flow = Flow.open(spark, data_dir, settings)
    return _match_leads_to_contacts(flow, flow.call_records, "phone")


def match_form_phones_to_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match forms to ledger contacts by phone, for leads up to the contact's first invoice."""
    flow = Flow.open(spark, data_dir, settings)
    return _match_leads_to_contacts(flow, flow.form_records, "phone")


def match_form_emails_to_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match forms to ledger contacts by email, for leads up to the contact's first invoice."""
    flow = Flow.open(spark, data_dir, settings)
    return _match_leads_to_contacts(flow, flow.form_records, "email")


def match_calls_to_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match call identities to uploaded sales by phone, for leads up to the sale date."""
    flow = Flow.open(spark, data_dir, settings)
    return _match_leads_to_sales(flow, flow.call_records, "phone")


def match_form_phones_to_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match form identities to uploaded sales by phone, for leads up to the sale date."""
    flow = Flow.open(spark, data_dir, settings)
    return _match_leads_to_sales(flow, flow.form_records, "phone")


def match_form_emails_to_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match form identities to uploaded sales by email, for leads up to the sale date."""
    flow = Flow.open(spark, data_dir, settings)
    return _match_leads_to_sales(flow, flow.form_records, "email")


def days_to_sale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each conversion's local lead date, sale date and the calendar days between them."""
    conversions_df = Flow.open(spark, data_dir, settings).conversions
    return conversions_df.select(
        "path", "tenant_id", "entity_id", "lead_date", "sale_date", "days_to_sale"
    )


def conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ledger and uploaded-sale conversions with their lead month, before last-touch attribution."""
    return Flow.open(spark, data_dir, settings).conversions.select(*CONVERSION_COLUMNS)


def report_month(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    month: date = REPORT_MONTH,
) -> DataFrame:
    """Return the individual conversions that are aggregated into one month's report."""
    attributed = Flow.open(spark, data_dir, settings).attributed
    return report.filter_month(attributed, month).select(
        *CONVERSION_COLUMNS, "last_touch"
    )


def attach_monthly_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate conversions and revenue by tenant, month and last-touch channel, and join the monthly cost."""
    flow = Flow.open(spark, data_dir, settings)
    agg_exprs = count("*").alias("conversions"), F.sum("revenue").alias("revenue")
    return report.attach_monthly_cost(
        flow.attributed.groupBy(*report.COHORT_KEY).agg(*agg_exprs), flow.monthly_costs
    )


def combine_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the final and recent feed rows that the report uses, for all three ad platforms."""
    sources = Sources.from_parquet(spark, data_dir)
    pro_feed = ads.combine_feed(
        sources["pro_days"],
        "pro",
        ads.PRO_DAY_KEY,
        settings.corrections.prefer_final_feed,
    )
    return union_by_name(
        *(
            _combine_platform_feed(sources["ad_days"], platform, settings)
            for platform in ("search", "social")
        ),
        pro_feed,
    )


def supported_campaigns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the search feed rows whose campaign type counts toward cost."""
    return ads.filter_supported_campaigns(
        _combine_platform_feed(
            read_table(spark, data_dir, "ad_days"), "search", settings
        ),
        settings,
    )


def ad_channel_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the search feed rows with the channel their cost is assigned to."""
    return ads.add_ad_channel(supported_campaigns(spark, data_dir, settings))


def tenant_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join all ad feeds and site traffic to tenants by account, with one row per matching registry row."""
    flow = Flow.open(spark, data_dir, settings, accounts=tenants.SINGLE_ACCOUNTS)
    ad_days = flow.sources["ad_days"]
    site_traffic = flow.sources["site_traffic"]
    ad_columns = ("account", "ad_date", "campaign_id", "clicks")
    null_campaign_id = lit(None).cast("string")
    feeds = {
        "search": _combine_platform_feed(ad_days, "search", settings).select(
            *ad_columns
        ),
        "social": ads.get_social_feed(
            ad_days, settings.corrections.prefer_final_feed
        ).select(*ad_columns),
        "pro": attach_campaigns(spark, data_dir, settings)
        .withColumn("ad_date", start_date())
        .select(*ad_columns),
        "traffic": site_traffic.select(
            "profile", parse_date_prefix("minute_stamp"), null_campaign_id, "sessions"
        ),
    }
    tenant_dfs = []
    for account_type, feed_df in feeds.items():
        normalized_df = feed_df.select(lit(account_type), "*").toDF(
            "kind", "account", "row_date", "campaign_id", "clicks"
        )
        tenant_dfs.append(
            _expand_per_registry_row(
                flow.bridge.attach(normalized_df, account_type), normalized_df
            )
        )
    return union_by_name(*tenant_dfs)


def gross_up_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each ad platform's spend per campaign and day, with the grossed-up cost the tenant pays."""
    flow = Flow.open(spark, data_dir, settings, accounts=tenants.SINGLE_ACCOUNTS)
    feed_args = flow.sources["ad_days"], flow.bridge, settings
    platform_spend = union_by_name(
        ads.sum_search_readings(ads.get_search_readings(*feed_args)),
        ads.aggregate_social_readings(ads.get_social_readings(*feed_args)),
        ads.compute_pro_daily_spend(
            flow.sources["pro_days"],
            flow.sources["pro_campaigns"],
            flow.bridge,
            settings,
        ),
    )
    return ads.gross_up_spend(platform_spend, settings).drop("clicks")


def clean_account_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each external account ID as cleaned for the registry lookup, with its row count."""
    return reconciliation.get_external_accounts(
        Sources.from_parquet(spark, data_dir), settings
    )


def feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by table and date, whatever the table's date format. Unparseable dates are grouped under null."""
    sources = Sources.from_parquet(spark, data_dir)
    columns = ("table_name", "row_date")
    date_dfs = (
        sources[table].select(lit(table), date_expr()).toDF(*columns)
        for table, date_expr in ROW_DATE_EXPRESSIONS.items()
    )
    return union_by_name(*date_dfs).groupBy(*columns).agg(count("*").alias("row_count"))


def attach_daily_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the professional network's clicks per campaign and day, with spend from its cost feed."""
    return ads.attach_daily_costs(
        read_table(spark, data_dir, "pro_days"), settings.corrections.prefer_final_feed
    )


def attach_campaigns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Left join campaign name and account to the professional network's daily rows, one row per campaign record."""
    daily_costs = attach_daily_costs(spark, data_dir, settings)
    joined_df = ads.attach_campaigns(
        daily_costs, read_table(spark, data_dir, "pro_campaigns")
    )
    return repeat_rows(joined_df, "listings").select(
        *daily_costs.columns, "campaign_id", "campaign", "account"
    )


def classify_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return minute-level site traffic labelled with its channel."""
    return traffic.classify_traffic(
        read_table(spark, data_dir, "site_traffic"), settings
    )


def organic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organic site traffic that marks a day as active for retainer allocation."""
    return traffic.filter_organic_traffic(read_table(spark, data_dir, "site_traffic"))


def suppress_integrated_channels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily site traffic, excluding paid channels already reported by an ad feed."""
    flow = Flow.open(spark, data_dir, settings)
    return traffic.suppress_integrated_channels(flow.daily_traffic, flow.bridge)


def retainer_invoices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the retainer invoice lines from the agency's own ledger."""
    return retainers.filter_retainer_invoices(
        read_table(spark, data_dir, "invoices"), settings
    )


def tenant_retainers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join retainer invoice lines to tenants by billing contact, with one row per matching registry row."""
    flow = Flow.open(spark, data_dir, settings, accounts=["billing"])
    invoices = flow.sources["invoices"]
    return _expand_per_registry_row(
        retainers.join_retainers_to_tenants(invoices, flow.bridge, settings), invoices
    )


def attach_monthly_retainer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily site traffic with the monthly retainer and the number of active days it is allocated across."""
    flow = Flow.open(spark, data_dir, settings)
    non_integrated_traffic = traffic.suppress_integrated_channels(
        flow.daily_traffic, flow.bridge
    )
    return retainers.attach_monthly_retainer(non_integrated_traffic, flow.retainers)


def month_buckets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily costs with their reporting month."""
    return report.with_month(
        Flow.open(spark, data_dir, settings).daily_costs, "cost_date"
    )


def _expand_per_registry_row(tenant_df: DataFrame, source_df: DataFrame) -> DataFrame:
    return repeat_rows(tenant_df).select("tenant_id", *source_df.columns)


def _build_lead_identities(lead_records: DataFrame) -> DataFrame:
    return leads.lead_identities(leads.deduplicate_leads(lead_records))


def _match_leads_to_contacts(
    flow: Flow, lead_records: DataFrame, key_type: str
) -> DataFrame:
    buyers = flow.ledger_buyers.filter(col("key_type") == key_type)
    return matching.find_contact_matches(
        buyers, leads.deduplicate_leads(lead_records), flow.settings
    )


def _match_leads_to_sales(
    flow: Flow, lead_records: DataFrame, key_type: str
) -> DataFrame:
    buyers = flow.upload_buyers.filter(col("key_type") == key_type)
    return matching.find_sale_matches(
        buyers, _build_lead_identities(lead_records), flow.settings
    )


def _combine_platform_feed(
    ad_days: DataFrame, platform: str, settings: Settings
) -> DataFrame:
    return ads.combine_feed(
        ad_days, platform, ads.AD_DAY_KEY, settings.corrections.prefer_final_feed
    )
