"""Running totals of traffic and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spendtrace.functions.dates import parse_date_prefix
from spendtrace.operators.ledger import INVOICE, is_booked, revenue_invoices
from spendtrace.operators.traffic import TRAFFIC_DAY_KEY, classify_traffic, sum_sessions
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources
from spendtrace.streaming.live import LiveTable


class LiveTraffic(LiveTable):
    """Sessions per tenant, day and channel."""

    inputs = ("site_traffic",)
    key = TRAFFIC_DAY_KEY
    schema = "tenant_id string, traffic_date date, channel string, sessions bigint"

    def changes(self, sources: Sources) -> DataFrame:
        tenant_lookup_df = sources["registry"].selectExpr(
            "traffic_profile AS profile", "tenant_id"
        )
        traffic_df = classify_traffic(sources["site_traffic"], self.settings).join(
            tenant_lookup_df, "profile"
        )
        return sum_sessions(
            traffic_df.withColumn("traffic_date", parse_date_prefix("minute_stamp"))
        )


class LiveContactRevenue(LiveTable):
    """First invoice date, lifetime revenue and line count per ledger contact."""

    inputs = ("invoices",)
    key = ("ledger_id", "contact_id")
    schema = "ledger_id string, contact_id string, first_invoice_date date, revenue decimal(38,2), line_count bigint"

    def changes(self, sources: Sources) -> DataFrame:
        is_revenue = is_booked(or_null=self.settings.corrections.count_null_status)
        invoices_by_contact = revenue_invoices(
            sources["invoices"], null_status=True
        ).groupBy(*self.key)
        return invoices_by_contact.agg(
            F.min(when(col("source") == INVOICE, col("invoice_date"))).alias(
                "first_invoice_date"
            ),
            F.sum(when(is_revenue, col("amount"))).alias("revenue"),
            count("*").alias("line_count"),
        )


def stream_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Stream minute-level traffic into daily sessions per tenant and channel. Late rows are never dropped."""
    return LiveTraffic(spark, data_dir, settings, folder).catch_up()


def stream_contact_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Stream invoices and credit notes into each contact's first invoice date and lifetime revenue."""
    return LiveContactRevenue(spark, data_dir, settings, folder).catch_up()
