"""Streaming tables of leads and their attributed uploaded sales, updated as forms, calls and sales arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    element_at,
    lit,
    pmod,
)

from spendtrace.functions.dates import to_local_date
from spendtrace.operators.joins import union_by_name
from spendtrace.operators.keys import (
    MATCH_KEY_COLUMNS,
    extract_lead_match_keys,
    extract_sale_match_keys,
)
from spendtrace.operators.leads import (
    CALL_METHOD,
    FORM_METHOD,
    LEAD_KEY,
    call_records,
    deduplicate_leads,
    form_records,
    localize_leads,
)
from spendtrace.operators.matching import days_to_sale
from spendtrace.operators.ranking import first_per_group
from spendtrace.operators.tenants import AccountBridge
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources
from spendtrace.streaming.live import LiveTable, TwoStageLiveTable

_SALE_BUCKET_KEY = (*MATCH_KEY_COLUMNS, "sale_date", "salt")
_LEAD_ORDER = ("lead_utc", "method", "client_id")
_MATCH_ORDER = (*_LEAD_ORDER, "sale_date", "client_name", "revenue", "days_to_sale")


class LiveLeads(LiveTable):
    """Deduplicated calls and forms, each with its earliest recorded timestamp."""

    inputs = ("web_forms", "phone_calls")
    key = LEAD_KEY
    schema = (
        "tenant_id string, lead_id string, phone string, email string, method string, client_id string, "
        "lead_utc timestamp_ntz, lead_local timestamp_ntz"
    )

    def changes(self, sources: Sources) -> DataFrame:
        return localize_leads(
            deduplicate_leads(_build_lead_records(sources, self.settings)),
            self.settings,
        )


class LiveUploadConversions(TwoStageLiveTable):
    """Matched uploaded sales, each attributed to the earliest lead seen so far.

    The first stage keeps the earliest lead per match key. The second buckets each key's sales by sale date, salted
    into at most `salts` buckets per date, and maintains an index of non-empty buckets. A new earliest lead is joined
    to the index and reads only the buckets on or after its own date, which hold the sales attributed to it. A new sale
    touches one bucket. A hot key, such as a placeholder with millions of sales, is therefore neither processed by a
    single task nor scanned in full.

    Spark re-emits a key's earliest lead whenever the key receives a lead, even a later one. It is only forwarded if it
    arrived in the current micro-batch, so the second stage need not shuffle and store them all just to deduplicate.
    """

    inputs = ("uploaded_sales", "web_forms", "phone_calls")
    key = ("sale_id", "tenant_id")
    schema = (
        "tenant_id string, sale_id string, client_name string, sale_date date, revenue decimal(18,2), "
        "lead_utc timestamp_ntz, client_id string, method string, days_to_sale int"
    )
    second_mode = "append"
    salts = 64

    def changes(self, sources: Sources) -> DataFrame:
        # In a streaming query, current_timestamp() is constant within a micro-batch.
        batch_time = current_timestamp()
        lead_keys_df = _encode_key_type(
            extract_lead_match_keys(_build_lead_records(sources, self.settings))
        )
        leads_df = lead_keys_df.withColumns(
            {
                "method": array_position(self._methods(), col("method")),
                "arrived": batch_time,
            }
        )
        earliest_leads_df = first_per_group(
            leads_df, MATCH_KEY_COLUMNS, [*_LEAD_ORDER, "arrived"]
        )
        return earliest_leads_df.filter(col("arrived") == batch_time).drop("arrived")

    def second_step(self, changes: DataFrame, sources: Sources) -> DataFrame:
        lead_date = to_local_date("lead_utc", self.settings.time_zone)
        sales_df = _encode_key_type(
            extract_sale_match_keys(sources["uploaded_sales"], self.settings).drop(
                "field"
            )
        )
        salt = pmod(F.hash(*sales_df.columns), lit(self.salts))
        salted_sales_df = sales_df.dropna(
            subset=[*MATCH_KEY_COLUMNS, "sale_date"]
        ).withColumn("salt", salt)
        bucket_index_df = salted_sales_df.select(*_SALE_BUCKET_KEY).distinct()
        matched_buckets_df = bucket_index_df.join(
            changes, list(MATCH_KEY_COLUMNS)
        ).filter(lead_date <= col("sale_date"))
        lead_columns = {
            "lead_date": lead_date,
            "method": element_at(self._methods(), col("method").cast("int")),
        }
        return days_to_sale(
            salted_sales_df.join(
                matched_buckets_df, list(_SALE_BUCKET_KEY)
            ).withColumns(lead_columns)
        )

    def rows_of(self, changes: DataFrame) -> DataFrame:
        return first_per_group(changes, self.key, _MATCH_ORDER)

    def current(self, rows: DataFrame) -> DataFrame:
        """Return the best match for each sale, regardless of which batch produced it."""
        return first_per_group(
            rows, self.key, [*_MATCH_ORDER, "batch_id", "retracted"]
        ).select(rows.columns)

    def _methods(self) -> Column:
        """Return the sorted lead methods. Methods are shuffled as array positions, which preserve the sort order."""
        return lit(sorted({CALL_METHOD, FORM_METHOD, self.settings.chat_form}))


def _encode_key_type(keys_df: DataFrame) -> DataFrame:
    """Encode `key_type` (phone or email) as a boolean, which takes fewer bytes than a string."""
    return keys_df.withColumn("key_type", col("key_type") == "phone")


def _build_lead_records(sources: Sources, settings: Settings) -> DataFrame:
    calls_df = call_records(
        sources["phone_calls"],
        AccountBridge.of(sources["registry"], settings, ["call"]),
    )
    return union_by_name(form_records(sources["web_forms"], settings), calls_df)


def stream_lead_intake(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Stream forms and calls into one table of cleaned leads, handling duplicate and late-arriving records."""
    return LiveLeads(spark, data_dir, settings, folder).catch_up()


def stream_upload_conversions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Stream sales and leads into a table of matched sales, reattributing a sale when an earlier lead arrives."""
    return LiveUploadConversions(spark, data_dir, settings, folder).catch_up()
