"""Identity resolution jobs that link records belonging to the same person."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendtrace.operators import exports, identity, people, retention, similarity
from spendtrace.operators.joins import union_by_name
from spendtrace.operators.matching import BUYER_KEY
from spendtrace.plans.flow import Flow
from spendtrace.session import run_concurrently
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources
from spendtrace.sources.scratch import materialize, new_scratch_path

RETENTION_CUTOFF = date(2022, 5, 1)


def identity_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return phone, email and visitor keys, normalized consistently across forms, calls, contacts and sales."""
    return _extract_keys(Flow.open(spark, data_dir, settings)).distinct()


def shared_match_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find phones and emails shared by multiple contacts or many records, which cause false matches."""
    return identity.find_shared_keys(
        _extract_keys(Flow.open(spark, data_dir, settings), "phone", "email").distinct()
    )


def cross_path_duplicates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find uploaded sales whose buyer also converted in the ledger, so their revenue may be double-counted."""
    flow = Flow.open(spark, data_dir, settings)
    conversions = materialize(
        flow.conversions.select(*BUYER_KEY, "revenue"), "conversions"
    )
    return identity.find_cross_path_duplicates(
        conversions, _extract_keys(flow, "phone", "email")
    )


def near_email_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find lead and buyer email pairs that exact matching misses because of a single-character typo."""
    pairs = similarity.find_mistyped_keys(
        _extract_keys(Flow.open(spark, data_dir, settings), "email")
    )
    return pairs.selectExpr(
        "tenant_id", "lead_key AS lead_email", "buyer_key AS buyer_email", "edit"
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster each tenant's records into people or households, linking them transitively by shared keys."""
    return people.get_record_clusters(
        people.resolve_identities(_extract_keys(Flow.open(spark, data_dir, settings)))
    )


def cross_device_last_touch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each conversion's last touch before the lead, across all devices of the same resolved identity."""
    flow = Flow.open(spark, data_dir, settings)

    def build_conversions() -> DataFrame:
        # Name and revenue do not affect which lead is first, so replace them with constants to reduce shuffle size.
        buyers = flow.buyers.withColumns({"client_name": lit(""), "revenue": lit(0)})
        return materialize(
            flow.credit(buyers).select(*BUYER_KEY, "client_id", "lead_utc"),
            "conversions",
        )

    identities, conversions = run_concurrently(
        spark, lambda: people.resolve_identities(_extract_keys(flow)), build_conversions
    )
    return people.find_cross_device_touch(
        conversions, identities, flow.sources["web_sessions"], settings.last_touch_rules
    )


def _extract_keys(flow: Flow, *key_types: str) -> DataFrame:
    return identity.extract_record_keys(
        flow.sources, flow.settings.phone_plan, key_types or identity.KEY_TYPES
    )


def offline_conversion_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Write offline conversion files with the hashed phones and emails of buyers attributed to each tenant's ad platforms."""
    flow = Flow.open(spark, data_dir, settings)
    conversions = materialize(
        exports.filter_paid_conversions(flow.attributed), "paid-conversions"
    )
    record_keys = identity.extract_record_keys(
        flow.sources, settings.phone_plan, ("phone", "email")
    )
    hashed_conversions = exports.with_hashed_keys(conversions, record_keys)
    return exports.write_export(
        conversions,
        hashed_conversions,
        folder or new_scratch_path(spark, "conversion-export"),
    )


def lead_retention_purge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    cut_off: date = RETENTION_CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Copy the forms and calls, erasing PII (phones, emails and visitor ids) from expired leads that did not convert.

    A row is expired if it has no timestamp or is earlier than `cut_off` in UTC. The copies are written to `folder` as
    the tables `web_forms` and `phone_calls`, which must not already exist. They produce the same conversions as the
    original tables, and the purge is idempotent.
    """
    flow, folder = Flow.open(spark, data_dir, settings), folder or new_scratch_path(
        spark, "purged-leads"
    )
    cutoff_ts = (
        cut_off if isinstance(cut_off, datetime) else datetime.combine(cut_off, time())
    )
    converted_enquirers = materialize(
        retention.find_converted_enquirers(flow.buyers, flow.lead_records, settings),
        "buying-enquirers",
    )
    purged_tables = {
        "web_forms": retention.purge_forms(
            flow.sources["web_forms"], converted_enquirers, cutoff_ts, settings
        ),
        "phone_calls": retention.purge_calls(
            flow.sources["phone_calls"], converted_enquirers, cutoff_ts, flow.bridge
        ),
    }
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, f"{folder}/{table}.parquet")
            for table, df in purged_tables.items()
        ),
    )

    purged_sources = Sources.from_parquet(spark, folder)
    lead_columns = ("lead_id", "lead_utc", "caller")
    return union_by_name(
        purged_sources["web_forms"].selectExpr(
            "'form' AS lead_type",
            "tenant_id AS owner",
            *lead_columns,
            "email",
            "client_id",
        ),
        purged_sources["phone_calls"].selectExpr(
            "'call' AS lead_type", "account AS owner", *lead_columns, "client_id"
        ),
    ).withColumn("erased", retention.is_erased(cutoff_ts))
