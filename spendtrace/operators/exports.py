"""Offline conversion exports for the ad platforms, with hashed buyer identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendtrace.functions.channels import FACEBOOK_ADS, GOOGLE_ADS, LINKEDIN
from spendtrace.operators.identity import BUYER_RECORD_TYPES, CONTACT
from spendtrace.operators.joins import lookup_join
from spendtrace.operators.matching import BUYER_KEY, LEDGER, UPLOAD

AD_CHANNELS = (GOOGLE_ADS, FACEBOOK_ADS, LINKEDIN)
EXPORT_COLUMNS = (
    "tenant_id",
    "channel",
    "path",
    "entity_id",
    "conversion_date",
    "revenue",
)


def filter_paid_conversions(attributed: DataFrame) -> DataFrame:
    """Return `EXPORT_COLUMNS` for conversions with positive revenue whose last touch was an ad channel."""
    paid = attributed.filter(
        (col("revenue") > 0) & col("last_touch").isin(*AD_CHANNELS)
    )
    return paid.withColumnsRenamed(
        {"last_touch": "channel", "sale_date": "conversion_date"}
    ).select(*EXPORT_COLUMNS)


def with_hashed_keys(conversions: DataFrame, record_keys: DataFrame) -> DataFrame:
    """Return one row per conversion and distinct buyer key from `identity.extract_record_keys`, hashed with SHA-256.

    Phone numbers are hashed in international format with a leading plus sign, matching how the platforms hash them.
    """
    hashed_keys = record_keys.filter(
        col("record_type").isin(*BUYER_RECORD_TYPES)
    ).selectExpr(
        "record_id AS entity_id",
        "tenant_id",
        f"IF(record_type = '{CONTACT}', '{LEDGER}', '{UPLOAD}') AS path",
        "key_type",
        "sha2(concat(IF(key_type = 'phone', '+', ''), match_key), 256) AS hashed_key",
    )
    return lookup_join(hashed_keys.distinct(), conversions, BUYER_KEY, "inner").select(
        *EXPORT_COLUMNS, "key_type", "hashed_key"
    )


def write_export(
    conversions: DataFrame, keyed_conversions: DataFrame, output_dir: str
) -> DataFrame:
    """Write keyed conversions to `export/tenant=.../platform=...` and the rest to `without_keys`. Return the export."""
    # Partition paths cannot distinguish an empty tenant id from a null one, so the files also keep the source columns.
    with_partition_columns = keyed_conversions.withColumns(
        {"tenant": col("tenant_id"), "platform": col("channel")}
    )
    with_partition_columns.hint("rebalance", "tenant", "platform").write.partitionBy(
        "tenant", "platform"
    ).parquet(f"{output_dir}/export")
    reader = keyed_conversions.sparkSession.read.schema(
        keyed_conversions.schema
    ).option("recursiveFileLookup", True)
    exported = reader.parquet(f"{output_dir}/export")
    without_keys = conversions.join(
        exported.select(*BUYER_KEY).distinct(), list(BUYER_KEY), "left_anti"
    )
    without_keys.write.parquet(f"{output_dir}/without_keys")
    return exported
