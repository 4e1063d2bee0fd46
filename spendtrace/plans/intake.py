"""Data quality jobs that validate the raw tables before downstream processing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spendtrace.operators.joins import union_by_name
from spendtrace.operators.validation import (
    ROW_CHECKS,
    count_rows,
    with_validation_status,
)
from spendtrace.session import run_concurrently
from spendtrace.sources import Sources
from spendtrace.sources.reader import read_parquet
from spendtrace.sources.schemas import SCHEMAS
from spendtrace.sources.scratch import new_scratch_path


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and distinct row counts for each of the seventeen source tables."""
    sources = Sources.from_parquet(spark, data_dir)
    return union_by_name(*(count_rows(sources[table], table) for table in SCHEMAS))


def source_row_validation(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Quarantine rows that the report would drop or misattribute, and count rows per table and validation status.

    Each table is partitioned by `verdict` in a single pass. Valid rows are written unchanged to
    `<folder>/<table>/verdict=ok`, and invalid rows to the partition for their status. Counts are computed from
    the written files. Existing output is never overwritten, so each run needs a new `folder`.
    """
    folder = folder or new_scratch_path(spark, "validated")

    def validate_and_write(table: str) -> DataFrame:
        validated_df = with_validation_status(
            read_parquet(spark, data_dir, table), table
        )
        validated_df.write.partitionBy("verdict").parquet(f"{folder}/{table}")
        written_df = spark.read.schema(validated_df.schema).parquet(f"{folder}/{table}")
        return written_df.select(lit(table).alias("table_name"), "verdict")

    status_df = union_by_name(
        *run_concurrently(
            spark, *(partial(validate_and_write, table) for table in ROW_CHECKS)
        )
    )
    return status_df.groupBy("table_name", "verdict").agg(count("*").alias("row_count"))
