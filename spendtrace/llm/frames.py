"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    xxhash64,
)

from spendtrace.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_FILTER_KEYS = 100_000
_MATERIALIZE_CONF = {
    # A step's shuffle files are no longer needed once its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Signatures and sketches would generate methods too large for the JVM to JIT-compile. This makes Spark split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Hashes and texts have high cardinality, so Parquet would build a dictionary only to discard it.
_COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def null_to_empty(column: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(column, lit(""))


def pack_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `extra_columns` alongside it, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def unpack_row(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, which replace original columns of the same name."""
    result_names = {name.lower() for name in result_columns}
    original_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return rows.select(
        *(col("row").getField(name).alias(name) for name in original_columns),
        *result_columns,
    )


def materialize_compact(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows as compressed Parquet and clean up the upstream shuffle files on the executors."""
    return materialize(rows, label, _MATERIALIZE_CONF, **_COMPACT_PARQUET_OPTIONS)


def aggregate_by_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Group by `key`, which may be a struct, and compute the aggregates.

    List and struct aggregates use sort-based aggregation. Sorting by a struct fetches both rows for every
    comparison, so a hash is prepended to the key as a numeric sort prefix that resolves nearly all comparisons.
    """
    return (
        rows.groupBy(xxhash64(key).alias("_hash"), key).agg(*aggregates).drop("_hash")
    )


def broadcast_if_small(table: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table has at most `MAX_BROADCAST_ROWS` rows; otherwise its join shuffles.

    Intended for narrow tables of a few numbers per row. Triggers a count unless `row_count` gives an upper bound.
    """
    return (
        broadcast(table)
        if (table.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS
        else table
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter the rows with a broadcast semi join on `keys`, or return all rows if there are too many keys."""
    return (
        rows.join(broadcast(keys), keys.columns, "left_semi")
        if keys.count() <= MAX_FILTER_KEYS
        else rows
    )


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], fields: str
) -> DataFrame:
    """Create a small DataFrame from a plan literal. Unlike `createDataFrame`, reading it starts no Python worker."""
    return spark.range(1).select(
        inline(from_json(lit(json.dumps(records)), f"array<struct<{fields}>>"))
    )
