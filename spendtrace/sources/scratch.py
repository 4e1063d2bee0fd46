"""Working space on the cluster's shared storage, named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spendtrace.session import run_concurrently, get_shuffle_partitions, with_spark_conf
from spendtrace.sources.files import SharedPath

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000
_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
_SCOPE_CLEANUPS: ContextVar[set[Callable[[], object]]] = ContextVar("scratch scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Only local sessions default to a temporary directory."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="spendtrace-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root, for jobs that were not given an output location."""
    return f"{get_scratch_root(spark)}/spendtrace/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    settings: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. The files last until released or the application ends.

    Use this when several branches of a plan reuse an expensive DataFrame. The copy survives executor
    loss, truncates the lineage, and gives the optimiser accurate size statistics.

    Args:
        settings: Spark config overrides for computing `rows` only. The result belongs to the caller's session.
        **options: Parquet writer options.
    """
    spark = rows.sparkSession
    temp_dir, cleanup = _create_temp_folder(spark, label)
    (with_spark_conf(rows, settings) if settings else rows).write.options(
        **options
    ).parquet(f"{temp_dir}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
    _CLEANUP_CALLBACKS[materialized_df] = cleanup
    return materialized_df


def release_tables(*tables: DataFrame) -> None:
    """Delete the files behind `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if cleanup := _CLEANUP_CALLBACKS.pop(table, None):
            cleanup()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in this scope on exit, even on error, unless passed to `detach_from_scope`.

    Without this, an application that publishes many loads would fill the scratch directory. The scope covers tasks
    started by `run_concurrently`, but no other threads.
    """
    cleanups: set[Callable[[], object]] = set()
    token = _SCOPE_CLEANUPS.set(cleanups)
    try:
        yield
    finally:
        _SCOPE_CLEANUPS.reset(token)
        for cleanup in cleanups:
            cleanup()


def detach_from_scope(table: DataFrame) -> DataFrame:
    """Exclude a `materialize` result from its `scratch_scope` cleanup. It can still be released explicitly."""
    _SCOPE_CLEANUPS.get(set()).discard(_CLEANUP_CALLBACKS[table])
    return table


def materialize_bucketed(rows: DataFrame, label: str, keys: Sequence[str]) -> DataFrame:
    """Materialize a DataFrame bucketed by `keys`, with one bucket per shuffle partition.

    Later joins and aggregations on those keys do not shuffle it again. Spark stores bucketing metadata in the
    catalog, so the table is registered there and dropped as soon as it has been loaded.
    """
    spark = rows.sparkSession
    num_buckets = min(get_shuffle_partitions(rows.sparkSession), MAX_BUCKETS)
    temp_dir, _ = _create_temp_folder(spark, label)
    table_name = f"spendtrace_{uuid.uuid4().hex}"
    rebalanced_df = rows.hint("rebalance", num_buckets, *keys)
    rebalanced_df.write.bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=f"{temp_dir}/rows"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_partitioned(
    rows: DataFrame, label: str, partition_column: str
) -> DataFrame:
    """Materialize a DataFrame partitioned by a low-cardinality column, so that filters on it prune partitions."""
    temp_dir, cleanup = _create_temp_folder(rows.sparkSession, label)
    rows.write.partitionBy(partition_column).parquet(f"{temp_dir}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{temp_dir}/rows"
    )
    _CLEANUP_CALLBACKS[materialized_df] = cleanup
    return materialized_df


def materialize_concurrently(**tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(materialize, df, label) for label, df in tables.items())
    )


def _create_temp_folder(
    spark: SparkSession, label: str
) -> tuple[str, Callable[[], object]]:
    """Create a directory in the current `scratch_scope`, if any, and return its path and cleanup callback."""
    temp_dir = new_scratch_path(spark, label)
    cleanup = SharedPath(spark, temp_dir).make_temporary_folder()
    _SCOPE_CLEANUPS.get(set()).add(cleanup)
    return temp_dir, cleanup
