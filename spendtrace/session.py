"""SparkSession helpers and the recommended Spark configuration for the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SPARK_CONF = {
    # Adaptive query execution (AQE) splits skewed partitions in lookup joins; see `operators.joins.lookup_join`.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression makes large plans slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The report alone generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    # AQE regenerates the full plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}
_SESSION_CACHE: WeakKeyDictionary[
    SparkSession, dict[frozenset, tuple[dict, SparkSession]]
] = WeakKeyDictionary()


def session_builder(app_name: str = "spendtrace") -> SparkSession.Builder:
    """Return a builder with the recommended config. Master, memory and partitions are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SPARK_CONF)


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Clone a session and apply config overrides, leaving the original session unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A second builder can leave application-level configs in a session, where they have no effect and cannot be set.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in conf_overrides.items():
        session.conf.set(key, value)
    return session


def with_spark_conf(df: DataFrame, conf_overrides: Mapping[str, str]) -> DataFrame:
    """Return the DataFrame bound to a cloned session with the given config overrides."""
    spark = df.sparkSession
    view_name = f"spendtrace_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return _get_or_clone_session(spark, conf_overrides).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _get_or_clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Return a cached session clone for these overrides, recreating it if the parent session's config has changed.

    Clones are cached because each new session makes executors recompile generated code and start more Python workers.
    """
    clones = _SESSION_CACHE.setdefault(spark, {})
    cache_key = frozenset(conf_overrides.items())
    current_conf = spark.conf.getAll
    cached_conf, session = clones.get(cache_key, (None, None))
    if cached_conf != current_conf:
        session = clone_session(spark, conf_overrides)
        clones[cache_key] = current_conf, session
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group, tags and context variables. All of them finish before this returns or raises.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
