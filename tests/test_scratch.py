"""Check that a scratch scope cleans up only the tables created within it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from spendtrace.sources.scratch import (
    detach_from_scope,
    materialize,
    materialize_bucketed,
    materialize_concurrently,
    scratch_scope,
)
from tests.support import Stopped, scratch_left, written_tables


def test_scope_cleans_up_concurrent_writes_but_not_unrelated_threads(spark):
    df = spark.range(3, numPartitions=1)
    with scratch_left(spark) as remaining_tables:
        materialize(df, "before")
        with scratch_scope(), ThreadPoolExecutor(1) as unrelated_pool:
            materialize_concurrently(first=df, second=df)
            unrelated_pool.submit(materialize, df, "foreign").result()
            detached_df = detach_from_scope(
                materialize(materialize_bucketed(df, "buckets", ["id"]), "kept")
            )
        materialize(df, "later")
    assert (
        remaining_tables == ["before", "foreign", "kept", "later"]
        and detached_df.count() == 3
    )


def test_inner_scope_failure_preserves_outer_scope_tables(spark):
    df = spark.range(3, numPartitions=1)
    with scratch_scope(), scratch_left(spark) as remaining_tables:
        materialize(df, "outer")
        with pytest.raises(Stopped), scratch_scope():
            materialize(df, "inner")
            raise Stopped
    assert remaining_tables == ["outer"]


def test_materialize_reuses_session_for_same_settings_and_inherits_caller_conf(spark):
    session = spark.newSession()
    settings = {"spark.sql.codegen.hugeMethodLimit": "8000"}
    with written_tables() as written_dfs:
        materialize(
            materialize(session.range(3), "first", settings), "second", settings
        )
        session.conf.set("spark.sql.shuffle.partitions", "3")
        materialize(session.range(3), "third", settings)
    first_session, second_session, third_session = (
        df.sparkSession for df in written_dfs
    )
    assert (
        first_session is second_session
        and third_session.conf.get("spark.sql.shuffle.partitions") == "3"
    )
    assert [
        s.conf.get(*settings) == "8000" for s in (first_session, third_session, session)
    ] == [True, True, False]
