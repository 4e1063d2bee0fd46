"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from spendtrace.llm import frames


@pytest.fixture
def shuffling(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """Return a session with broadcast joins disabled, to simulate a large corpus."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
