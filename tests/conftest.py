"""Shared test fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from spendtrace.session import session_builder
from tests.messy import generate_messy_tables
from tests.support import write_tables

# Each example runs a Spark job over an entire generated table, so a few examples are enough.
settings.register_profile(
    "spark", max_examples=6, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone other than UTC or the agency's, since results must not depend on it."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("spendtrace tests")
        .master("local[*]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as `sf0.01` to its sample data directory."""
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with many nulls, ties and duplicates, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))
