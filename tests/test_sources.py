"""Tests for reading source tables, validating rows and managing scratch tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from spendtrace.operators.validation import ROW_CHECKS
from spendtrace.plans.intake import load_sources, source_row_validation
from spendtrace.sources import SourceError, Sources
from spendtrace.sources.files import get_first_input_file
from spendtrace.sources.reader import read_parquet
from spendtrace.sources.scratch import materialize, release_tables, get_scratch_root
from spendtrace.streaming.totals import stream_contact_revenue
from tests.support import (
    assert_rows,
    assert_same_table,
    run_reference_sql,
    to_tuples,
    write_tables,
)


def test_missing_table_raises_error_with_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="table registry"):
        load_sources(spark, str(tmp_path))


def test_missing_column_raises_error_instead_of_reading_nulls(
    spark, messy_dir, tmp_path
):
    read_parquet(spark, messy_dir, "contacts").drop("email").write.parquet(
        f"{tmp_path}/contacts.parquet"
    )
    with pytest.raises(SourceError, match="contacts lacks the columns email"):
        Sources.from_parquet(spark, str(tmp_path))["contacts"]


def test_reads_partitioned_table(spark, messy_dir, tmp_path):
    read_parquet(spark, messy_dir, "ad_days").write.partitionBy("feed").parquet(
        f"{tmp_path}/ad_days.parquet"
    )
    partitioned_df = Sources.from_parquet(spark, str(tmp_path))["social_final"]
    assert dict(partitioned_df.dtypes)["campaign_id"] == "string"
    assert_rows(
        partitioned_df,
        to_tuples(Sources.from_parquet(spark, messy_dir)["social_final"]),
    )


def test_stream_reads_partition_columns(spark, messy_dir, tmp_path):
    read_parquet(spark, messy_dir, "invoices").write.partitionBy(
        "invoice_date"
    ).parquet(f"{tmp_path}/invoices.parquet")
    assert_same_table(
        stream_contact_revenue(spark, str(tmp_path)),
        run_reference_sql(messy_dir, "stream_contact_revenue"),
    )


def test_supports_paths_with_spaces_and_percent_signs(spark, tmp_path):
    invoice_row = ("L", "C", None, "Invoices", "PAID", None, None)
    data_dir = write_tables(tmp_path / "raw data 100%25 é", {"invoices": [invoice_row]})
    revenue_df = stream_contact_revenue(spark, data_dir, folder=f"{data_dir}/live")
    assert to_tuples(revenue_df) == [("L", "C", None, None, 1)]


def test_reads_tables_from_catalog(spark, messy_dir):
    ad_days_df = read_parquet(spark, messy_dir, "ad_days")
    ad_days_df.selectExpr(
        "1 AS extra", *reversed(ad_days_df.columns)
    ).createOrReplaceTempView("raw_ad_days")
    sources = Sources.from_catalog(spark, "raw_")
    assert_rows(
        sources["ad_days"], to_tuples(Sources.from_parquet(spark, messy_dir)["ad_days"])
    )
    with pytest.raises(SourceError, match="raw_invoices"):
        sources["invoices"]


def test_validation_writes_all_rows_unchanged_partitioned_by_verdict(
    spark, messy_dir, tmp_path
):
    counts_df = source_row_validation(spark, messy_dir, folder=str(tmp_path))
    for table in ROW_CHECKS:
        written_df = spark.read.parquet(f"{tmp_path}/{table}")
        assert_rows(
            written_df.drop("verdict"), to_tuples(read_parquet(spark, messy_dir, table))
        )
    valid_df = spark.read.parquet(f"{tmp_path}/invoices/verdict=ok")
    assert valid_df.filter(
        "ledger_id = '' OR amount IS NULL OR invoice_date IS NULL"
    ).isEmpty()
    assert ("invoices", "ok", valid_df.count()) in to_tuples(counts_df)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_per_write_config_does_not_modify_session(spark):
    # Simulate a second builder applying its config to an already running session.
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    df = session.range(100).repartition("id").selectExpr("spark_partition_id() AS task")
    stored_df = materialize(
        df,
        "tasks",
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    )
    assert {row.task for row in stored_df.collect()} == {0, 1, 2}
    assert (
        stored_df.sparkSession is session
        and session.conf.get("spark.sql.shuffle.partitions") == "8"
    )


def test_release_tables_deletes_only_scratch_tables(spark, messy_dir):
    raw_df = spark.read.parquet(f"{messy_dir}/registry.parquet")
    scratch_df = materialize(raw_df, "registry")
    files = [get_first_input_file(df) for df in (raw_df, scratch_df)]
    release_tables(raw_df, scratch_df)
    assert [file.exists() for file in files] == [True, False]
