"""Tests for the command-line interface."""

from __future__ import annotations

from unittest import mock

import pytest

from spendtrace import Corrections, cli
from spendtrace.jobs import discover_jobs
from tests.support import assert_same_table, run_reference_sql


@pytest.fixture(autouse=True)
def in_the_tests_session(spark):
    with mock.patch.object(cli, "session_builder", lambda name: spark.builder):
        yield


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_writes_result_with_selected_corrections(spark, messy_dir, tmp_path):
    cli.main(
        [
            "form_leads",
            messy_dir,
            "--out",
            f"{tmp_path}/leads",
            "--correct",
            "normalize_emails",
        ]
    )
    expected = run_reference_sql(
        messy_dir, "form_leads", Corrections(normalize_emails=True)
    )
    assert_same_table(spark.read.parquet(f"{tmp_path}/leads"), expected)


def test_job_parameters_are_exposed_as_options(messy_dir, capsys):
    cli.main(["approx_heavy_visitors", messy_dir, "--one-in", "13"])
    output = capsys.readouterr().out
    assert "robot" in output and "undefined" not in output
