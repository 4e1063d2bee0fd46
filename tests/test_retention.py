"""Check that the lead retention purge preserves conversions and is idempotent."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from spendtrace import Corrections, Settings
from spendtrace.plans.identity import lead_retention_purge
from tests.messy import generate_messy_tables
from tests.support import assert_same_table, run_reference_sql, write_part


@pytest.mark.parametrize("corrections", [Corrections(), Corrections.all()])
def test_purge_preserves_conversions_and_is_idempotent(
    spark, messy_dir, tmp_path, corrections
):
    def purge(data_dir, **options):
        settings = Settings(corrections=corrections)
        return lead_retention_purge(
            spark, data_dir, settings, cut_off=date(2022, 7, 1), **options
        ).toArrow()

    purged = purge(messy_dir, folder=str(tmp_path))
    purged_dir = str(tmp_path)
    for table, rows in generate_messy_tables(seed=1).items():
        if table not in ("web_forms", "phone_calls"):
            write_part(tmp_path, table, rows)

    assert 100 < sum(purged["erased"].to_pylist()) < purged.num_rows - 100
    for name in ("ledger_conversions", "upload_conversions"):
        assert_same_table(
            run_reference_sql(purged_dir, name, corrections),
            run_reference_sql(messy_dir, name, corrections),
        )
    assert_same_table(purge(purged_dir), purged)


def test_purge_refuses_to_overwrite_source_tables(spark, messy_dir):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        lead_retention_purge(spark, messy_dir, folder=messy_dir)
