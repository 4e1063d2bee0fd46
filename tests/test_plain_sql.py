"""Check that every job with a reference SQL query matches it on both the messy and the sample dataset."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from spendtrace.jobs import discover_jobs
from spendtrace.plain_sql import statement_files
from tests.support import assert_same_table, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [
    name for name in discover_jobs() if name in statement_files()
]


@pytest.fixture(scope="module")
def datasets(spark, messy_dir, sample_dir):
    """Map dataset names to `(session, data_dir)`. The messy dataset uses shuffle joins, as large tables would."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return {
        "messy": (no_broadcast_session, messy_dir),
        "sample": (spark, sample_dir("sf0.01")),
    }


@pytest.fixture(scope="module")
def results(request, datasets):
    """Yield futures for the selected jobs, run concurrently because a single job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)

    def run_job(name, dataset):
        return discover_jobs()[name](*datasets[dataset]).toArrow()

    yield {
        (case["name"], case["dataset"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["messy", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, datasets, name, dataset):
    expected = run_reference_sql(datasets[dataset][1], name)
    assert expected.num_rows > 0, "two empty results would agree whatever the job did"
    assert_same_table(results[name, dataset].result(), expected)
