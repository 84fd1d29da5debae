"""Compare each job with its reference SQL on the sample, edge-case and empty network datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from fibershift.jobs import discover_jobs, get_job_package
from fibershift.statements import expected_sql, has_statement
from tests.support import assert_same_table, query

JOBS = discover_jobs()
JOBS_WITH_SQL = [
    name for name, job in JOBS.items() if has_statement(get_job_package(job), name)
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Jobs run concurrently, since one small job leaves most cores idle."""

    def run_job(data_dir, name):
        session = spark.newSession()
        # Use a large, fractional-hour UTC offset to verify that results don't depend on the session time zone.
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        return JOBS[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["network"], case["name"]): pool.submit(
            run_job, request.getfixturevalue(case["network"]), case["name"]
        )
        for case in cases
        if case["network"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("network", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_output_matches_reference_sql(results, request, network, name):
    expected = query(
        request.getfixturevalue(network),
        expected_sql(get_job_package(JOBS[name]), name),
    )
    assert_same_table(results[network, name].result(), expected)
    assert expected.num_rows > 0 or network == "empty_dir"
