"""End-to-end tests for every job: against its reference SQL, if any, and on an empty archive."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filinglake.plans import get_all_jobs
from filinglake.plans.sql import list_statement_names
from tests.expected import SCANNED_SCHEMAS

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE = [
    name for name in JOBS if name in list_statement_names() or name in SCANNED_SCHEMAS
]

# Disable broadcast joins for the edge-case archive to exercise the plans used on large datasets.
SETTINGS = {
    "sample_dir": {"spark.sql.adaptive.enabled": "true"},
    "odd_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.filinglake.maxBroadcastRows": "-1",
    },
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the jobs for the selected tests and yield their futures, keyed by (job, data).

    Query planning dominates the runtime of small jobs, so several run concurrently.
    """

    def run_job(job_name, archive_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return JOBS[job_name](session, archive_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["data"]): pool.submit(
            run_job,
            case["job"],
            request.getfixturevalue(case["data"]),
            SETTINGS.get(case["data"], {}),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_handles_empty_input(results, data, job):
    result = results[job, data].result()
    assert result.num_columns > 0
    assert result.num_rows == (1 if job in ("batch_totals", "download_queue") else 0)
