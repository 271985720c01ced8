"""Check that every job with a reference SQL file matches DuckDB's result for that SQL.

Each job runs twice: on the unmodified sample tables, and on the edge-case tables using the
large-data code paths (salted joins and sliced windows).
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from holdfast.cli import get_jobs
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    collect_dicts,
    run_sql,
    read_reference_sql,
    treated_as_large,
)

JOBS = {name: job for name, job in get_jobs().items() if read_reference_sql(job)}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@contextmanager
def running(request, spark, folder: str) -> Iterator[dict[str, Future]]:
    """Run the jobs for a class's selected tests concurrently, since a single job leaves cores idle."""

    def run_job(name: str) -> tuple[list[dict], str]:
        result_df = JOBS[name](spark, folder)
        return collect_dicts(result_df), get_physical_plan(result_df)

    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_job, name) for name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)


def assert_job_matches_sql(name: str, results: dict[str, Future], folder: str) -> None:
    rows, plan = results[name].result()
    assert_same_rows(rows, run_sql(read_reference_sql(JOBS[name]), folder))
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark):
        with running(request, spark, data_dir("sf0.001")) as futures:
            yield futures

    @pytest.mark.parametrize("name", JOBS)
    def test_job_matches_sql(self, name, results):
        assert_job_matches_sql(name, results, data_dir("sf0.001"))


class TestOnAwkwardTablesAsIfLarge:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward):
        with treated_as_large(spark), running(request, spark, awkward) as futures:
            yield futures

    @pytest.mark.parametrize("name", JOBS)
    def test_job_matches_sql(self, name, results, awkward):
        assert_job_matches_sql(name, results, awkward)
