"""Check that every job with an exact result matches its reference SQL definition.

Query planning dominates the runtime on inputs this small, so jobs run concurrently, each in its
own Spark session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hemicycle.cli import discover_commands
from hemicycle.definitions import list_sql_definitions
from tests.support import LARGE_DATA_CONF, assert_matches_definition

JOBS = discover_commands()
JOBS_WITH_SQL_DEFINITION = sorted(JOBS.keys() & list_sql_definitions())


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, odd, empty):
    """Submit comparisons for the selected tests up front and yield futures keyed by test case."""
    dataset_dirs = {"sample": sample, "odd": odd, "empty": empty}

    def compare_with_sql(dataset: str, job_name: str) -> int:
        session = spark.newSession()
        folder = dataset_dirs[dataset]
        if dataset == "odd":
            for key, value in LARGE_DATA_CONF.items():
                session.conf.set(key, value)
        return assert_matches_definition(
            JOBS[job_name](session, folder), job_name, folder
        )

    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_sql_definition(comparisons, tables, name):
    row_count = comparisons[tables, name].result()
    assert row_count > 0 or tables == "empty"
