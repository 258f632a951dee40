"""Compare each job that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from orderloom.registry import discover_jobs, get_reference_sql
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    run_checks_concurrently,
    settings,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}

SCENARIOS = {
    "small": ("small_data", {}),
    "odd": ("odd_data", {}),
    "empty": ("empty_data", {}),
    "odd_as_if_large": ("odd_data", LARGE_DATA_CONF),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def failures(spark, request):
    """Map each job selected in this test run to its comparison error, or None, for one scenario."""
    data_fixture, spark_conf = SCENARIOS[request.param]
    data = request.getfixturevalue(data_fixture)
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )

    def check_job(name: str) -> None:
        assert_matches_sql(JOBS_WITH_SQL[name](spark, data), JOBS_WITH_SQL[name], data)

    with settings(spark, spark_conf):
        return run_checks_concurrently(
            spark, check_job, [item.callspec.params["name"] for item in selected_items]
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(failures, name):
    if failures[name]:
        raise failures[name]
