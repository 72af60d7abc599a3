"""Check that every job with a reference SQL query matches DuckDB's result for that query on the same tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from ledgermill.cli import jobs
from tests.support import assert_matches_sql, get_sample_data_dir

REFERENCE_SQL_BY_JOB = {
    name: sql
    for name, job in jobs().items()
    if find_spec(f"{job.__module__}_sql")
    and (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), ""))
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Return a comparison future per job for one dataset. Jobs run concurrently, as they mostly wait on small tables."""
    input_dir = (
        get_sample_data_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )

    def assert_job_matches_sql(name: str) -> None:
        assert_matches_sql(
            jobs()[name](spark, input_dir), REFERENCE_SQL_BY_JOB[name], input_dir
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(assert_job_matches_sql, name)
            for name in REFERENCE_SQL_BY_JOB
        }


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
