"""Compare each job that has an exact expected result with its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.brute_force import BruteForce
from tests.support import assert_same_rows, run_sql
from trolleyline.cli import discover_jobs
from trolleyline.plans import statements

JOBS = discover_jobs()
SQL_JOBS = sorted(JOBS.keys() & statements.names())
BRUTE_FORCE_JOBS = sorted(name for name in JOBS if hasattr(BruteForce, name))

brute_force = cache(BruteForce)


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Yield a result lookup by job and data directory. Selected jobs run concurrently, as they mostly idle on small tables."""

    def run_job(name, input_dir):
        return JOBS[name](spark, input_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = sorted(
        (request.getfixturevalue(case.get("data_dir", "empty_dir")), case["name"])
        for case in selected_params
    )
    pool = ThreadPoolExecutor(4)
    futures = {
        (name, input_dir): pool.submit(run_job, name, input_dir)
        for input_dir, name in cases
    }
    yield lambda name, input_dir: futures.pop((name, input_dir)).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_reference(result_of, data_dir, name):
    result = result_of(name, data_dir)
    expected = run_sql(data_dir, statements.build_sql_statement(name))
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", BRUTE_FORCE_JOBS)
def test_job_matches_brute_force_reference(result_of, data_dir, name):
    expected = list(getattr(brute_force(data_dir), name)())
    assert expected
    assert_same_rows(result_of(name, data_dir), expected)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_preserves_columns_on_empty_input(result_of, empty_dir, name):
    result = result_of(name, empty_dir)
    assert result.column_names
    assert_same_rows(
        result, [("brand", "Gianni's")] if name == "facet_dictionary_build" else []
    )
