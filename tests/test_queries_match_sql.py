"""Tests that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, collect_records, run_sql, get_reference_sql
from wanderscore.catalog import QUERIES

CASES = [
    (name, dataset)
    for name, query in QUERIES.items()
    if get_reference_sql(query)
    for dataset in ("small_data", "awkward_data")
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""

    def run_query(name: str, folder: str) -> list[dict]:
        return collect_records(QUERIES[name](spark, folder))

    tests = (item for item in request.session.items if item.module is request.module)
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(run_query, name, request.getfixturevalue(dataset))
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_sql(request.getfixturevalue(data), get_reference_sql(QUERIES[name]))
    assert expected
    assert_same_rows(results[name, data].result(), expected)
