"""Tests that each query matches its reference SQL, where available, and handles empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barwright.queries.catalog import get_all_queries, get_reference_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a result future for each selected test case, keyed by query name and dataset.

    Queries run concurrently because no single query saturates the available cores.
    """

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, tables, name):
    expected = run_sql(request.getfixturevalue(tables), get_reference_sql(name))
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    results, tables, name
):
    assert len(results[name, tables].result()) == 0
