"""Compare each query with its reference SQL, and smoke-test queries without SQL on edge-case and empty tables."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from skytally.queries.catalog import catalog
from skytally.queries.sql import render_statement, list_statement_names
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

QUERIES_WITHOUT_SQL = sorted(set(catalog()) - set(list_statement_names()))


@pytest.fixture(scope="module")
def results(request, spark):
    """Return a (columns, rows) future per selected case. Small queries leave most cores idle, so they run concurrently."""

    def run_query(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
        result = catalog()[query](spark.newSession(), data_dir)
        return result.columns, collect_sorted_rows(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return {
            (case["query"], case["data"]): pool.submit(
                run_query, case["query"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }


@pytest.mark.parametrize("query", list_statement_names())
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, query, data):
    columns, rows = results[query, data].result()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(data), render_statement(query)
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or data == "empty_dir"


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_query_without_sql_handles_edge_case_and_empty_input(results, query, data):
    _, rows = results[query, data].result()
    assert bool(rows) == (data == "awkward_dir")
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
