"""Tests for catalog query results on realistic, edge-case and empty tables."""

import pytest

from marketframe.plans.catalog import QUERIES, reference_sql
from tests.support import submit_all, arrow_to_tuples

QUERIES_WITH_SQL = [name for name in QUERIES if reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not reference_sql(name)]


@pytest.fixture(scope="module", params=["small_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Submit the queries for the selected tests and return their futures by query name."""
    tests = [test for test in request.session.items if test.module is request.module]
    query_names = dict.fromkeys(
        test.callspec.params["name"] for test in reversed(tests)
    )
    return submit_all(
        lambda name: QUERIES[name](spark, data_dir).toArrow(), query_names
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_has_no_duplicate_rows(name, results):
    rows = arrow_to_tuples(results[name].result())
    assert len(set(map(repr, rows))) == len(rows)
