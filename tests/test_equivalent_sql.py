"""Test that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortscope.plans.catalog import load_reference_sql, get_queries
from tests.helpers import assert_matches_sql

QUERIES = get_queries()
SQL = load_reference_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, folder): pool.submit(compare, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


def test_every_sql_file_has_matching_query():
    assert set(SQL) <= set(QUERIES)
