"""Compare each query that has reference SQL with the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from farehouse.catalog import get_all_queries, get_all_sql
from tests.compare import assert_matches_sql

QUERIES = get_all_queries()
SQL = get_all_sql()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each is too small to use all cores."""

    @inheritable_thread_target(spark)
    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data_fixture): pool.submit(
            compare, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_all_reference_sql_has_matching_query():
    assert set(SQL) <= set(QUERIES)
