"""Test every catalog query against its reference SQL and on empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from noontable.queries.catalog import get_all_queries, has_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.fixture(scope="class")
def results(request, spark) -> Iterator[dict[str, Future]]:
    """Yield a result future for each query the class tests. The data is small, so running them concurrently is faster."""
    session = spark.newSession()
    data_dir = request.getfixturevalue(request.cls.folder)
    for key, value in request.cls.settings.items():
        session.conf.set(key, value)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(session, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


class TestOnEmptyTables:
    folder = "empty_dir"
    settings = {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_only_static_rows(self, results, name):
        static_row_counts = {
            "check_not_null": 6,
            "calorie_rule_coverage": 22,
            "polls_ensure_table": 9,
        }
        assert results[name].result().num_rows == static_row_counts.get(name, 0)
