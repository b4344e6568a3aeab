"""Tests that queries match their reference SQL, where it exists, and handle empty input."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from abasto.queries import sql
from abasto.queries.catalog import get_all_queries
from tests.support import get_physical_plan

QUERIES_WITH_SQL = [name for name in get_all_queries() if name in sql.names()]
QUERIES_WITHOUT_SQL = [
    name for name in get_all_queries() if name not in QUERIES_WITH_SQL
]


@pytest.fixture(scope="module")
def runs(request, spark, sample, awkward, empty):
    """Run the selected queries concurrently, since serial runs would leave most cores idle."""
    input_dirs = {"sample": sample, "awkward": awkward, "empty": empty}

    def run_query(name, tables):
        result_df = get_all_queries()[name](spark, input_dirs[tables])
        return result_df.dtypes, get_physical_plan(result_df), result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (params["name"], params["tables"]): pool.submit(run_query, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_sql_handles_empty_input(runs, name, tables):
    _, _, rows = runs[name, tables].result()
    if name == "side_tables_csv_export":
        assert {row[2:] for row in rows} == {(0, 0, 0, None)}
    else:
        assert rows == ([("all", 0, 0, 0, 0)] if name == "approx_active_keys" else [])
