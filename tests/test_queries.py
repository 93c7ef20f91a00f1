"""Tests that compare each query's output with its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from chatsieve import sql
from chatsieve.catalog import QUERIES
from tests.helpers import assert_rows_match_sql, rows

QUERIES_WITH_SQL = sorted(set(QUERIES) & set(sql.names()))


@pytest.fixture(scope="module")
def folders(odd_tables, small_tables, empty_tables):
    return {"odd": odd_tables, "small": small_tables, "empty": empty_tables}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a ``(dtypes, rows)`` future per selected case. Small jobs mostly wait, so run them concurrently."""

    def run_query(name, tables):
        result_df = QUERIES[name](spark, folders[tables])
        return result_df.dtypes, rows(result_df)

    selected_items = (
        item for item in request.session.items if item.parent is request.node
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "small"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    dtypes, actual_rows = results[name, tables].result()
    assert_rows_match_sql(
        dtypes, actual_rows, sql.load_statement(name), folders[tables]
    )
    assert actual_rows or tables == "small"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_over_empty_tables_is_empty(results, name, tables):
    _, actual_rows = results[name, tables].result()
    assert actual_rows == []
