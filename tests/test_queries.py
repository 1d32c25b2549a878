"""Compare every query that has an exact expected result with its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.queries import available_queries, load_query_sql
from tests.support import assert_matches_sql, collect_rows, fetch_sql_rows

QUERIES = available_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_query_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, spread_spark, small_folder, odd_folder, empty_folder):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    inputs = {
        "sample": (spark, small_folder),
        "odd": (spread_spark, odd_folder),
        "empty": (spark, empty_folder),
    }

    def compare(name: str, dataset: str) -> None:
        session, folder = inputs[dataset]
        assert_matches_sql(QUERIES[name](session, folder), load_query_sql(name), folder)

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_all_reference_sql_returns_rows_for_edge_case_tables(odd_folder):
    assert [
        name
        for name in QUERIES_WITH_SQL
        if not fetch_sql_rows(load_query_sql(name), odd_folder)
    ] == []


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_folder, name
):
    assert collect_rows(QUERIES[name](spark, empty_folder)) == []


def test_compaction_preserves_rows_and_writes_one_file_per_month(spark, odd_folder):
    months_df = QUERIES["lake_compaction"](spark, odd_folder)
    sql = load_query_sql("parts/compacted_months")
    assert_matches_sql(months_df.drop("file_count"), sql, odd_folder)
    assert {month.file_count for month in months_df.collect()} == {1}
