"""Streaming jobs that crash in the middle of a batch, or get their rows in the worst order."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmart.jobs.load import load_table
from starmart.operators.frames import create_literal_df
from starmart.queries import available_queries, load_query_sql
from starmart.schemas import SALES_STAR, SHOP_ORDERS
from starmart.session import create_scratch_folder
from starmart.sources.exports import EXPORT_SCHEMAS, Exports
from starmart.storage.lake import LakeTable
from starmart.storage.warehouse import StoredTable
from starmart.streaming import feeds, sales, shop
from starmart.streaming.change_log import ChangeLog
from tests.support import (
    assert_matches_sql,
    assert_rows,
    with_read_counter,
    collect_rows,
    fetch_sql_rows,
    create_df,
)

NEW_YEAR = datetime(2024, 1, 1)
STREAMING_QUERIES = [
    query for name, query in available_queries().items() if name.startswith("stream_")
]


def feed_sales(spark, job, *deliveries: list[tuple[int, int]]) -> None:
    """Deliver sales that are given as days after New Year: of the sale, and of its commit."""
    rows = [
        (
            1,
            1,
            NEW_YEAR + timedelta(sold),
            number,
            1,
            Decimal(1),
            NEW_YEAR + timedelta(committed),
        )
        for number, delivery in enumerate(deliveries)
        for sold, committed in delivery
    ]
    table = create_literal_df(spark, rows, EXPORT_SCHEMAS["sales_facts"])
    feeds.backfill(table, F.col("channel_id"), job)


def rows_written(table: StoredTable) -> list[int]:
    return [version.rows_written for version in table.history()][::-1]


def feed_with_duplicates(rows, repeated, job) -> None:
    """Deliver all rows, and then some of them a second time."""
    inbox = create_scratch_folder(rows.sparkSession, "inbox").path
    for number, delivery in enumerate((rows, repeated)):
        delivery.write.parquet(f"{inbox}/{number}")
        feeds.catch_up(
            job(feeds.read_parquet_stream(rows.sparkSession, inbox, rows.schema))
        )


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_a_crash_after_each_write_of_a_batch_doubles_nothing(spark, odd_folder, query):
    catch_up, crashed = feeds.catch_up, set()

    def crashing_once(owner: type, method: str):
        write = getattr(owner, method)

        def write_then_crash(table, content, batch=None, *more, **notes):
            written = write(table, content, batch, *more, **notes)
            if batch == 1 and table.name not in crashed:
                crashed.add(table.name)
                raise OSError("power cut")
            return written

        return mock.patch.object(owner, method, write_then_crash)

    def restart_until_done(writer) -> None:
        try:
            catch_up(writer)
        except StreamingQueryException as error:
            assert "power cut" in str(error)
            restart_until_done(writer)

    with (
        crashing_once(StoredTable, "publish"),
        crashing_once(LakeTable, "land_micro_batch"),
        mock.patch.object(feeds, "catch_up", restart_until_done),
    ):
        result = query(spark, odd_folder)
    assert crashed
    assert_matches_sql(result, load_query_sql(query.__name__), odd_folder)


def test_stored_lines_are_those_of_each_pages_last_answer(spark, warehouse, odd_folder):
    pages, lines, aside = (
        warehouse.table("core", name) for name in ("pages", "lines", "aside")
    )
    responses = Exports(spark, odd_folder)["api_pages"]
    feeds.backfill(
        responses,
        F.col("response_id") % 2,
        lambda stream: shop.ingest_cart_pages(stream, pages, lines, aside),
    )
    log = shop.cart_line_log(lines, pages)
    names = ["store_id", "snapshot_date", *SHOP_ORDERS.names]
    assert_matches_sql(
        log.read().select(*names), load_query_sql("explode_cart_lines"), odd_folder
    )
    log.compact()
    assert_matches_sql(
        lines.read().select(*names), load_query_sql("explode_cart_lines"), odd_folder
    )

    errors = responses.filter("endpoint = 'carts' AND http_status <> 200")
    assert_rows(
        aside.read().filter("reason = 'http_error'").drop("reason"),
        collect_rows(errors),
    )


def test_a_late_sale_joins_two_spells_and_writes_one_row(spark, warehouse):
    spells = sales.session_log(warehouse.table("models", "spells"))
    early = [(70, 0), (130, 0), (161, 0)]
    bridge = [(100, 0)]
    feed_sales(
        spark, lambda stream: sales.customer_spells(stream, spells), early, bridge
    )
    alone = date(2024, 6, 10)
    expected = [(date(2024, 3, 11), date(2024, 5, 10), 3), (alone, alone, 1)]
    assert_rows(spells.read().select("first_day", "last_day", "sale_rows"), expected)
    assert rows_written(spells.table) == [3, 1]


def test_a_closed_day_never_changes(spark, warehouse):
    closed, still_open, aside = (
        warehouse.table("core", name) for name in ("done", "open", "late")
    )
    deliveries = [(0, 0), (0, 7)], [(0, 8), (1, 8)], [(0, 3)]
    feed_sales(
        spark,
        lambda stream: sales.finalize_daily_totals(stream, closed, still_open, aside),
        *deliveries,
    )
    assert_rows(closed.read(), [(date(2024, 1, 1), 1, 2, 2)])
    assert_rows(still_open.read(), [(date(2024, 1, 2), 1, 1, 1)])
    assert_rows(aside.read().select(F.day("committed_at")), [(9,), (4,)])


def test_closing_days_takes_no_scan_of_its_own_for_the_clock(spark, warehouse):
    tables = [warehouse.table("core", name) for name in ("done", "open", "late")]
    reads = spark.sparkContext.accumulator(0)
    deliveries = [(0, 0), (1, 1)], [(8, 8)]
    feed_sales(
        spark,
        lambda stream: sales.finalize_daily_totals(
            with_read_counter(stream, reads), *tables
        ),
        *deliveries,
    )
    assert_rows(tables[0].read(), [(date(2024, 1, 1), 1, 1, 1)])
    assert reads.value == 2 * sum(map(len, deliveries))


def test_the_filter_for_open_days_reaches_the_scan(spark, warehouse, capsys):
    closed, still_open, aside = (
        warehouse.table("core", name) for name in ("done", "open", "late")
    )
    delivery = [(0, 0), (1, 8)]
    with mock.patch.object(still_open, "replace", wraps=still_open.replace) as write:
        feed_sales(
            spark,
            lambda stream: sales.finalize_daily_totals(
                stream, closed, still_open, aside
            ),
            delivery,
        )
    assert_rows(still_open.read(), [(date(2024, 1, 2), 1, 1, 1)])
    write.call_args.args[0].explain("formatted")
    assert "GreaterThanOrEqual(sale_date,2024-01-02)" in capsys.readouterr().out


def test_an_undated_sale_closes_a_day_of_null_and_repeated_sales(spark, warehouse):
    closed, still_open, aside = (
        warehouse.table("core", name) for name in ("done", "open", "late")
    )
    blank = (None, None, NEW_YEAR, 0, None, None, NEW_YEAR)
    undated = (1, 1, None, 1, 1, Decimal(1), NEW_YEAR + timedelta(8))
    feeds.backfill(
        create_literal_df(
            spark, [blank, blank, undated], EXPORT_SCHEMAS["sales_facts"]
        ),
        F.col("channel_id"),
        lambda stream: sales.finalize_daily_totals(stream, closed, still_open, aside),
    )
    assert_rows(closed.read(), [(date(2024, 1, 1), None, 2, None)])
    assert_rows(still_open.read(), [])
    assert_rows(aside.read().drop("sale_date"), [undated])


def test_one_more_user_row_writes_one_row(spark, warehouse, small_folder):
    users = Exports(spark, small_folder)["shop_users"]
    table = warehouse.table("core", "users")
    feed_with_duplicates(
        users, users.dropna().limit(1), lambda stream: shop.upsert_users(stream, table)
    )
    assert rows_written(table) == [shop.user_log(table).read().count(), 1]


def test_one_more_cart_page_writes_only_its_own_lines(spark, warehouse, small_folder):
    pages, lines, aside = (
        warehouse.table("core", name) for name in ("pages", "lines", "aside")
    )
    responses = Exports(spark, small_folder)["api_pages"]
    summaries = fetch_sql_rows(load_query_sql("stream_cart_pages"), small_folder)
    line_count, response_id = min((row[6], row[3]) for row in summaries if row[6])
    feed_with_duplicates(
        responses,
        responses.filter(F.col("response_id") == response_id),
        lambda stream: shop.ingest_cart_pages(stream, pages, lines, aside),
    )
    assert (rows_written(pages)[1:], rows_written(lines)[1:]) == ([1], [line_count])
    assert shop.cart_line_log(lines, pages).read().count() == sum(
        row[6] for row in summaries
    )


def test_one_late_sale_rewrites_its_week_and_ranks_its_windows(spark, warehouse):
    weekly = warehouse.table("core", "weekly")
    leaders = warehouse.table("models", "leaders")
    products = create_df(spark, [(1, "pen")], "prod_id long, prod_name string")
    with mock.patch.object(
        sales, "best_of_windows", wraps=sales.best_of_windows
    ) as ranking:
        feed_sales(
            spark,
            lambda stream: sales.maintain_sliding_top_products(
                stream, products, weekly, leaders
            ),
            [(7 * week, 0) for week in range(30)],
            [(70, 300)],
        )
    assert rows_written(weekly) == [30, 1]
    assert ranking.call_args.args[0].count() == 7
    totals = leaders.read().groupBy("total_sold").count()
    assert_rows(totals, [(1, 2), (2, 2), (3, 2), (4, 23), (5, 4)])


def test_a_log_is_compacted_when_it_has_grown_fourfold(spark, warehouse):
    log = ChangeLog(warehouse.table("core", "log"), lambda rows: rows.distinct())
    for batch in (0, 1, 2, 3, 4, 4, 5):
        log.add(spark.range(2), batch)
    assert [version.table_rows for version in log.table.history()] == [
        4,
        2,
        10,
        8,
        6,
        4,
        2,
    ]
    assert_rows(log.read(), [(0,), (1,)])


def test_streamed_sales_are_deltas_like_any_other(spark, lake, warehouse):
    table = lake.table("sales", "sales")
    feed_sales(
        spark,
        lambda stream: sales.land_sales(stream, table),
        [(0, 0)],
        [(1, 1), (40, 40)],
    )
    table.compact("time_id")
    assert (table.bookmark(), table.read_rows().count()) == (
        NEW_YEAR + timedelta(40),
        3,
    )
    assert load_table(SALES_STAR, "sales", lake, warehouse).table_rows == 3
