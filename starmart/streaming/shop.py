"""Streaming jobs for API responses, order lines and users, all independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.money import sum_amounts, coalesce_zero
from starmart.jobs.merge import merge_running_totals
from starmart.operators.ranking import max_row_per_key
from starmart.operators.snapshots import SNAPSHOT_DATE_COLUMN
from starmart.plans.shop import category_sums
from starmart.session import materialized
from starmart.sources import records
from starmart.sources.pages import HTTP_OK, is_usable_response, parse_responses
from starmart.storage.warehouse import StoredTable
from starmart.streaming.change_log import ChangeLog
from starmart.streaming.feeds import for_each_batch

# Deduplication keeps the row that sorts highest by these columns for each user.
USER_DEDUP_ORDER = [
    SNAPSHOT_DATE_COLUMN,
    "country",
    "state",
    "city",
    "last_name",
    "first_name",
    "age",
    "gender",
]

CART_PAGE_KEY = ["store_id", SNAPSHOT_DATE_COLUMN, "page_skip"]
PAGE_MEASURES = ["response_id", "valid_carts", "invalid_carts", "line_count", "revenue"]


def cart_page_log(pages_table: StoredTable) -> ChangeLog:
    """Return a change log that resolves to the summary with the highest response ID per page."""
    return ChangeLog(
        pages_table,
        lambda df: max_row_per_key(df, CART_PAGE_KEY, [*PAGE_MEASURES, "batch"]),
    )


def cart_line_log(lines_table: StoredTable, pages_table: StoredTable) -> ChangeLog:
    """Return a change log that resolves to the order lines of each page's current response."""

    def filter_current_lines(df: DataFrame) -> DataFrame:
        return df.join(
            cart_page_log(pages_table).read(), ["response_id", "batch"], "left_semi"
        )

    return ChangeLog(lines_table, filter_current_lines)


def ingest_cart_pages(
    responses: DataFrame,
    pages_table: StoredTable,
    lines_table: StoredTable,
    quarantine_table: StoredTable,
) -> DataStreamWriter:
    """Maintain each cart page's summary and order lines from its highest-ID usable response.

    Read the results through :func:`cart_page_log` and :func:`cart_line_log`. Unusable responses
    and those from other endpoints go to ``quarantine_table`` with a ``reason``.
    """

    def append_carts(carts_df: DataFrame, batch: int) -> None:
        # The batch ID distinguishes duplicate deliveries of the same response.
        batch_metadata = {"batch": F.lit(batch).cast("long")}
        lines_df = records.order_lines(carts_df, keep=[*CART_PAGE_KEY, "response_id"])
        cart_page_log(pages_table).add(
            _summarize_carts(carts_df).withColumns(batch_metadata), batch
        )
        cart_line_log(lines_table, pages_table).add(
            lines_df.withColumns(batch_metadata), batch
        )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        if lines_table.has_applied(batch):
            return
        is_cart_page = F.col("endpoint") == "carts"
        non_cart_df = batch_df.filter(~is_cart_page).withColumn(
            "reason", F.lit("other_endpoint")
        )
        decoded_df = records.decode_records(
            _validate_responses(batch_df.filter(is_cart_page)), "carts"
        )
        with materialized(decoded_df, "carts") as carts_df:
            unusable_df = carts_df.filter(~is_usable_response()).select(
                *non_cart_df.columns
            )
            quarantine_table.append(unusable_df.unionByName(non_cart_df), batch)
            append_carts(carts_df.filter(is_usable_response()), batch)

    return for_each_batch(responses, pages_table, process_batch)


def _validate_responses(responses: DataFrame) -> DataFrame:
    """Parse responses, keeping the body and setting a ``reason`` only for unusable ones."""
    reason = F.when(F.col("http_status") != HTTP_OK, "http_error").when(
        ~is_usable_response(), "no_records"
    )
    body = F.when(~is_usable_response(), F.col("body"))
    return parse_responses(responses).withColumns({"reason": reason, "body": body})


def _summarize_carts(carts_df: DataFrame) -> DataFrame:
    """Count valid and invalid carts per response, and total the valid carts' lines and revenue."""
    items = F.posexplode_outer(
        F.when(records.is_valid_record(), F.col("record.products.total"))
    )
    is_first_cart_row = F.coalesce("place", F.lit(0)) == 0
    return (
        carts_df.select(
            *CART_PAGE_KEY, "response_id", "bad_fields", items.alias("place", "total")
        )
        .groupBy(*CART_PAGE_KEY, "response_id")
        .agg(
            F.count_if(is_first_cart_row & records.is_valid_record()).alias(
                "valid_carts"
            ),
            F.count_if(~records.is_valid_record()).alias("invalid_carts"),
            F.count("place").alias("line_count"),
            coalesce_zero(sum_amounts("total")).alias("revenue"),
        )
    )


def maintain_category_sums(
    orders: DataFrame, product_snapshots: DataFrame, totals_table: StoredTable
) -> DataStreamWriter:
    """Incrementally update the totals for each snapshot's category mart as order lines arrive."""

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        batch_totals_df = category_sums(
            batch_df, product_snapshots, scope=[SNAPSHOT_DATE_COLUMN]
        )
        merge_running_totals(
            totals_table, batch_totals_df, [SNAPSHOT_DATE_COLUMN, "category"], batch
        )

    return for_each_batch(orders, totals_table, process_batch)


def user_log(dimension: StoredTable) -> ChangeLog:
    """Return a change log that resolves to each user's row from their latest snapshot."""
    return ChangeLog(
        dimension, lambda df: max_row_per_key(df, ["user_id"], USER_DEDUP_ORDER)
    )


def upsert_users(users: DataFrame, dimension: StoredTable) -> DataStreamWriter:
    """Upsert users by ID, read through :func:`user_log`. Stale rows never overwrite newer ones."""
    change_log = user_log(dimension)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        change_log.add(
            change_log.resolve(batch_df.filter(F.col("user_id").isNotNull())), batch
        )

    return for_each_batch(users, dimension, process_batch)
