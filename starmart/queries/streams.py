"""Queries that backfill a streaming job from a table and return its stored output.

Each table is replayed in three micro-batches, and the job is stopped and restarted between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.operators.snapshots import SNAPSHOT_DATE_COLUMN
from starmart.plans.shop import finalize_category_mart
from starmart.quality.rules import SALE_RULES
from starmart.queries.workspace import (
    FIRST_RUN,
    SECOND_RUN,
    create_scratch_lake,
    create_scratch_warehouse,
)
from starmart.schemas import SHOP_USERS
from starmart.sources.exports import Exports
from starmart.streaming import sales, shop
from starmart.streaming.feeds import StreamJob, backfill

NUM_MICRO_BATCHES = 3


def stream_sales_to_lake(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Ingest a sales stream into the lake exactly once, flagging sales committed over 48 hours late."""
    table = create_scratch_lake(spark).table("sales", "sales")
    _feed_sales(
        Exports(spark, exports_dir), lambda stream: sales.land_sales(stream, table)
    )
    return table.read_rows()


def stream_daily_channel_revenue(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return daily revenue per channel, updating past days as late sales arrive."""
    tables = Exports(spark, exports_dir)
    report = create_scratch_warehouse(spark).table("models", "daily_channel_revenue")
    channels = tables["sales_channels"]
    _feed_sales(
        tables, lambda stream: sales.daily_channel_revenue(stream, channels, report)
    )
    return report.read()


def stream_daily_close(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return daily product totals, each published once after a one-week grace period."""
    warehouse = create_scratch_warehouse(spark)
    closed_days = warehouse.table("models", "closed_days")
    open_days = warehouse.table("core", "open_days")
    late_sales = warehouse.table("audit", "late_sales")
    tables = Exports(spark, exports_dir)
    _feed_sales(
        tables,
        lambda stream: sales.finalize_daily_totals(
            stream, closed_days, open_days, late_sales
        ),
    )
    return closed_days.read()


def stream_top_products(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the ten best-selling product names per four-week sliding window, starting each Monday."""
    tables = Exports(spark, exports_dir)
    warehouse = create_scratch_warehouse(spark)
    totals = warehouse.table("core", "weekly_totals")
    top_names = warehouse.table("models", "top_names")
    products = tables["sales_products"]
    _feed_sales(
        tables,
        lambda stream: sales.maintain_sliding_top_products(
            stream, products, totals, top_names
        ),
    )
    return top_names.read()


def stream_quality_monitor(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Count null and unknown keys in incoming sales per day, alerting above a 2% failure rate."""
    tables = Exports(spark, exports_dir)
    counts = create_scratch_warehouse(spark).table("audit", "daily_key_failures")
    dimensions = tables.sales_dimensions()
    _feed_sales(
        tables,
        lambda stream: sales.count_rule_failures(
            stream, SALE_RULES, dimensions, counts
        ),
    )
    return sales.with_alerts(counts.read())


def stream_customer_spells(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Sessionize each customer's activity, starting a new session after a gap of over 30 days."""
    sessions = sales.session_log(
        create_scratch_warehouse(spark).table("models", "customer_spells")
    )
    _feed_sales(
        Exports(spark, exports_dir),
        lambda stream: sales.customer_spells(stream, sessions),
    )
    return sessions.read()


def stream_cart_pages(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return cart count, line count and revenue per cart page, using its latest API response."""
    warehouse = create_scratch_warehouse(spark)
    pages = warehouse.table("core", "cart_pages")
    order_lines = warehouse.table("core", "fct_orders")
    quarantine = warehouse.table("audit", "unusable_responses")
    backfill(
        Exports(spark, exports_dir)["api_pages"],
        _out_of_order_batch_id("response_id"),
        lambda stream: shop.ingest_cart_pages(stream, pages, order_lines, quarantine),
    )
    return (
        shop.cart_page_log(pages)
        .read()
        .select(*shop.CART_PAGE_KEY, *shop.PAGE_MEASURES)
    )


def stream_category_mart(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the category mart for every snapshot, updated incrementally as order lines arrive."""
    tables = Exports(spark, exports_dir)
    category_sums = create_scratch_warehouse(spark).table("models", "category_sums")
    backfill(
        tables["shop_orders"],
        _out_of_order_batch_id("cart_id", "product_id"),
        lambda stream: shop.maintain_category_sums(
            stream, tables["shop_products"], category_sums
        ),
    )
    return finalize_category_mart(category_sums.read())


def stream_user_upsert(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Upsert users, keeping each user's latest snapshot row regardless of arrival order."""
    dim_users = create_scratch_warehouse(spark).table("core", "dim_users")
    backfill(
        Exports(spark, exports_dir)["shop_users"],
        _out_of_order_batch_id("user_id", SNAPSHOT_DATE_COLUMN),
        lambda stream: shop.upsert_users(stream, dim_users),
    )
    return (
        shop.user_log(dim_users).read().select(*SHOP_USERS.names, SNAPSHOT_DATE_COLUMN)
    )


def _feed_sales(tables: Exports, job: StreamJob) -> None:
    """Replay the sales through ``job`` in micro-batches ordered by commit time."""
    committed_at = F.col("committed_at")
    batch_id = (
        F.when(committed_at < time_literal(FIRST_RUN), 0)
        .when(committed_at < time_literal(SECOND_RUN), 1)
        .otherwise(2)
    )
    backfill(tables["sales_facts"], batch_id, job)


def _out_of_order_batch_id(*columns: str) -> Column:
    """Assign micro-batch ids by hashing ``columns``, to simulate out-of-order arrival."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_MICRO_BATCHES))
