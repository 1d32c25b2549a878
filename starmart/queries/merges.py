"""Queries that track changes: change feeds, upserts, history tables and incremental marts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs import merge
from starmart.operators.calendar import today
from starmart.operators.snapshots import (
    build_change_feed,
    list_snapshot_dates,
    get_snapshot,
)
from starmart.plans.sales import build_monthly_product_mart
from starmart.plans.shop import PRODUCT_COLUMNS
from starmart.queries.workspace import split_sales_by_run, create_scratch_warehouse
from starmart.reports.orders import with_catalog_price
from starmart.schemas import SHOP_PRODUCTS
from starmart.sources.exports import Exports


def product_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products added, removed or changed in each snapshot, with the changed columns."""
    key, *attributes = SHOP_PRODUCTS.names
    return build_change_feed(Exports(spark, folder)["shop_products"], key, attributes)


def product_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the product snapshots into one row per product, marking removed products inactive."""
    dimension = create_scratch_warehouse(spark).table("core", "dim_products")
    for snapshot_date, snapshot in _iter_snapshots(
        Exports(spark, folder)["shop_products"]
    ):
        merge.merge_products(dimension, snapshot, snapshot_date)
    return dimension.read().select(
        *PRODUCT_COLUMNS, "first_seen", "last_seen", "is_active"
    )


def user_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the user snapshots into an SCD Type 2 address history."""
    history = create_scratch_warehouse(spark).table("core", "dim_user_addresses")
    for snapshot_date, snapshot in _iter_snapshots(
        Exports(spark, folder)["shop_users"]
    ):
        merge.merge_addresses(history, snapshot, snapshot_date)
    scd_columns = ["valid_from", "valid_to", "version_no", "is_current"]
    return history.read().select("user_id", *scd_columns, "city", "state", "country")


def orders_cart_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order snapshots by cart, applying updates and flagging removed carts."""
    warehouse = create_scratch_warehouse(spark)
    fact_table = warehouse.table("core", "fct_orders")
    audit_table = warehouse.table("audit", "stray_lines")
    for snapshot_date, snapshot in _iter_snapshots(
        Exports(spark, folder)["shop_orders"]
    ):
        merge.merge_carts(fact_table, audit_table, snapshot, snapshot_date)
    return fact_table.read()


def orders_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with the catalog price as of the order date and the price difference."""
    exports = Exports(spark, folder)
    order_lines = exports.latest("shop_orders").select(
        "cart_id", "product_id", "order_date", "price"
    )
    return with_catalog_price(order_lines, exports["shop_products"])


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly product mart after merging three sales batches and replaying the last."""
    mart = create_scratch_warehouse(spark).table(
        "models", "mart_monthly_product_revenue"
    )
    batches = list(
        enumerate(split_sales_by_run(Exports(spark, folder)["sales_facts"]), 1)
    )
    for batch_number, sales in [*batches, batches[-1]]:
        merge.refresh_product_mart(mart, sales, batch_number)
    return build_monthly_product_mart(mart.read())


def inferred_customer_members(spark: SparkSession, folder: str) -> DataFrame:
    """Add inferred members for unknown customer ids and return each customer's sales summary."""
    exports = Exports(spark, folder)
    sales = exports["sales_facts"]
    dimension = create_scratch_warehouse(spark).table("core", "dim_customers")
    dimension.append(exports["sales_customers"].withColumn("is_inferred", F.lit(False)))
    merge.add_inferred_members(dimension, sales, "cust_id")

    customers = dimension.read().select(
        "cust_id", "is_inferred", "cust_last_name", "country_id"
    )
    sales_summary = sales.groupBy("cust_id").agg(
        F.count("*").alias("sale_rows"), F.min("time_id").alias("first_sale")
    )
    return customers.join(sales_summary, "cust_id", "left").fillna({"sale_rows": 0})


def _iter_snapshots(snapshots: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each snapshot's date and rows, or one empty snapshot if there are none."""
    return (
        (day, get_snapshot(snapshots, day))
        for day in list_snapshot_dates(snapshots) or [today()]
    )
