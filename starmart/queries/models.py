"""Queries that build views, dimensions, facts and marts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.functions.money import discount_pct
from starmart.jobs import build
from starmart.jobs.attempts import run_each_table
from starmart.operators.calendar import (
    build_calendar,
    build_date_spine,
    derive_date_attributes,
)
from starmart.operators.frames import union_with_label
from starmart.operators.joins import lookup_join
from starmart.operators.snapshots import get_oldest_snapshot
from starmart.plans import shop
from starmart.plans.sales import union_revenue_lines, wide_sales
from starmart.quality.profiles import count_nulls
from starmart.queries.workspace import (
    FIRST_RUN,
    create_scratch_warehouse,
    create_staged_warehouse,
)
from starmart.reports.revenue import total_sold_by_product
from starmart.schemas import SALES, SALES_STAR, SHOP_STAR
from starmart.sources.exports import Exports, filter_by_commit_time
from starmart.storage.warehouse import Warehouse
from starmart.storage.writing import schema_to_nullable_ddl


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the category mart: order line count, gross revenue and average discount."""
    exports = Exports(spark, folder)
    mart = shop.build_category_mart(
        exports.latest("shop_orders"), exports.latest("shop_products")
    )
    return create_scratch_warehouse(spark).store("models", build.CATEGORY_MART, mart)


def shop_build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shop star schema from the latest snapshots and return the order fact table."""
    return _build_shop_warehouse(spark, folder).read("models", "fct_orders")


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shop star schema and return the row count of each materialized model."""
    warehouse = _build_shop_warehouse(spark, folder)
    model_names = [*map(SHOP_STAR.core_name, SHOP_STAR.tables), build.CATEGORY_MART]
    row_count = F.count("*").alias("row_count")
    counts = {
        name: warehouse.read("models", name).agg(row_count) for name in model_names
    }
    return union_with_label(counts, "model")


def sales_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view over each staged sales table and return row and null counts per column."""
    warehouse = _stage_in_place(Exports(spark, folder), SALES_STAR.tables)
    views = build.publish_staging_views(SALES_STAR, warehouse)
    return union_with_label(
        {f"stg_{name}": count_nulls(view) for name, view in views.items()}, "view_name"
    )


def channel_slice_view(spark: SparkSession, folder: str) -> DataFrame:
    """Read Web Shop sales through a view published before the last batch was loaded."""
    warehouse = create_scratch_warehouse(spark)
    exports = Exports(spark, folder)
    sales = exports["sales_facts"]
    fact_table = warehouse.table("core", "fct_sales")
    warehouse.store("core", "dim_channels", exports["sales_channels"])
    fact_table.append(
        filter_by_commit_time(sales, before=FIRST_RUN).select(*SALES.names)
    )
    build.publish_channel_view(warehouse, "web_shop_sales", "Web Shop")
    fact_table.append(
        filter_by_commit_time(sales, since=FIRST_RUN).select(*SALES.names)
    )
    return warehouse.read_view("models", "web_shop_sales")


def warehouse_reopen(spark: SparkSession, folder: str) -> DataFrame:
    """Reopen the warehouse, stage newer snapshots, and return one model as a table and a view."""
    exports = Exports(spark, folder)
    table_names = ("orders", "products")
    oldest_snapshots = {
        name: get_oldest_snapshot(exports[f"shop_{name}"]) for name in table_names
    }
    warehouse = create_staged_warehouse(spark, oldest_snapshots)
    for name in table_names:
        build.publish_staging_view(SHOP_STAR, warehouse, name)
    warehouse.store(
        "models",
        "category_table",
        build.publish_category_view(warehouse, "category_view"),
    )
    warehouse.close()

    reopened = Warehouse.open(spark, warehouse.root, warehouse.name)
    run_each_table(
        spark,
        table_names,
        lambda name: reopened.store("staging", name, exports.latest(f"shop_{name}")),
    )
    qualified_names = {
        kind: reopened.qualified("models", f"category_{kind}")
        for kind in ("table", "view")
    }
    return union_with_label(
        {kind: spark.table(name) for kind, name in qualified_names.items()},
        "model_kind",
    )


def sales_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize sales denormalized with channel, product, calendar and customer attributes."""
    exports = Exports(spark, folder)
    denormalized_sales = wide_sales(exports["sales_facts"], exports.sales_dimensions())
    return create_scratch_warehouse(spark).store(
        "models", "wide_sales", denormalized_sales
    )


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize revenue per product name, rebuild it with newer sales, and return the result."""
    warehouse = create_scratch_warehouse(spark)
    exports = Exports(spark, folder)
    for run_time in (FIRST_RUN, None):
        sales = filter_by_commit_time(exports["sales_facts"], before=run_time)
        warehouse.store(
            "models",
            "product_revenue",
            total_sold_by_product(sales, exports["sales_products"]),
        )
    return warehouse.read("models", "product_revenue")


def materialize_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two sales batches and return the staging view, which shows only the second."""
    sales = Exports(spark, folder)["sales_facts"]
    warehouse = create_staged_warehouse(
        spark, {"sales": filter_by_commit_time(sales, before=FIRST_RUN)}
    )
    build.publish_staging_view(SALES_STAR, warehouse, "sales")
    warehouse.store("staging", "sales", filter_by_commit_time(sales, since=FIRST_RUN))
    return warehouse.read_view("models", "stg_sales")


def stg_shop_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view of the shop's latest product snapshot."""
    return _publish_shop_view(Exports(spark, folder), "products")


def stg_shop_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view of the shop's latest user snapshot."""
    return _publish_shop_view(Exports(spark, folder), "users")


def stg_shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view of the shop's latest order snapshot."""
    return _publish_shop_view(Exports(spark, folder), "orders")


def stg_sales_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view of the sales database's products."""
    return _publish_sales_view(Exports(spark, folder), "products")


def stg_sales_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view of the sales database's customers."""
    return _publish_sales_view(Exports(spark, folder), "customers")


def stg_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales staging view, which omits the commit timestamp."""
    return _publish_sales_view(Exports(spark, folder), "sales")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shop's product dimension."""
    return shop.build_product_dimension(Exports(spark, folder).latest("shop_products"))


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shop's user dimension."""
    return shop.build_user_dimension(Exports(spark, folder).latest("shop_users"))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Build a date spine from the earliest to the latest order date across all snapshots."""
    return build_date_spine(Exports(spark, folder)["shop_orders"], "order_date").toDF(
        "date"
    )


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Build a date dimension that covers exactly the range of order dates."""
    return derive_date_attributes(date_spine(spark, folder))


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact table from the latest snapshot, with shop calendar date keys."""
    return shop.build_order_fact(
        Exports(spark, folder).latest("shop_orders"), build_calendar(spark)
    )


def date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Derive YYYYMMDD keys for order lines in all snapshots, even those outside the calendar."""
    orders = Exports(spark, folder)["shop_orders"]
    return orders.select(
        "cart_id", "order_date", dates.date_key("order_date").alias("date_id")
    )


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the order day, month, year and quarter for order lines in all snapshots."""
    orders = Exports(spark, folder)["shop_orders"]
    return orders.select("cart_id", "order_date", *dates.date_parts("order_date"))


def line_discount_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Add the discount percentage to order lines in all snapshots."""
    orders = Exports(spark, folder)["shop_orders"]
    return orders.withColumn("discount_pct", discount_pct("discounted_total", "total"))


def join_orders_products(spark: SparkSession, folder: str) -> DataFrame:
    """Join the order fact table to product categories, as input to the category mart."""
    categories = dim_products(spark, folder).select("product_id", "category")
    return lookup_join(fct_orders(spark, folder), categories, "product_id")


def join_sales_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Join sales to channel descriptions, as input to the channel reports."""
    return _join_sales_dimension(Exports(spark, folder), "dim_channels")


def join_sales_products(spark: SparkSession, folder: str) -> DataFrame:
    """Join sales to product names and categories, as input to the product reports."""
    return _join_sales_dimension(Exports(spark, folder), "dim_products")


def join_sales_times(spark: SparkSession, folder: str) -> DataFrame:
    """Join sales to calendar years, as input to the yearly report."""
    return _join_sales_dimension(Exports(spark, folder), "dim_times")


def filter_equals(
    spark: SparkSession, folder: str, channel_class: str = "Online"
) -> DataFrame:
    """Filter sales to one channel class, excluding those with a null or unknown class."""
    exports = Exports(spark, folder)
    channels = exports["sales_channels"].filter(F.col("channel_class") == channel_class)
    return lookup_join(exports["sales_facts"], channels, "channel_id", "left_semi")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Union the sales with the shop's latest order lines, keeping duplicates."""
    exports = Exports(spark, folder)
    return union_revenue_lines(exports["sales_facts"], exports.latest("shop_orders"))


def _build_shop_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    exports = Exports(spark, folder)
    staged = {
        name: exports.latest(f"shop_{name}") for name in ("products", "users", "orders")
    }
    warehouse = create_staged_warehouse(
        spark, {**staged, "dates": build_calendar(spark)}
    )
    build.build_shop_star(warehouse)
    return warehouse


def _publish_shop_view(exports: Exports, table: str) -> DataFrame:
    warehouse = create_staged_warehouse(
        exports.spark, {table: exports.latest(f"shop_{table}")}
    )
    return build.publish_staging_view(SHOP_STAR, warehouse, table)


def _publish_sales_view(exports: Exports, table: str) -> DataFrame:
    return build.publish_staging_view(
        SALES_STAR, _stage_in_place(exports, [table]), table
    )


def _stage_in_place(exports: Exports, tables: Iterable[str]) -> Warehouse:
    """Create a scratch warehouse whose staging tables point at the exported sales files."""
    warehouse = create_scratch_warehouse(exports.spark)
    for table in tables:
        export_name = "sales_facts" if table == SALES_STAR.fact else f"sales_{table}"
        schema_ddl = schema_to_nullable_ddl(exports.as_stored(export_name).schema)
        warehouse.table("staging", table).point_at(
            exports.path(export_name), schema_ddl
        )
    return warehouse


def _join_sales_dimension(exports: Exports, dimension: str) -> DataFrame:
    return wide_sales(
        exports["sales_facts"], {dimension: exports.sales_dimensions()[dimension]}
    )
