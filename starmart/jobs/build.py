"""Build the models layer from staging. Models read their upstream models by catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.jobs.attempts import run_each_table
from starmart.operators.frames import get_existing_columns, require_columns
from starmart.plans import shop
from starmart.schemas import MONEY_TOTAL, SALES, SHOP_STAR, StarSchema
from starmart.storage.catalog import sql_string_literal
from starmart.storage.warehouse import Warehouse

CATEGORY_MART = "mart_revenue_by_category"


def publish_staging_view(
    star: StarSchema, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Publish ``stg_<table_name>``, a view that isolates models from new source columns."""
    staging_table = warehouse.table("staging", table_name)
    staged_df = staging_table.read()
    declared_columns = star.tables[table_name].names
    require_columns(staged_df, declared_columns, staging_table.name)
    select_list = (
        ", ".join([*get_existing_columns(staged_df, star.scope), *declared_columns])
        or "*"
    )
    return warehouse.publish_view(
        "models", f"stg_{table_name}", f"SELECT {select_list} FROM {staging_table.name}"
    )


def publish_staging_views(
    star: StarSchema, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Publish a staging view for each table in the star schema and return them by table name."""
    return run_each_table(
        warehouse.spark,
        star.tables,
        lambda table_name: publish_staging_view(star, warehouse, table_name),
    )


def build_shop_star(warehouse: Warehouse, star: StarSchema = SHOP_STAR) -> None:
    """Rebuild the staging views, the three dimensions, the order fact and the category mart."""
    views = publish_staging_views(star, warehouse)

    dates_df = shop.build_date_dimension(views["dates"])
    model_dfs = {
        "dim_products": shop.build_product_dimension(views["products"], star.scope),
        "dim_users": shop.build_user_dimension(views["users"], star.scope),
        "dim_dates": dates_df,
        "fct_orders": shop.build_order_fact(views["orders"], dates_df, star.scope),
    }
    stored_dfs = run_each_table(
        warehouse.spark,
        model_dfs,
        lambda name: warehouse.store("models", name, model_dfs[name]),
    )
    mart_df = shop.build_category_mart(
        stored_dfs["fct_orders"], stored_dfs["dim_products"], star.scope
    )
    warehouse.store("models", CATEGORY_MART, mart_df)


def publish_category_view(warehouse: Warehouse, view_name: str) -> DataFrame:
    """Publish a view of order line count and revenue per category over the current staging data."""
    # Pre-aggregate order lines by product so that best sellers do not skew the join.
    query = f"""
        SELECT category, sum(lines) AS total_orders,
               CAST(sum(revenue) AS {MONEY_TOTAL.simpleString()}) AS total_revenue
        FROM (
            SELECT product_id, count(*) AS lines, sum(total) AS revenue
            FROM {warehouse.qualified("models", "stg_orders")} GROUP BY product_id
        ) JOIN {warehouse.qualified("models", "stg_products")} USING (product_id)
        GROUP BY category
    """
    return warehouse.publish_view("models", view_name, query)


def publish_channel_view(
    warehouse: Warehouse, view_name: str, channel_desc: str
) -> DataFrame:
    """Publish a view of sales for current and future channels matching ``channel_desc`` exactly."""
    # Filter on the few matching ids to avoid shuffling the fact table by its most skewed key.
    query = f"""
        SELECT {", ".join(SALES.names)}
        FROM {warehouse.table("core", "fct_sales").name}
        WHERE array_contains((
            SELECT collect_set(channel_id) FROM {warehouse.table("core", "dim_channels").name}
            WHERE channel_desc = {sql_string_literal(channel_desc)}
        ), channel_id)
    """
    return warehouse.publish_view("models", view_name, query)
