"""Models built on the sales star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.money import sum_amounts, safe_divide
from starmart.operators.joins import lookup_join
from starmart.schemas import SALES

# Wide table joins: dimension name -> (join key, attribute columns, join type).
_WIDE_JOINS = {
    "dim_channels": ("channel_id", ["channel_desc"], "inner"),
    "dim_products": ("prod_id", ["prod_name", "prod_category"], "inner"),
    "dim_times": ("time_id", ["calendar_year"], "inner"),
    "dim_customers": ("cust_id", ["cust_city", "country_id"], "left"),
}


def wide_sales(sales: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize sales with reporting attributes from the given dimensions.

    Sales without a matching channel, product or date are dropped. Anonymous sales are kept with
    null customer attributes.
    """
    wide_df = sales.select(*SALES.names)
    for name, (key, attributes, how) in _WIDE_JOINS.items():
        if name in dimensions:
            dimension_df = dimensions[name].select(key, *attributes)
            wide_df = lookup_join(wide_df, dimension_df, key, how, skew_from=sales)
    return wide_df


def aggregate_monthly_product_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales by month and product. The measures are additive across batches."""
    return sales.groupBy(month_start("time_id").alias("sale_month"), "prod_id").agg(
        F.count("*").alias("sale_rows"),
        sum_amounts("amount_sold").alias("total_sold"),
        F.count("amount_sold").alias("priced_rows"),
    )


def build_monthly_product_mart(monthly_totals: DataFrame) -> DataFrame:
    avg_amount = safe_divide("total_sold", "priced_rows").alias("avg_amount")
    return monthly_totals.select(
        "sale_month", "prod_id", "sale_rows", "total_sold", avg_amount
    )


def union_revenue_lines(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Union sales and shop facts into ``source_name``, ``day``, ``units`` and paid ``revenue``."""
    sales_lines = sales.select(
        F.lit("sales"), F.to_date("time_id"), "quantity_sold", "amount_sold"
    )
    shop_lines = orders.select(
        F.lit("shop"), "order_date", "quantity", "discounted_total"
    )
    return sales_lines.union(shop_lines).toDF("source_name", "day", "units", "revenue")


def purchases(sales: DataFrame) -> DataFrame:
    """Return sales with a customer, a date and a positive amount, adding a ``day`` column."""
    is_purchase = (
        F.col("cust_id").isNotNull()
        & F.col("time_id").isNotNull()
        & (F.col("amount_sold") > 0)
    )
    return sales.filter(is_purchase).withColumn("day", F.to_date("time_id"))
