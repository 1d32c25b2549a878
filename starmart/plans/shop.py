"""Shop star schema: three dimensions, the order fact table and the category mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import (
    sum_amounts,
    discount_pct,
    sum_subtotals,
    safe_divide,
)
from starmart.schemas import SHOP_DATES, SHOP_ORDERS, SHOP_USERS

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "brand",
    "price",
    "rating",
    "stock",
]
ORDER_FACT_COLUMNS = [
    "date_id" if name == "order_date" else name for name in SHOP_ORDERS.names
]


def build_product_dimension(
    products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    return products.select(*scope, *PRODUCT_COLUMNS)


def build_user_dimension(users: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return users.select(*scope, *SHOP_USERS.names)


def build_date_dimension(dates: DataFrame) -> DataFrame:
    return dates.select(*SHOP_DATES.names)


def build_order_fact(
    orders: DataFrame, dates: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return every order line with its ``date_id`` from the date dimension, null if unmatched."""
    date_keys = dates.select(F.col("date").alias("order_date"), "date_id")
    # The date dimension has one row per day, so it is safe to broadcast at any order volume.
    return orders.join(F.broadcast(date_keys), "order_date", "left").select(
        *scope, *ORDER_FACT_COLUMNS
    )


def category_sums(
    orders: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the category mart's partial aggregates, additive across batches of order lines.

    Each line counts once per matching product row, and unmatched lines are dropped. Both sides
    are pre-aggregated to avoid join skew from best sellers or duplicate product ids.
    """
    join_keys = [*scope, "product_id"]
    discount = discount_pct("discounted_total", "total")
    order_totals = orders.groupBy(*join_keys).agg(
        F.count("*").alias("total_orders"),
        sum_amounts("total").alias("total_revenue"),
        F.sum(discount).alias("discount_sum"),
        F.count(discount).alias("discount_count"),
    )
    product_counts = products.groupBy(*join_keys, "category").agg(
        F.count("*").alias("copies")
    )
    match_count = F.col("copies")
    return (
        order_totals.join(product_counts, join_keys)
        .groupBy(*scope, "category")
        .agg(
            F.sum(F.col("total_orders") * match_count).alias("total_orders"),
            sum_subtotals(F.col("total_revenue") * match_count).alias("total_revenue"),
            F.sum(F.col("discount_sum") * match_count).alias("discount_sum"),
            F.sum(F.col("discount_count") * match_count).alias("discount_count"),
        )
    )


def finalize_category_mart(sums: DataFrame) -> DataFrame:
    mean_discount = safe_divide("discount_sum", "discount_count")
    return sums.withColumn("avg_discount_pct", mean_discount).drop(
        "discount_sum", "discount_count"
    )


def build_category_mart(
    orders: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate order line count, pre-discount revenue and mean discount by category.

    The mean is unweighted and excludes lines with a zero total or a null amount.
    """
    return finalize_category_mart(category_sums(orders, products, scope))
