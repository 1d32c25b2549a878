"""Reports on the shop's order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import (
    sum_amounts,
    discount_pct,
    sum_subtotals,
    coalesce_zero,
    safe_divide,
)
from starmart.operators.frames import present
from starmart.operators.joins import as_of_join, lookup_join
from starmart.schemas import MONEY_TOTAL


def daily_orders(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Return ``order_lines`` and ``revenue`` for every calendar date, with 0 on days without orders."""
    daily = orders.groupBy(F.col("order_date").alias("date")).agg(
        F.count("*").alias("order_lines"), sum_amounts("total").alias("revenue")
    )
    return dates.join(daily, "date", "left").select(
        *dates.columns,
        F.coalesce("order_lines", F.lit(0)).alias("order_lines"),
        coalesce_zero("revenue").alias("revenue"),
    )


def cart_values(orders: DataFrame, users: DataFrame, dates: DataFrame) -> DataFrame:
    """Return cart count, gross and net revenue, and average cart value per country and quarter.

    Users are deduplicated by ``user_id``, keeping the maximum ``country`` value.
    """
    user_countries = users.groupBy("user_id").agg(F.max("country").alias("country"))
    # Safe to broadcast: the date dimension has one row per day regardless of order volume.
    quarters = F.broadcast(dates.select(F.col("date").alias("order_date"), "quarter"))
    carts = (
        orders.filter(present("cart_id", "total", "discounted_total"))
        .join(quarters, "order_date")
        .groupBy("user_id", "quarter", "cart_id")
        .agg(
            sum_amounts("total").alias("gross"),
            sum_amounts("discounted_total").alias("net"),
        )
    )
    return (
        lookup_join(carts, user_countries, "user_id", "left", skew_from=orders)
        .groupBy("country", "quarter")
        .agg(
            F.count_distinct("cart_id").alias("carts"),
            sum_subtotals("gross").alias("gross_revenue"),
            sum_subtotals("net").alias("net_revenue"),
        )
        .withColumn("avg_cart_value", safe_divide("net_revenue", "carts"))
        .withColumn(
            "weighted_discount_pct", discount_pct("net_revenue", "gross_revenue")
        )
    )


def with_catalog_price(orders: DataFrame, product_snapshots: DataFrame) -> DataFrame:
    """Add the catalog price as of each line's order date, and the ``price_gap`` relative to it."""
    prices = (
        product_snapshots.filter(F.col("price").isNotNull())
        .groupBy("product_id", F.col("snapshot_date").alias("catalog_date"))
        .agg(F.max("price").alias("catalog_price"))
    )
    enriched_orders = as_of_join(
        orders, prices, "product_id", "order_date", "catalog_date"
    )
    price_gap = F.col("price") - F.col("catalog_price")
    return enriched_orders.withColumn("price_gap", price_gap.cast(MONEY_TOTAL))
