"""Market basket analysis. Each cart, regardless of size, is treated as a set of distinct products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators import networks
from starmart.operators.itemsets import find_frequent_itemsets, count_item_support
from starmart.operators.joins import lookup_join
from starmart.session import materialize


def cart_contents(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null cart and product pairs, as ``basket`` and ``item``."""
    basket_items = (
        orders.select("cart_id", "product_id")
        .toDF("basket", "item")
        .dropna()
        .distinct()
    )
    return materialize(basket_items, "cart_contents")


def pair_affinity(orders: DataFrame, min_carts: int = 3) -> DataFrame:
    """Return lift and confidence in both directions for product pairs in at least ``min_carts`` carts."""
    basket_items = cart_contents(orders)
    pairs = find_frequent_itemsets(basket_items, min_carts, max_size=2).select(
        F.col("items")[0].alias("product_a"),
        F.col("items")[1].alias("product_b"),
        F.col("baskets").alias("pair_carts"),
    )
    with_support = pairs
    for side in "ab":
        item_support = count_item_support(basket_items).toDF(
            f"product_{side}", f"carts_{side}"
        )
        with_support = lookup_join(
            with_support, item_support, f"product_{side}", skew_from=pairs
        )
    confidence = F.col("pair_carts") / F.col("carts_a")
    return with_support.select(
        *pairs.columns,
        confidence.alias("confidence_ab"),
        (F.col("pair_carts") / F.col("carts_b")).alias("confidence_ba"),
        (confidence * _cart_count(basket_items) / F.col("carts_b")).alias("lift"),
    )


def frequent_bundles(
    orders: DataFrame, min_carts: int = 5, max_size: int = 4
) -> DataFrame:
    """Return frequent product itemsets with their support, the fraction of carts containing them."""
    basket_items = cart_contents(orders)
    return find_frequent_itemsets(basket_items, min_carts, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").cast("long").alias("set_size"),
        F.col("baskets").alias("carts"),
        (F.col("baskets") / _cart_count(basket_items)).alias("support"),
    )


def product_centrality(orders: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each product's degree (``neighbours``) and PageRank ``score`` in the co-purchase graph."""
    multi_item_baskets = networks.filter_multi_item_baskets(cart_contents(orders))
    scores = networks.page_rank(multi_item_baskets, iterations)
    centrality = networks.count_neighbours(multi_item_baskets).join(scores, "item")
    return centrality.withColumnRenamed("item", "product_id")


def _cart_count(basket_items: DataFrame) -> Column:
    return basket_items.agg(F.count_distinct("basket")).scalar()
