"""Recommends products bought by similar customers.

Customers are grouped into communities with similar purchases. All members of a community share one
product ranking, identified by the ``shelf`` column. Reading it to a depth of ``top_k`` plus the
number of products already purchased yields a customer's exact top candidates. There are no pairwise
comparisons of customers or products, so the cost scales only with the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.communities import communities
from starmart.operators.frames import replicate_rows
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import add_running_totals
from starmart.plans.sales import purchases
from starmart.session import materialize

# Key of the global popularity ranking, used as a fallback when a community's ranking is too short.
_BEST_SELLERS = "all"


def recommend_products(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    cutoff_date: date,
    top_k: int = 10,
) -> DataFrame:
    """Return each known buyer's ``top_k`` unpurchased products, using sales before ``cutoff_date``.

    The integer part of ``score`` is the number of community members who bought the product. The
    fractional part increases with the product's overall popularity.
    """
    purchase_counts = _count_customer_purchases(sales, products, customers, cutoff_date)
    memberships = communities(
        purchase_counts, "cust_id", "prod_id", "purchases"
    ).select("cust_id", F.col("community").cast("string").alias("shelf"))
    community_purchases = lookup_join(purchase_counts, memberships, "cust_id")
    rankings = _rank_group_products(community_purchases)

    candidate_positions = replicate_rows(
        _compute_candidate_depths(community_purchases, rankings, top_k),
        "depth",
        "position",
    )
    rank_window = Window.partitionBy("cust_id").orderBy(F.desc("score"), "prod_id")
    return (
        lookup_join(candidate_positions, rankings, ["shelf", "position"])
        .join(purchase_counts, ["cust_id", "prod_id"], "left_anti")
        .groupBy("cust_id", "prod_id")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_k)
        .select("cust_id", F.col("place").cast("long"), "prod_id", "score")
    )


def _count_customer_purchases(
    sales: DataFrame, products: DataFrame, customers: DataFrame, cutoff_date: date
) -> DataFrame:
    """Count ``purchases`` per customer and product, keeping only keys found in the dimensions."""
    past_purchases = purchases(sales).filter(F.col("day") < cutoff_date)
    purchase_counts = past_purchases.groupBy("cust_id", "prod_id").agg(
        F.count("*").alias("purchases")
    )
    for key, dimension in (("cust_id", customers), ("prod_id", products)):
        purchase_counts = lookup_join(
            purchase_counts,
            dimension.select(key),
            key,
            "left_semi",
            skew_from=past_purchases,
        )
    return materialize(purchase_counts, "owned_products")


def _rank_group_products(community_purchases: DataFrame) -> DataFrame:
    """Compute each product's ``score`` and zero-based ``position``, per community and globally."""
    peer_counts = community_purchases.groupBy("shelf", "prod_id").agg(
        F.count("*").alias("peers")
    )
    peer_counts = materialize(peer_counts, "peer_counts")
    total_purchases = peer_counts.agg(F.sum("peers")).first()[0] or 0
    popularity = peer_counts.groupBy("prod_id").agg(
        (F.sum("peers") / (total_purchases + 1)).alias("score")
    )
    scored_df = (
        lookup_join(peer_counts, popularity, "prod_id")
        .select("shelf", "prod_id", (F.col("peers") + F.col("score")).alias("score"))
        .unionByName(popularity.withColumn("shelf", F.lit(_BEST_SELLERS)))
        .withColumn("step", F.lit(1))
    )
    sort_key = F.struct(-F.col("score"), "prod_id")
    ranked_df = add_running_totals(scored_df, sort_key, {"rank": "step"}, ["shelf"])
    position = (F.col("rank") - 1).alias("position")
    return materialize(
        ranked_df.select("shelf", position, "prod_id", "score"), "shelves"
    )


def _compute_candidate_depths(
    community_purchases: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the rankings to draw each customer's candidates from, and the ``depth`` to read."""
    depths = community_purchases.groupBy("cust_id", "shelf").agg(
        (F.count("*") + top_k).alias("depth")
    )
    ranking_lengths = rankings.groupBy("shelf").agg(F.count("*").alias("length"))
    fallback = F.when(F.col("length") < F.col("depth"), _BEST_SELLERS)
    ranking_key = F.explode(F.array_compact(F.array("shelf", fallback))).alias("shelf")
    return materialize(
        lookup_join(depths, ranking_lengths, "shelf").select(
            "cust_id", ranking_key, "depth"
        ),
        "depths",
    )
