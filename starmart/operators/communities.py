"""Bipartite community detection by label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.session import IterativeMaterializer, materialize

# Use integer weights so that summation order cannot change the majority label.
_WEIGHT_SCALE = 1000


def communities(
    edges: DataFrame,
    member_key: str,
    item_key: str,
    count_column: str,
    iterations: int = 3,
) -> DataFrame:
    """Assign each member a ``community``, given one row per member-item pair with a count.

    Each item starts in its own community. Members and items then alternate, each adopting the
    label with the highest total weight among its neighbours. Each step is one join and one
    aggregation over the edges, which are scanned several times.
    """
    weighted = _downweight_hubs(edges, member_key, item_key, count_column)
    materializer = IterativeMaterializer("communities")
    members = materializer.store(
        _select_majority_label(
            weighted.withColumn("community", F.col(item_key)), member_key
        )
    )
    for _ in range(iterations - 1):
        items = materializer.store(
            _select_majority_label(lookup_join(weighted, members, member_key), item_key)
        )
        members = materializer.store(
            _select_majority_label(lookup_join(weighted, items, item_key), member_key)
        )
    return members


def _downweight_hubs(
    edges: DataFrame, member_key: str, item_key: str, count_column: str
) -> DataFrame:
    """Weight edges by the IDF of both endpoints so that hubs do not merge all communities."""
    degrees = {
        key: materialize(edges.groupBy(key).count(), "degrees")
        for key in (member_key, item_key)
    }
    weighted = edges.select(
        member_key, item_key, (F.col(count_column) * _WEIGHT_SCALE).alias("weight")
    )
    for key, other_key in ((member_key, item_key), (item_key, member_key)):
        idf = F.log((degrees[other_key].count() + 1) / F.col("count"))
        weighted = lookup_join(weighted, degrees[key], key, skew_from=edges)
        weighted = weighted.withColumn("weight", F.ceil(F.col("weight") * idf)).drop(
            "count"
        )
    return materialize(weighted, "weighted_links")


def _select_majority_label(votes: DataFrame, node_key: str) -> DataFrame:
    label_weights = votes.groupBy(node_key, "community").agg(
        F.sum("weight").alias("weight")
    )
    majority_label = F.max(F.struct("weight", "community"))["community"].alias(
        "community"
    )
    return label_weights.groupBy(node_key).agg(majority_label)
