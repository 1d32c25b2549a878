"""Exact frequent itemset mining that scales when a few baskets are very large.

Itemsets grow by one item per level. At each level a *member* is a basket that contains a frequent
itemset, split into its ``prefix`` and its last ``item``. Two members with the same basket and
prefix form a candidate.

Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) excludes large baskets from candidate
generation. Two items that share ``t`` baskets must share one that is not among the ``t - 1``
largest of either. Those largest baskets are therefore deferred and only probed for candidates
generated elsewhere, which costs a few lookups per candidate instead of a quadratic self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frames import union_by_name
from starmart.operators.joins import lookup_join
from starmart.session import materialize

LARGE_BASKET_THRESHOLD = 256

_GROUP_KEYS = ["prefix", "basket"]
_MEMBER_KEYS = ["prefix", "basket", "item"]
_CANDIDATE_KEYS = ["prefix", "item", "next_item"]


def count_item_support(basket_items: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``item``."""
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return all itemsets of size 2 to ``max_size`` found in at least ``min_support`` baskets.

    Each result row has the ``items`` in ascending order and their support count, ``baskets``.
    ``basket_items`` must have distinct, non-null ``basket`` and ``item`` pairs and is read several
    times. The ``large_basket`` threshold only affects performance, never the result.
    """
    if min_support < 1 or max_size < 2:
        raise ValueError(
            "Itemsets need min_baskets of 1 or more and max_size of 2 or more"
        )
    frequent_items = count_item_support(basket_items).filter(
        F.col("baskets") >= min_support
    )
    members = lookup_join(
        basket_items, frequent_items.select("item"), "item", "left_semi"
    )
    members = members.withColumn("prefix", F.slice(F.array("item"), 1, 0))
    extended_prefix = F.concat("prefix", F.array("item"))

    levels = []
    for size in range(2, max_size + 1):
        occurrences, counts = _generate_candidates(members, min_support, large_basket)
        frequent = materialize(
            counts.filter(F.col("baskets") >= min_support), "itemsets"
        )
        levels.append(frequent)
        if size == max_size or frequent.isEmpty():
            break
        frequent_occurrences = lookup_join(
            occurrences, frequent.select(*_CANDIDATE_KEYS), _CANDIDATE_KEYS, "left_semi"
        )
        members = materialize(
            frequent_occurrences.select(extended_prefix, "basket", "next_item").toDF(
                *_MEMBER_KEYS
            ),
            "members",
        )
    items = F.concat(extended_prefix, F.array("next_item"))
    return union_by_name(levels).select(items.alias("items"), "baskets")


def _generate_candidates(
    members: DataFrame, min_support: int, large_basket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate's occurrences by basket and its exact support count."""
    basket_sizes = members.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("size"))
    large_baskets_df = materialize(
        basket_sizes.filter(F.col("size") > large_basket), "large_baskets"
    )
    if large_baskets_df.isEmpty():
        pairs = _tiled_self_join(members.withColumn("blocks", F.lit(1)))
        return pairs, _count_candidate_support(pairs)

    size_window = Window.partitionBy("prefix", "item").orderBy(F.desc("size"), "basket")
    ranked = lookup_join(members, large_baskets_df, _GROUP_KEYS).withColumn(
        "place", F.row_number().over(size_window)
    )
    deferred = materialize(
        ranked.filter(F.col("place") < min_support).select(*_MEMBER_KEYS), "held"
    )
    non_deferred = lookup_join(members, large_baskets_df, _GROUP_KEYS, "left").join(
        deferred, _MEMBER_KEYS, "left_anti"
    )
    num_blocks = F.ceil(F.coalesce("size", F.lit(1)) / large_basket)
    pairs = _tiled_self_join(non_deferred.withColumn("blocks", num_blocks))

    pair_counts = materialize(_count_candidate_support(pairs), "candidates")
    probed = materialize(
        _probe_deferred_baskets(pair_counts, deferred, members), "probed"
    )
    counts = pair_counts.unionByName(_count_candidate_support(probed)).groupBy(
        *_CANDIDATE_KEYS
    )
    return pairs.unionByName(probed), counts.agg(F.sum("baskets").alias("baskets"))


def _count_candidate_support(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*_CANDIDATE_KEYS).agg(F.count("*").alias("baskets"))


def _tiled_self_join(members: DataFrame) -> DataFrame:
    """Generate candidates from baskets split into ``blocks``, with at most two blocks per join key."""
    left_df = (
        members.withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        .select(*_GROUP_KEYS, "low", "high", "block", "item")
    )
    right_df = left_df.withColumnsRenamed({"block": "next_block", "item": "next_item"})
    belongs_in_tile = F.col("block") + F.col("next_block") == F.col("low") + F.col(
        "high"
    )
    # Force a sort-merge join: a broadcast would leave all tiles of a basket in one partition.
    return (
        left_df.join(right_df.hint("merge"), [*_GROUP_KEYS, "low", "high"])
        .filter(belongs_in_tile & (F.col("item") < F.col("next_item")))
        .select("basket", *_CANDIDATE_KEYS)
    )


def _probe_deferred_baskets(
    candidates: DataFrame, deferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Find each candidate's occurrences in the baskets deferred for either of its items."""
    pairs = candidates.select(*_CANDIDATE_KEYS)
    symmetric_pairs = pairs.union(pairs.select("prefix", "next_item", "item"))
    next_items = members.withColumnRenamed("item", "next_item")
    matches = lookup_join(symmetric_pairs, deferred, ["prefix", "item"]).join(
        next_items, [*_GROUP_KEYS, "next_item"], "left_semi"
    )
    return matches.select(
        "basket",
        "prefix",
        F.least("item", "next_item").alias("item"),
        F.greatest("item", "next_item").alias("next_item"),
    ).distinct()
