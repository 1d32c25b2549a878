"""Metrics on the item co-occurrence graph, where items that share a basket are connected.

A basket of n items implies n * (n - 1) edges. PageRank runs on the n basket-item rows instead.
Neighbour counts use bitmap unions, which help most when baskets are large or item IDs are dense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.itemsets import LARGE_BASKET_THRESHOLD
from starmart.operators.joins import HotKeys, lookup_join
from starmart.session import IterativeMaterializer, materialize, estimate_num_partitions

SHARED_BASKETS = 8
ITERATIONS_PER_CHECKPOINT = 5


def filter_multi_item_baskets(basket_items: DataFrame) -> DataFrame:
    """Filter distinct ``basket`` and ``item`` rows to baskets of two or more, adding ``size``."""
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    return materialize(
        lookup_join(basket_items, basket_sizes.filter(F.col("size") > 1), "basket"),
        "linked",
    )


def count_neighbours(
    basket_items: DataFrame, large_basket: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the exact number of other items that share a basket with each integer ``item``.

    Baskets are encoded as bitmaps, and an item's ``neighbours`` are counted from their union.
    Items with the same few large baskets reuse one union of them, so a very large basket is read
    once for all those items. Each item then adds only the new bits from its remaining baskets.
    """
    bitmaps = basket_items.groupBy(
        "basket", "size", F.shiftright("item", 6).alias("word")
    ).agg(F.bit_or(F.expr("shiftleft(1L, int(item & 63))")).alias("bits"))
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    largest_baskets = (
        basket_items.filter(F.col("size") > large_basket)
        .withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") <= SHARED_BASKETS)
    )
    basket_sets = materialize(
        largest_baskets.groupBy("item").agg(
            F.sort_array(F.collect_list(F.struct("basket", "size"))).alias("shared")
        ),
        "profiles",
    )
    shared_baskets = (
        basket_sets.select("shared").distinct().select("shared", F.inline("shared"))
    )
    shared_bitmaps = materialize(
        _union_bitmaps(shared_baskets, "shared", bitmaps, large_basket), "shared_bits"
    )
    shared_counts = shared_bitmaps.groupBy("shared").agg(
        F.sum(F.bit_count("bits")).alias("found")
    )

    remaining_baskets = basket_items.join(
        basket_sets.select("item", F.inline("shared")), ["item", "basket"], "left_anti"
    )
    item_bitmaps = materialize(
        _union_bitmaps(remaining_baskets, "item", bitmaps, large_basket), "own_bits"
    )
    item_bitmaps = lookup_join(item_bitmaps, basket_sets, "item", "left")
    item_bitmaps = lookup_join(
        item_bitmaps,
        shared_bitmaps.withColumnRenamed("bits", "known"),
        ["shared", "word"],
        "left",
    )
    new_bits = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0))))
    return (
        item_bitmaps.select("item", F.bit_count(new_bits).alias("found"))
        .unionByName(lookup_join(basket_sets, shared_counts, "shared").drop("shared"))
        .groupBy("item")
        .agg((F.sum("found") - 1).alias("neighbours"))
    )


def _union_bitmaps(
    baskets: DataFrame, group_col: str, bitmaps: DataFrame, block_size: int
) -> DataFrame:
    """Union the basket bitmaps per ``group_col``. Large bitmaps are joined in blocks."""
    num_blocks = F.ceil(F.col("size") / block_size)
    basket_blocks = baskets.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    bitmap_blocks = bitmaps.withColumn(
        "block", F.pmod(F.xxhash64("word"), num_blocks)
    ).drop("size")
    grouped = basket_blocks.join(
        bitmap_blocks.hint("merge"), ["basket", "block"]
    ).groupBy(group_col, "word")
    return grouped.agg(F.bit_or("bits").alias("bits"))


def page_rank(
    basket_items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``item``'s PageRank ``score``, weighting edges by the number of shared baskets.

    Each iteration propagates item scores, divided by weighted degree, to their baskets and then
    propagates the basket totals back. Those totals include the item's own contribution, so each
    item also has a synthetic ``private`` basket: a self-loop whose negative weight cancels it.
    """
    items = basket_items.groupBy("item").agg(
        F.sum(F.col("size") - 1).alias("strength"), F.count("*").alias("baskets")
    )
    items = materialize(items, "items")
    uniform_score = 1 / max(items.count(), 1)

    basket_edges = lookup_join(basket_items, items, "item").withColumns(
        {"private": F.lit(False), "collected": F.lit(1)}
    )
    self_loops = items.withColumns(
        {
            "basket": F.col("item"),
            "private": F.lit(True),
            "collected": -F.col("baskets"),
        }
    )
    edges = (
        basket_edges.drop("size")
        .unionByName(self_loops)
        .withColumn("paid", 1 / F.col("strength"))
    )

    scores = items.select("item", F.lit(uniform_score).alias("value"))
    num_partitions = estimate_num_partitions(basket_items)
    materializer = IterativeMaterializer("scores")
    with (
        _WeightedEdges(
            edges, ["item"], ["basket", "private"], "paid", num_partitions
        ) as item_to_basket,
        _WeightedEdges(
            edges, ["basket", "private"], ["item"], "collected", num_partitions
        ) as basket_to_item,
    ):
        for iteration in range(1, iterations + 1):
            contributions = basket_to_item.carry(item_to_basket.carry(scores))
            scores = contributions.withColumn(
                "value", (1 - damping) * uniform_score + damping * F.col("value")
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materializer.store(scores)
    return scores.withColumnRenamed("value", "score")


class _WeightedEdges:
    """Weighted edges that are salted, partitioned and cached once, so iterations shuffle only values."""

    def __init__(
        self,
        edges: DataFrame,
        source: list[str],
        target: list[str],
        weight_col: str,
        num_partitions: int,
    ) -> None:
        self._hot = HotKeys(edges, source)
        self._keys = self._hot.join_keys
        self._target = target
        self._tasks = num_partitions
        self._routes = (
            self._hot.scatter(
                edges.select(*source, *target, F.col(weight_col).alias("weight"))
            )
            .repartition(num_partitions, *self._keys)
            .sortWithinPartitions(*self._keys)
        )

    def __enter__(self) -> _WeightedEdges:
        self._routes.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._routes.unpersist()

    def carry(self, values: DataFrame) -> DataFrame:
        """Propagate each source's ``value`` along its edges and return the weighted sum per target."""
        partitioned = self._hot.replicate(values).repartition(self._tasks, *self._keys)
        messages = self._routes.join(partitioned.hint("merge"), self._keys)
        return messages.groupBy(*self._target).agg(
            F.sum(F.col("weight") * F.col("value")).alias("value")
        )
