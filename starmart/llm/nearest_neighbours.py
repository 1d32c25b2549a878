"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Rows are hash-partitioned into shards by id, so neither dense regions nor duplicate vectors cause
skew. Queries run against every shard in blocks, and the per-shard top-k results are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tasks import prepare_session
from starmart.llm.vantage_tree import TreeSearch, build_tree
from starmart.llm.vectors import Matrix, valid_vector_or_null
from starmart.operators.frames import present
from starmart.session import materialize, get_shuffle_partitions

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class TreeIndex:
    """Indexed vectors, each with its ``shard``, tree position (``place``) and ``radius``."""

    rows: DataFrame
    shards: int


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_size: int = 8192,
    leaf_size: int = 64,
) -> TreeIndex:
    """Build and materialize the trees for reuse across searches.

    Null ids and invalid vectors (see :func:`valid_vector_or_null`) are dropped. Rows are
    deduplicated by id, keeping the vector that sorts first. Vectors of different dimensions go into
    separate trees. Other columns are ignored, and empty input gives an empty index.
    """
    prepare_session(df.sparkSession)
    num_shards = df.count() // shard_size + 1
    vectors = _select_valid_vectors(df, id_col, vector_col).withColumn(
        "shard", _hash_partition_id(num_shards)
    )

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        order, radii = build_tree(Matrix(shard["vector"]).units, leaf_size)
        tree = shard.take(order).append_column("place", pa.array(np.arange(len(shard))))
        return tree.append_column("radius", pa.array(radii))

    schema = ", ".join([*map(" ".join, vectors.dtypes), "place long", "radius double"])
    trees = vectors.groupBy("dimensions", "shard").applyInArrow(
        build_shard_tree, schema
    )
    return TreeIndex(materialize(trees, "vantage_trees"), num_shards)


def search_index(
    index: TreeIndex,
    queries: DataFrame,
    k: int = 5,
    pruning: float = 1.5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``pruning`` is 1 for an exact search; larger factors skip more of each tree. Scores are always
    exact cosine similarities, and ties go to the smaller id. A query never matches its own id or a
    vector of a different dimension, and returns fewer rows if there are too few candidates. Queries
    are validated and deduplicated like indexed rows, so an invalid vector returns no rows.
    """
    if k < 1 or pruning < 1:
        raise ValueError("k and pruning must be at least 1")
    prepare_session(queries.sparkSession)

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        if not len(tree) or not len(block):
            return _NEIGHBOURS_SCHEMA.empty_table()
        tree = tree.sort_by("place")
        ids = tree["id"].to_numpy()
        radii = tree["radius"].to_numpy()
        searcher = TreeSearch(ids, Matrix(tree["vector"]), radii, k, pruning)
        neighbours = searcher.nearest(block["id"].to_numpy(), Matrix(block["vector"]))
        return pa.table(list(neighbours), schema=_NEIGHBOURS_SCHEMA)

    num_blocks = queries.count() // block_size + 1
    trees = index.rows.withColumn("block", _explode_partition_ids(num_blocks))
    query_blocks = _select_valid_vectors(queries, id_col, vector_col).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    query_blocks = query_blocks.withColumn(
        "shard", _explode_partition_ids(index.shards)
    )
    # Each group is compute-heavy for its size, so AQE must not coalesce the partitions.
    group_keys = ["dimensions", "shard", "block"]
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    trees, query_blocks = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (trees, query_blocks)
    )
    candidates = trees.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        valid_vector_or_null(vector_col).alias("vector"),
    )
    valid_vectors = (
        vectors.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .filter(present("id", "vector"))
    )
    return valid_vectors.withColumn("dimensions", F.size("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
