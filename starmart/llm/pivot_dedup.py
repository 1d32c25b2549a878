"""Finds near-duplicate embeddings with a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) by distance in nearly the same order. Each
vector is represented by a prefix of that ranking and added to the inverted lists of those pivots.
Pairs that share enough pivots are candidates, and are verified by cosine similarity (after Tellez,
Chávez and Navarro, "Succinct nearest neighbor search", 2011).

Pairs are never shuffled: each task returns a link count per vector and a spanning forest. Long
inverted lists are split into tiles, and identical vectors are deduplicated before indexing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.links import local_components, smallest_linked
from starmart.llm.tasks import grid_cells, num_partitions_for, prepare_session
from starmart.llm.vectors import Matrix, valid_vector_or_null
from starmart.operators.joins import lookup_join
from starmart.session import materialize, get_shuffle_partitions, stored_step

_CELLS_PER_CHUNK = 1 << 20
_EPSILON = 1e-9


@dataclass(frozen=True)
class PivotIndexConfig:
    """Tuning parameters for the pivot index.

    For n distinct vectors, ``pivots_per_root * sqrt(n)`` are sampled as pivots, capped at
    ``max_pivot_values`` vector elements in total. Each vector keeps its ``prefix`` nearest pivots,
    and candidates share at least ``min_shared``. ``tile_size`` has no effect on the result.
    """

    pivots_per_root: float = 8.0
    max_pivot_values: int = 1 << 21
    prefix: int = 10
    min_shared: int = 2
    tile_size: int = 2048


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.9,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Return ``key_col``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if they are a candidate pair with cosine similarity of at least
    ``threshold``. Identical vectors, including duplicate rows, are always linked. A connected
    component's id is its smallest non-null key, and ``kept`` marks rows with that key. Invalid
    vectors (see :func:`valid_vector_or_null`) have no links, and vectors of different dimensions
    are never linked to each other. Other columns are ignored, and empty input gives empty output.
    """
    prepare_session(df.sparkSession)
    vectors = df.select(
        F.col(key_col).alias("id"), valid_vector_or_null(vector_col).alias("vector")
    )
    fingerprint = F.unhex(F.sha2(F.col("vector").cast("string"), 256))
    vectors = materialize(vectors.withColumn("fingerprint", fingerprint), "vectors")
    valid_df = vectors.filter(F.isnotnull("fingerprint"))
    distinct_df = valid_df.groupBy("fingerprint").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "kinds"
    )

    linked_df = _linked_vectors(distinct_df, threshold, index)
    component_ids = linked_df.groupBy("component").agg(F.min("id").alias("name"))
    assignments = distinct_df.join(
        lookup_join(linked_df.drop("id"), component_ids, "component"), "node", "left"
    ).select(
        "fingerprint",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("name", "id").alias("component_id"),
    )
    assigned_df = lookup_join(valid_df.drop("vector"), assignments, "fingerprint").drop(
        "fingerprint"
    )
    invalid_df = vectors.filter(F.isnull("fingerprint")).select(
        "id", F.lit(0).alias("n_links"), F.col("id").alias("component_id")
    )
    is_canonical = F.col("id").eqNullSafe(F.col("component_id"))
    return (
        assigned_df.unionByName(invalid_df)
        .withColumn("kept", is_canonical)
        .withColumnRenamed("id", key_col)
    )


def select_separated_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily select unit vectors that are more than twice the threshold angle apart.

    Multiple pivots within one cluster of near-duplicates would be ranked by noise alone, and the
    cluster's members would share too few of them.
    """
    max_cosine = math.cos(min(2 * math.acos(min(threshold, 0.99)), math.pi))
    pivots, count = np.empty_like(sample), 0
    for candidate in sample:
        if not count or (pivots[:count] @ candidate).max() < max_cosine:
            pivots[count] = candidate
            count += 1
    return pivots[:count]


def nearest_pivots(unit_vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest pivots, nearest first."""
    k = min(k, len(pivots))
    chunk_size = max(_CELLS_PER_CHUNK // len(pivots), 1)
    pivot_ids = np.empty((len(unit_vectors), k), np.int32)
    for start in range(0, len(unit_vectors), chunk_size):
        neg_cosines = (
            -unit_vectors[start : start + chunk_size].astype(np.float32) @ pivots.T
        )
        nearest = np.argpartition(neg_cosines, k - 1, axis=1)[:, :k]
        sort_order = np.take_along_axis(neg_cosines, nearest, axis=1).argsort(
            axis=1, kind="stable"
        )
        pivot_ids[start : start + chunk_size] = np.take_along_axis(
            nearest, sort_order, axis=1
        )
    return pivot_ids


@stored_step
def _linked_vectors(
    kinds: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return the ``links`` count and ``component`` of each distinct vector linked to another."""
    tile_links = materialize(_search_tiles(kinds, threshold, index), "vector_links")
    forest = (
        tile_links.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        kinds.select("node", "id")
        .join(degrees, "node")
        .join(smallest_linked(forest), "node")
    )


def _search_tiles(
    kinds: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return the ``links`` count and local tree ``root`` of each linked ``node``, per tile pair."""
    permutations = materialize(_assign_pivots(kinds, threshold, index), "permutations")
    postings = permutations.select(
        "*", F.size("vector").alias("dimensions"), F.explode("pivots").alias("pivot")
    )
    list_keys = ["dimensions", "pivot"]
    list_sizes = postings.groupBy(*list_keys).count().filter(F.col("count") > 1)
    list_sizes = list_sizes.select(
        *list_keys, num_partitions_for(F.col("count"), index.tile_size).alias("tiles")
    )
    num_tiles = F.col("tiles")
    cell_keys = [*list_keys, "cell_row", "cell_column"]
    return (
        lookup_join(postings, materialize(list_sizes, "pivot_lists"), list_keys)
        .withColumn("tile", F.pmod(F.hash("node"), num_tiles))
        .select(
            "*",
            F.inline(grid_cells(F.col("tile"), num_tiles, F.col("tile"), num_tiles)),
        )
        .repartition(get_shuffle_partitions(kinds.sparkSession), *cell_keys)
        .groupBy(*cell_keys)
        .applyInArrow(
            lambda cell: _verify_tile_pair(cell, threshold, index.min_shared),
            "node long, links long, root long",
        )
    )


def _assign_pivots(
    kinds: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Add each vector's nearest ``pivots``. Each unsampled vector length gets one inverted list."""
    num_vectors, max_dim = kinds.agg(F.count("*"), F.max(F.size("vector"))).first()
    target_size = math.ceil(index.pivots_per_root * math.sqrt(num_vectors))
    sample_size = min(target_size, index.max_pivot_values // (max_dim or 1))
    sample = kinds.orderBy("fingerprint").limit(sample_size).select("vector").toArrow()
    pivots_by_dim = {
        dim: select_separated_pivots(
            Matrix(group["vector"]).units.astype(np.float32), threshold
        )
        for dim, group in _group_by_length(sample)
    }

    def add_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, group in _group_by_length(batch):
                pivots = pivots_by_dim.get(dim, np.zeros((1, dim), np.float32))
                pivot_ids = nearest_pivots(
                    Matrix(group["vector"]).units, pivots, index.prefix
                )
                id_lists = pa.FixedSizeListArray.from_arrays(
                    pivot_ids.ravel(), pivot_ids.shape[1]
                )
                yield group.append_column("pivots", id_lists.cast(pa.list_(pa.int32())))

    vectors = kinds.select("node", "copies", "vector")
    schema = ", ".join([*map(" ".join, vectors.dtypes), "pivots array<int>"])
    return vectors.mapInArrow(add_pivots, schema)


def _group_by_length(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    lengths = pc.list_value_length(rows["vector"])
    for length in lengths.unique().to_pylist():
        yield length, rows.filter(pc.equal(lengths, length))


def _verify_tile_pair(cell: pa.Table, threshold: float, min_shared: int) -> pa.Table:
    """Verify the candidate pairs between two tiles of one inverted list."""
    nodes = cell["node"].to_numpy()
    copies = cell["copies"].to_numpy()
    vectors = Matrix(cell["vector"])
    row_indices = np.arange(len(cell))
    link_counts = np.zeros(len(cell), np.int64)
    roots = row_indices
    for left, right, candidate_mask in _iter_candidate_pairs(cell, min_shared):
        # Among near-duplicates almost all pairs are candidates, so one matrix product is cheaper.
        if candidate_mask.mean() > 1 / 32:
            cosines = (vectors.units[left] @ vectors.units[right].T)[candidate_mask]
        else:
            cosines = np.full(np.count_nonzero(candidate_mask), float(threshold))
        a, b = candidate_mask.nonzero()
        a = left[a]
        b = right[b]
        needs_exact = np.abs(cosines - threshold) < _EPSILON
        cosines[needs_exact] = vectors.cosines(a[needs_exact], vectors, b[needs_exact])
        a = a[cosines >= threshold]
        b = b[cosines >= threshold]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = local_components(roots[a], roots[b], len(cell))[roots]
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "links": link_counts[is_linked],
            "root": nodes[roots[is_linked]],
        }
    )


def _iter_candidate_pairs(
    cell: pa.Table, min_shared: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of left row indices, with the right indices and a mask of the pairs to verify.

    A pair appears in the inverted list of every pivot it shares. To count it only once, it is
    assigned to the shared pivot ranked first by the vector with the smaller node id.
    """
    pivot, row, column = (
        cell[name][0].as_py() for name in ("pivot", "cell_row", "cell_column")
    )
    nodes = cell["node"].to_numpy()
    tiles = cell["tile"].to_numpy()
    pivot_ids = (
        cell["pivots"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    )
    all_left = np.flatnonzero(tiles == row)
    right = np.flatnonzero(tiles == column)
    if not len(right):
        return
    pivot_rank = (pivot_ids == pivot).argmax(axis=1)
    unique_pivots, pivot_ids = np.unique(pivot_ids, return_inverse=True)
    in_list = np.zeros((len(unique_pivots), len(right)), np.uint8)
    in_list[pivot_ids[right], np.arange(len(right))[:, None]] = 1

    chunk_size = max(_CELLS_PER_CHUNK // len(right), 1)
    required_shared = min(min_shared, pivot_ids.shape[1])
    for left in (
        all_left[start : start + chunk_size]
        for start in range(0, len(all_left), chunk_size)
    ):
        shared_counts = np.zeros((len(left), len(right)), np.uint8)
        owns_pair = nodes[left, None] < nodes[right]
        for rank in range(pivot_ids.shape[1]):
            at_pivot = pivot_rank[left] == rank
            owns_pair[at_pivot] &= shared_counts[at_pivot] == 0
            shared_counts += in_list[pivot_ids[left, rank]]
        yield left, right, owns_pair & (shared_counts >= required_shared)
