from __future__ import annotations

import numpy as np
import pyarrow as pa

from starmart.llm.corpus import read_corpus_table
from starmart.llm.nearest_neighbours import build_index, search_index
from starmart.llm.pivot_dedup import PivotIndexConfig, find_embedding_duplicates
from starmart.llm.queries import vantage_tree_neighbours
from starmart.llm.vantage_tree import TreeSearch, build_tree
from starmart.llm.vectors import Matrix
from tests.llm.samples import (
    find_connected_components,
    rotate_vectors,
    normalize_vectors,
)
from tests.support import assert_rows, collect_rows, create_df

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def brute_force_neighbours(vectors: np.ndarray, query_stride: int) -> list[tuple]:
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        cosines = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable").tolist()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, float(cosines[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:5], 1)
        ]
    return rows


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_pruning_factor_one_is_exact_with_many_duplicates(spread_spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 4)) * rng.uniform(0.1, 9, (900, 1))
    vectors[::3] = vectors[0]
    embeddings = create_df(spread_spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(embeddings, shard_size=300, leaf_size=4)
    neighbours_df = search_index(
        index, embeddings.filter("vec_id % 10 = 0"), pruning=1, block_size=40
    )
    assert_rows(neighbours_df, brute_force_neighbours(vectors, 10))


def test_higher_pruning_factor_reduces_comparisons_with_little_recall_loss():
    vectors = np.random.default_rng(1).normal(size=(4000, 5))
    order, radii = build_tree(normalize_vectors(vectors), leaf_size=16)
    points, queries = (
        Matrix(pa.array(rows.tolist())) for rows in (vectors[order], vectors[::50])
    )
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, 50)
    }
    costs, recalls = [], []
    for pruning in (1, 1.5, 4):
        search = TreeSearch(order, points, radii, 5, pruning)
        query_ids, neighbour_ids, _ = search.nearest(np.arange(0, 4000, 50), queries)
        costs.append(search.comparisons / (80 * 4000))
        recalls.append(
            len(exact_pairs & set(zip(query_ids, neighbour_ids, strict=True)))
            / len(exact_pairs)
        )
    assert 0.2 > costs[0] > costs[1] > costs[2]
    assert recalls[0] == 1 and recalls[1] > 0.95


def test_search_has_high_recall_on_corpus(spark, large_folder):
    embeddings = (
        read_corpus_table(spark, large_folder, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force_neighbours(
        np.array([row.embedding for row in embeddings]), 50
    )
    actual = set(
        collect_rows(
            vantage_tree_neighbours(spark, large_folder).select("query_id", "vec_id")
        )
    )
    assert len(
        actual & {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    ) >= 0.95 * len(expected)


def test_search_handles_edge_cases_duplicate_rows_and_column_collisions(spark):
    valid_rows = [
        (10, [1e200, 0.0]),
        (10, [1e200, 0.0]),
        (11, [3e-200, 4e-200]),
        (12, [1.0, 0.0, 0.0]),
    ]
    embeddings = [*enumerate(INVALID_EMBEDDINGS), *valid_rows, (None, [1.0, 0.0])]
    embeddings = create_df(
        spark, [(*row, 1, 1) for row in embeddings], f"{SCHEMA}, id int, score int"
    )
    assert_rows(
        search_index(build_index(embeddings), embeddings),
        [(10, 1, 11, 0.6), (11, 1, 10, 0.6)],
    )


def test_dedup_matches_brute_force_on_clusters_exact_duplicates_and_chains(
    spread_spark,
):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(400, 48)))
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.94, rng))
    cluster = rotate_vectors(np.repeat(base[:1], 200, axis=0), 0.99, rng)
    vectors = rng.permutation(np.vstack([base, cluster, cluster[:30], *chain]))
    adjacency = brute_force_adjacency(vectors)
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(find_connected_components(adjacency))
    ]
    embeddings = create_df(spread_spark, enumerate(vectors.tolist()), SCHEMA)
    assert_rows(
        find_embedding_duplicates(embeddings, index=PivotIndexConfig(tile_size=90)),
        expected,
    )


def test_dedup_has_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(2000, 64)))
    above = rotate_vectors(base[:1000], 0.901, rng)
    below = rotate_vectors(base[1000:], 0.899, rng)
    vectors = np.vstack([base, above, below])
    exact_degrees = brute_force_adjacency(vectors).sum(axis=1)
    result_df = find_embedding_duplicates(
        create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    degrees = np.array([row.n_links for row in result_df.orderBy("vec_id").collect()])
    assert (
        degrees <= exact_degrees
    ).all() and degrees.sum() >= 0.97 * exact_degrees.sum()


def test_dedup_handles_edge_cases_duplicate_rows_and_column_collisions(spark):
    valid_rows = [
        (10, [2.0, 0.0]),
        (10, [2.0, 0.0]),
        (11, [5.0, 1.0]),
        (12, [1.0, 0.0, 0.0]),
    ]
    embeddings = [
        *enumerate(INVALID_EMBEDDINGS),
        (9, [0.0, -0.0]),
        *valid_rows,
        (None, [1.0, 0.0]),
    ]
    embeddings = create_df(
        spark, [(*row, 1, 1) for row in embeddings], f"{SCHEMA}, node int, kept int"
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(INVALID_EMBEDDINGS)), 9, 12)
    ]
    duplicates = [(vec_id, 3, 10, vec_id == 10) for vec_id in (10, 10, 11, None)]
    assert_rows(find_embedding_duplicates(embeddings), singletons + duplicates)
