"""A vantage-point tree over one shard of vectors (Yianilos, SODA 1993).

The tree uses chord distance between unit vectors, a metric that decreases as cosine similarity
increases. It is stored implicitly in the row order. Each node covers a range of rows: its vantage
point, then the half of the remaining rows inside its radius, then the half outside. Short ranges
are leaves.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.vectors import Matrix

_EPSILON = 1e-7
_NO_ID = np.iinfo(np.int64).max


def build_tree(
    unit_vectors: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in tree order and the radius at each position (-1 within leaves)."""
    order = np.arange(len(unit_vectors))
    radii = np.full(len(unit_vectors), -1.0)
    stack = [(0, len(unit_vectors))]
    while stack:
        start, end = stack.pop()
        if end - start <= max(leaf_size, 2):
            continue
        members = unit_vectors[order[start:end]]
        # Pick the point farthest from the centroid, since its distances have the widest spread.
        vantage = (members @ members.mean(axis=0)).argmin()
        distances = _chord_distance(members @ members[vantage])
        distances[vantage] = -1
        ranked = np.argsort(distances, kind="stable")
        middle = _split_index(start, end)
        order[start:end] = order[start:end][ranked]
        radii[start] = distances[ranked[middle - start]]
        stack += [(start + 1, middle), (middle, end)]
    return order, radii


class TreeSearch:
    """A k-nearest-neighbour search in which a batch of queries traverses the tree together.

    Each query first descends greedily to a leaf to get an initial bound. It then backtracks,
    crossing a node's boundary only if ``pruning`` times its distance to that boundary is at most
    the distance to its current k-th neighbour. With ``pruning=1`` this is the triangle inequality,
    and the search is exact.
    """

    def __init__(
        self, ids: np.ndarray, points: Matrix, radii: np.ndarray, k: int, pruning: float
    ):
        self._ids = ids
        self._points = points
        self._radii = radii
        self._k, self._pruning = k, pruning
        # Only the first k duplicates of a vector can be returned, plus one in case of a self-match.
        self._eligible = _duplicate_ranks(ids, points.values) <= k
        self.comparisons = 0

    def nearest(self, query_ids: np.ndarray, queries: Matrix) -> tuple[np.ndarray, ...]:
        """Return the query ID, neighbour ID and cosine similarity of each match, nearest first."""
        self._query_ids, self._queries = query_ids, queries
        self._best = np.full((len(queries), self._k), -np.inf)
        self._best_ids = np.full((len(queries), self._k), _NO_ID)
        self._first_leaf = np.zeros(len(queries), np.int64)
        query_rows = np.arange(len(queries))
        self._descend(0, len(self._ids), query_rows)
        self._widen(0, len(self._ids), query_rows)
        found = np.isfinite(self._best)
        return query_ids[found.nonzero()[0]], self._best_ids[found], self._best[found]

    def _descend(self, start: int, end: int, query_rows: np.ndarray) -> None:
        if not len(query_rows) or self._radii[start] < 0:
            self._first_leaf[query_rows] = start
            self._offer(start, end, query_rows)
            return
        self._offer(start, start + 1, query_rows)
        inside = self._beyond_radius(start, query_rows) < 0
        middle = _split_index(start, end)
        self._descend(start + 1, middle, query_rows[inside])
        self._descend(middle, end, query_rows[~inside])

    def _widen(self, start: int, end: int, query_rows: np.ndarray) -> None:
        unscored = query_rows[
            (self._first_leaf[query_rows] < start)
            | (self._first_leaf[query_rows] >= end)
        ]
        if not len(query_rows) or self._radii[start] < 0:
            self._offer(start, end, unscored)
            return
        self._offer(start, start + 1, unscored)
        margin = self._beyond_radius(start, query_rows)
        middle = _split_index(start, end)
        for child_start, child_end, distance in (
            (start + 1, middle, margin),
            (middle, end, -margin),
        ):
            in_range = self._pruning * (distance - _EPSILON) <= _chord_distance(
                self._best[query_rows, -1]
            )
            self._widen(child_start, child_end, query_rows[in_range])

    def _beyond_radius(self, node: int, query_rows: np.ndarray) -> np.ndarray:
        return (
            _chord_distance(self._queries.units[query_rows] @ self._points.units[node])
            - self._radii[node]
        )

    def _offer(self, start: int, end: int, query_rows: np.ndarray) -> None:
        """Score the rows in ``[start, end)`` and merge them into the given queries' top k."""
        rows = start + np.flatnonzero(self._eligible[start:end])
        self.comparisons += len(query_rows) * len(rows)
        approx_cosines = self._queries.units[query_rows] @ self._points.units[rows].T
        is_close = approx_cosines >= self._best[query_rows, -1:] - _EPSILON
        is_close &= self._query_ids[query_rows, None] != self._ids[rows]
        query_rows = query_rows[is_close.any(axis=1)]
        is_close = is_close[is_close.any(axis=1)]
        if not len(query_rows):
            return
        query_idx, candidate_idx = is_close.nonzero()
        cosines = self._queries.cosines(
            query_rows[query_idx], self._points, rows[candidate_idx]
        )
        query_idx = np.concatenate(
            [query_idx, np.repeat(np.arange(len(query_rows)), self._k)]
        )
        cosines = np.concatenate([cosines, self._best[query_rows].ravel()])
        ids = np.concatenate(
            [self._ids[rows[candidate_idx]], self._best_ids[query_rows].ravel()]
        )
        order = np.lexsort((ids, -cosines, query_idx))
        group_starts = np.searchsorted(query_idx[order], np.arange(len(query_rows)))
        top_k = order[group_starts[:, None] + np.arange(self._k)]
        self._best[query_rows], self._best_ids[query_rows] = cosines[top_k], ids[top_k]


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _duplicate_ranks(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each row's zero-based rank by ID among the rows with an identical vector."""
    _, group_ids = np.unique(
        values.view(f"V{values.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    ranks = np.empty(len(ids), np.int64)
    ranks[order] = np.arange(len(ids)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return ranks
