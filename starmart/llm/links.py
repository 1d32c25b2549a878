"""Connected components of rows that are linked directly or transitively."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import prepare_session
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.session import materialize

EDGES_PER_TASK = 1_000_000


def smallest_linked(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` with the smallest node connected to it, as ``component``.

    ``edges`` is a materialized table of integer pairs ``a`` and ``b``, without self-loops. Each
    task reduces its own edges to spanning forests, about ``edges_per_task`` edges at a time, and
    the forests are then merged by distributed graph contraction.
    """
    prepare_session(edges.sparkSession)
    forests = edges.select("a", "b").mapInArrow(
        lambda batches: _build_spanning_forests(batches, edges_per_task),
        "a long, b long",
    )
    components = connected_components(forests).withColumnRenamed("component", "group")
    min_nodes = components.groupBy("group").agg(F.min("node").alias("component"))
    return materialize(
        lookup_join(components, min_nodes, "group").drop("group"), "components"
    )


def local_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with its component's smallest node, in memory."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], buffer_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= buffer_size:
            yield from _contract_edges(buffer)
            buffer, num_edges = [], 0
    yield from _contract_edges(buffer)


def _contract_edges(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield edges from each non-root node to its component's smallest node within these batches."""
    if batches:
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate(
            [edges["a"].to_numpy(), edges["b"].to_numpy()]
        ).astype(np.int64)
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        labels = local_components(*node_indices.reshape(2, -1), len(nodes))
        is_non_root = nodes != nodes[labels]
        yield pa.record_batch(
            {"a": nodes[is_non_root], "b": nodes[labels[is_non_root]]}
        )
