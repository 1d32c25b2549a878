"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.session import IterativeMaterializer, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an ``(a, b)`` edge list, ignoring self-loops.

    A component is identified by one of its node IDs. Each iteration reseeds the hash and contracts
    every node into its minimum-hash neighbour. This removes a constant fraction of the nodes, so
    even a long chain takes a logarithmic number of iterations, each on a smaller graph.
    """
    edge_materializer = IterativeMaterializer("edges")
    label_materializer = IterativeMaterializer("components")
    mappings = []
    edges = edge_materializer.store(_normalize_edges(edges))
    with ExitStack() as stack:
        while not edges.isEmpty():
            mapping = _min_hash_neighbours(edges, seed=len(mappings))
            mappings.append(stack.enter_context(materialized(mapping, "merged_nodes")))
            relabeled = edges
            for endpoint in ("a", "b"):
                relabeled = lookup_join(
                    relabeled,
                    mappings[-1].toDF(endpoint, f"_{endpoint}"),
                    endpoint,
                    skew_from=edges,
                )
            edges = edge_materializer.store(
                _normalize_edges(relabeled.select("_a", "_b").toDF("a", "b"))
            )

        components = edges.toDF("node", "component")
        for mapping in reversed(mappings):
            resolved = lookup_join(
                mapping, components.toDF("component", "_final"), "component", "left"
            )
            final_label = F.coalesce("_final", "component").alias("component")
            components = label_materializer.store(resolved.select("node", final_label))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("order"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("first")
    )
    return candidates.groupBy("node").agg(F.min("first")["id"].alias("component"))
