"""Near-duplicate document detection with weighted MinHash and locality-sensitive hashing (LSH).

Texts are represented as vectors of TF-IDF weighted word shingles. With improved consistent weighted
sampling (Ioffe, ICDM 2010), the probability that two texts produce the same sample equals their
weighted Jaccard similarity. Texts that match on a whole band of samples share an LSH bucket, and
these candidates are verified by exact similarity.

Buckets are never exploded into all pairs. Members are first compared with the bucket's most typical
member, which resolves a cluster of copies in linear time. Unmatched members are then compared with
the rest of the bucket in tiles of bounded size, so no edge that could merge two clusters is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_rows,
    ranges,
    unpack_rows,
)
from starmart.llm.links import smallest_linked
from starmart.llm.shingle_weights import (
    BLOCK_BYTES,
    MAX_FANOUT,
    WeightedTexts,
    map_weighted_texts,
)
from starmart.llm.tasks import grid_cells, num_partitions_for, sanitize_text
from starmart.llm.words import HASH_BASE
from starmart.operators.joins import lookup_join
from starmart.session import materialize, get_shuffle_partitions, stored_step

_EPSILON = 1e-6
_SHINGLES_PER_CHUNK = 256
_SKETCH_SCHEMA = (
    "fingerprint binary, shingles binary, weights binary, size long, total double, "
    "typicality double, buckets array<long>"
)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    With the default bands, the false negative rate at the threshold is 1 in 14,000 pairs. The last
    three fields limit the data per task and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 5
    block_bytes: int = BLOCK_BYTES
    max_fan: int = MAX_FANOUT
    tile_shingles: int = 250_000


def cluster_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    how: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Return each row's ``key``, its cluster's minimum key as ``class_id``, and a ``kept`` flag.

    A cluster is a connected component of the near-duplicate graph. Case and punctuation are
    ignored. A text without words matches only identical texts, and null is treated as empty.
    ``kept`` is true when the key equals ``class_id``, so duplicate rows share the flag. ``class_id``
    is null only if every key in the cluster is null. Texts are never truncated, the threshold is
    inclusive, other columns are ignored, and empty input produces an empty result.
    """
    fingerprints, clusters = _assign_clusters(docs, key, text, how)
    clustered = lookup_join(fingerprints, clusters, "fingerprint")
    is_canonical = F.col("key").eqNullSafe(F.col("class_id"))
    return clustered.select(
        F.col("key").alias(key), "class_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    how: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, preserving all columns regardless of name.

    The row with the smallest key is kept, with ties broken by the smallest text digest.
    """
    _, clusters = _assign_clusters(docs, key, text, how)
    rows = docs.select(
        _fingerprint(text).alias("fingerprint"),
        F.col(key).alias("key"),
        F.struct("*").alias("row"),
    )
    # Spark also applies this window limit map-side, so a heavily duplicated text is not a hot key.
    row_number = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy(F.asc_nulls_last("key"))
    )
    deduped = rows.withColumn("place", row_number).where(F.col("place") == 1)
    return deduped.join(
        clusters.where("names_class"), "fingerprint", "left_semi"
    ).select("row.*")


def consistent_weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` samples from a weighted set, each hashing a shingle and quantized weight.

    For each shingle and sample, r and c follow Gamma(2, 1) and beta is uniform. They are derived
    from hashes, so all texts draw the same values without a shared lookup table.
    """
    sample_ids = np.arange(num_samples)
    seeds = mix64((sample_ids.astype(np.uint64) + 1) * HASH_BASE)[:, None]
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
        chunk = slice(start, start + _SHINGLES_PER_CHUNK)
        hash1 = mix64(shingles[chunk] ^ seeds)
        hash2 = mix64(hash1)
        r = -np.log(_hash_to_uniform(hash1, 0) * _hash_to_uniform(hash1, 1))
        c = -np.log(_hash_to_uniform(hash2, 0) * _hash_to_uniform(hash2, 1))
        beta = _hash_to_uniform(hash1, 2)
        levels = np.floor(np.log(weights[chunk], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (levels - beta + 1)
        min_idx = log_a.argmin(axis=1)
        level = levels[sample_ids, min_idx].astype(np.int64).view(np.uint64)
        is_new_min = log_a[sample_ids, min_idx] < min_log_a
        min_log_a[is_new_min] = log_a[sample_ids, min_idx][is_new_min]
        signature[is_new_min] = (hash1[sample_ids, min_idx] + level * HASH_BASE)[
            is_new_min
        ]
    return mix64(signature)


def _hash_to_uniform(hashes: np.ndarray, segment: int) -> np.ndarray:
    """Map a 21-bit ``segment`` (0, 1 or 2) of each hash to a float in the open interval (0, 1)."""
    bits = (hashes >> 21 * segment).astype(np.int32) & (1 << 21) - 1
    return (bits.astype(np.float32) + 0.5) * 2.0**-21


def _fingerprint(text: str) -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32))


def _assign_clusters(
    docs: DataFrame, key: str, text: str, how: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each fingerprint's cluster assignment."""
    rows = docs.select(
        F.col(key).alias("key"),
        _fingerprint(text).alias("fingerprint"),
        sanitize_text(text).alias("text"),
    )
    text_sizes = rows.select(
        "key", "fingerprint", F.octet_length("text").alias("bytes")
    )
    fingerprints = materialize(text_sizes, "fingerprints")
    agg_exprs = F.min("key").alias("key"), F.max("bytes").alias("bytes")
    texts = materialize(
        fingerprints.groupBy("fingerprint").agg(*agg_exprs), "distinct_texts"
    )
    components = _linked_texts(rows, texts, how)
    canonical = F.min(F.struct(F.isnull("key"), "key", "fingerprint")).alias("first")
    labeled = lookup_join(
        components, components.groupBy("component").agg(canonical), "component"
    )
    clusters = texts.join(
        labeled.select("fingerprint", "first"), "fingerprint", "left"
    ).select(
        "fingerprint",
        F.coalesce("first.key", "key").alias("class_id"),
        F.expr("first IS NULL OR first.fingerprint = fingerprint").alias("names_class"),
    )
    return fingerprints.drop("bytes"), clusters


@stored_step
def _linked_texts(rows: DataFrame, texts: DataFrame, how: MinHashConfig) -> DataFrame:
    """Return the distinct texts that have a near duplicate, each with its ``component``."""
    num_texts, total_bytes = texts.agg(F.count("*"), F.sum("bytes")).first()
    sketches = map_weighted_texts(
        rows,
        num_texts,
        total_bytes or 0,
        how.shingle_words,
        lambda block: _build_sketches(block, how),
        _SKETCH_SCHEMA,
        how.block_bytes,
        how.max_fan,
    )
    sketches = materialize(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )
    components = sketches.select("node", "fingerprint").join(
        _find_components(sketches, how), "node"
    )
    return components.join(texts, "fingerprint")


def _build_sketches(block: WeightedTexts, how: MinHashConfig) -> pa.Table:
    """Build shingle vectors and LSH buckets for the texts that could have a near duplicate.

    Shingles unique to one text never contribute to an intersection, so texts with too much weight
    in them are pruned. In the rest, they are equivalent to one shingle with their combined weight.
    """
    is_shared = block.frequencies > 1
    starts = block.offsets[:-1]
    total_weights = np.add.reduceat(block.weights, starts, dtype=np.float64)
    unshared_weights = np.add.reduceat(
        block.weights * ~is_shared, starts, dtype=np.float64
    )
    typicality = np.add.reduceat(np.log(block.frequencies), starts) / np.diff(
        block.offsets
    )
    is_candidate = 1 - unshared_weights / total_weights >= how.threshold - _EPSILON

    sizes = np.add.reduceat(is_shared, starts, dtype=np.int64)[is_candidate]
    mask = is_shared & np.repeat(is_candidate, np.diff(block.offsets))
    offsets = lengths_to_offsets(sizes)
    shingles = block.shingles[mask]
    weights = block.weights[mask]
    fingerprints = block.fingerprints.filter(is_candidate)
    synthetic_shingles = unpack_rows(fingerprints, np.uint64)[0][::2]
    buckets = []
    for row, unshared_weight in enumerate(unshared_weights[is_candidate]):
        row_slice = slice(offsets[row], offsets[row + 1])
        vector = shingles[row_slice], weights[row_slice]
        if unshared_weight:
            vector = np.append(vector[0], synthetic_shingles[row]), np.append(
                vector[1], unshared_weight
            )
        signature = consistent_weighted_samples(*vector, how.bands * how.band_samples)
        buckets.append(signature.reshape(how.bands, -1).sum(axis=1).view(np.int64))
    return pa.table(
        {
            "fingerprint": fingerprints,
            "shingles": pack_rows(shingles, offsets),
            "weights": pack_rows(weights, offsets),
            "size": sizes,
            "total": total_weights[is_candidate],
            "typicality": typicality[is_candidate],
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
        }
    )


def _find_components(sketches: DataFrame, how: MinHashConfig) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a verified edge."""
    banded = sketches.select(
        "node", "size", "typicality", F.explode("buckets").alias("bucket")
    )
    leader = F.max(F.struct("typicality", "node"))["node"].alias("leader")
    leaders = banded.groupBy("bucket").agg(leader, F.count("*").alias("members"))
    members = lookup_join(
        banded.drop("typicality"), leaders.where(F.col("members") > 1), "bucket"
    )
    members = materialize(members, "buckets")

    leader_groups = members.select(
        F.col("leader").alias("group"),
        "node",
        "size",
        F.col("node").alias("component"),
        (F.col("node") == F.col("leader")).alias("probe"),
    )
    edges = _find_verified_edges(leader_groups, sketches, how)
    components = smallest_linked(edges)
    non_leaders = members.where(
        (F.col("members") > 2) & (F.col("node") != F.col("leader"))
    )
    new_edges = _find_verified_edges(
        _find_unresolved_buckets(non_leaders, components), sketches, how
    )
    return (
        components
        if new_edges.isEmpty()
        else smallest_linked(edges.unionByName(new_edges))
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find buckets spanning multiple components, marking members outside the largest as probes."""
    labeled = members.join(components, "node", "left").select(
        "bucket", "node", "size", F.coalesce("component", "node").alias("component")
    )
    labeled = materialize(labeled, "placed_members")
    component_stats = labeled.groupBy("bucket", "component").agg(
        F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    # Derive the group ID from its members to deduplicate identical buckets across bands.
    buckets = component_stats.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.bit_xor("group").alias("group"),
    )
    unresolved = lookup_join(labeled, buckets.where(F.col("parts") > 1), "bucket")
    is_probe = F.col("component") != F.col("largest")
    return unresolved.select(
        "group", "node", "size", "component", is_probe.alias("probe")
    )


def _find_verified_edges(
    members: DataFrame, sketches: DataFrame, how: MinHashConfig
) -> DataFrame:
    """Return edges connecting each ``probe`` to the matching components in its ``group``."""
    members = materialize(members.distinct(), "group_members")
    grids = _plan_grids(members, how.tile_shingles)
    grid_row = F.when(F.col("probe"), F.pmod(F.hash("node"), F.col("rows")))
    grid_column = F.pmod(F.hash("node"), F.col("columns"))
    cells = (
        lookup_join(members, grids, "group")
        .join(sketches.select("node", "shingles", "weights", "total"), "node")
        .select(
            "*",
            F.inline(
                grid_cells(grid_row, F.col("rows"), grid_column, F.col("columns"))
            ),
        )
        .withColumn("probe", grid_row.eqNullSafe(F.col("cell_row")))
        .withColumn("target", grid_column == F.col("cell_column"))
        .groupBy("group", "cell_row", "cell_column")
    )
    edges = cells.applyInArrow(
        lambda cell: _verify_tile_pair(cell, how.threshold), "a long, b long"
    )
    return materialize(edges, "links")


def _plan_grids(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Compute each group's grid dimensions: ``rows`` of probes and ``columns`` of members.

    Partitions are sized to fit ``tile_shingles``. A group that would still be a straggler gets more
    columns, as long as its replicated probes stay smaller than the group itself.
    """
    size = F.sum("size")
    probe_size = F.sum(F.when(F.col("probe"), F.col("size")))
    size_per_task = (members.agg(size).first()[0] or 0) // get_shuffle_partitions(
        members.sparkSession
    ) + 1
    skew_splits = F.least(
        num_partitions_for(size, size_per_task), (size / probe_size).cast("int")
    )
    return members.groupBy("group").agg(
        num_partitions_for(probe_size, tile_shingles).alias("rows"),
        F.greatest(num_partitions_for(size, tile_shingles), skew_splits).alias(
            "columns"
        ),
    )


def _verify_tile_pair(cell: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of probe-target edges, verified by exact weighted Jaccard."""
    shingles, offsets = unpack_rows(cell["shingles"], np.uint64)
    weights, _ = unpack_rows(cell["weights"], np.float32)
    nodes, totals, is_target = (
        cell[name].to_numpy() for name in ("node", "total", "target")
    )
    labels = cell["component"].to_numpy().copy()
    sizes = np.diff(offsets)
    shared_totals = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
    codes, distinct_shingles = pd.factorize(shingles)
    probe_weights = np.zeros(len(distinct_shingles), np.float32)
    edges = []

    def meets_threshold(overlap: np.ndarray, combined_weight: np.ndarray) -> np.ndarray:
        return overlap >= (threshold - _EPSILON) * (combined_weight - overlap)

    for probe in np.flatnonzero(cell["probe"].to_numpy()):
        can_match = meets_threshold(
            np.minimum(shared_totals, shared_totals[probe]), totals + totals[probe]
        )
        candidates = np.flatnonzero(is_target & can_match & (labels != labels[probe]))
        if not len(candidates):
            continue
        probe_slice = slice(*offsets[probe : probe + 2])
        indices = ranges(offsets[candidates], sizes[candidates])
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(probe_weights[codes[indices]], weights[indices])
        probe_weights[codes[probe_slice]] = 0
        overlaps = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.float64
        )
        matches = candidates[
            meets_threshold(overlaps, totals[candidates] + totals[probe])
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, matched_labels)] = labels[probe]
        edges += [(probe, match) for match in matches[first_indices]]
    a, b = nodes[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"a": a, "b": b})
