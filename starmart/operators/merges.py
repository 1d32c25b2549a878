"""Strategies for merging a full snapshot into an existing table. Each returns the updated table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import filter_unmatched
from starmart.operators.ranking import max_row_per_key


def upsert_scd1(
    existing: DataFrame | None,
    snapshot: DataFrame,
    snapshot_date: date,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Upsert a snapshot into an SCD Type 1 dimension.

    Returns one row per key ever seen, with ``first_seen``, ``last_seen`` and ``is_active``. All
    attributes come from the latest row, so nulls overwrite older values. Duplicate keys in the
    snapshot are resolved by keeping the maximum row ordered by ``attributes``.
    """
    records = snapshot.filter(F.col(key).isNotNull()).select(
        key,
        *attributes,
        F.lit(snapshot_date).alias("first_seen"),
        F.lit(snapshot_date).alias("last_seen"),
    )
    if existing is not None:
        records = records.unionByName(existing.drop("is_active"))
    merged = records.groupBy(key).agg(
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct("last_seen", *attributes)).alias("_newest"),
    )
    return merged.select(key, "first_seen", "_newest.*").withColumn(
        "is_active", F.col("last_seen") == F.lit(snapshot_date)
    )


def merge_scd2(
    existing: DataFrame | None,
    snapshot: DataFrame,
    snapshot_date: date,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Merge a snapshot into an SCD Type 2 dimension.

    Returns one row per key and run of consecutive snapshots with the same ``tracked_cols`` values.
    A changed or missing key has its current version closed at ``snapshot_date``; a changed, new or
    reappearing key gets a new version. Duplicate keys in the snapshot are resolved by keeping the
    maximum row ordered by ``tracked_cols``.
    """
    versions = max_row_per_key(
        snapshot.filter(F.col(key).isNotNull()), [key], tracked_cols
    ).withColumns(
        {"valid_from": F.lit(snapshot_date), "valid_to": F.lit(None).cast("date")}
    )
    if existing is not None:
        versions = versions.unionByName(existing.select(*versions.columns))

    # A key has at most one row per snapshot, which bounds the window size.
    version_window = Window.partitionBy(key).orderBy("valid_from")
    current_values = F.when(F.col("valid_to").isNull(), F.struct(*tracked_cols))
    is_incoming = F.col("valid_from") == F.lit(snapshot_date)
    compared = versions.withColumns(
        {
            "_repeats": current_values.eqNullSafe(
                F.lag(current_values).over(version_window)
            ),
            "_confirmed": current_values.eqNullSafe(
                F.lead(current_values).over(version_window)
            ),
        }
    )
    valid_to = F.coalesce(
        "valid_to", F.when(~is_incoming & ~F.col("_confirmed"), F.lit(snapshot_date))
    )
    return compared.filter(~(is_incoming & F.col("_repeats"))).select(
        key,
        "valid_from",
        valid_to.alias("valid_to"),
        F.row_number().over(version_window).cast("long").alias("version_no"),
        valid_to.isNull().alias("is_current"),
        *tracked_cols,
    )


def overwrite_by_key(
    existing: DataFrame | None, snapshot: DataFrame, snapshot_date: date, key: str
) -> DataFrame:
    """Replace all existing rows for each key in the snapshot, dropping rows with null keys.

    Keys missing from the snapshot are soft-deleted: they keep their rows and ``last_seen`` date
    and are flagged with ``is_deleted``.
    """
    incoming = snapshot.filter(F.col(key).isNotNull()).withColumns(
        {"last_seen": F.lit(snapshot_date), "is_deleted": F.lit(False)}
    )
    if existing is None:
        return incoming
    deleted = filter_unmatched(existing, incoming, [key])
    return incoming.unionByName(deleted.withColumn("is_deleted", F.lit(True)))
