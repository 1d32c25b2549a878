"""Operators on tables that store one full snapshot per ``snapshot_date``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.session import materialize

SNAPSHOT_DATE_COLUMN = "snapshot_date"


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot, without the snapshot date column."""
    latest_date = snapshots.agg(F.max(SNAPSHOT_DATE_COLUMN)).scalar()
    return snapshots.filter(F.col(SNAPSHOT_DATE_COLUMN) == latest_date).drop(
        SNAPSHOT_DATE_COLUMN
    )


def get_oldest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the oldest snapshot, without the snapshot date column."""
    oldest_date = snapshots.agg(F.min(SNAPSHOT_DATE_COLUMN)).scalar()
    return snapshots.filter(F.col(SNAPSHOT_DATE_COLUMN) == oldest_date).drop(
        SNAPSHOT_DATE_COLUMN
    )


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Collect the snapshot dates in ascending order. There is at most one per calendar day."""
    return sorted(
        row[SNAPSHOT_DATE_COLUMN]
        for row in snapshots.select(SNAPSHOT_DATE_COLUMN).distinct().collect()
    )


def get_snapshot(snapshots: DataFrame, snapshot_date: date) -> DataFrame:
    return snapshots.filter(F.col(SNAPSHOT_DATE_COLUMN) == F.lit(snapshot_date)).drop(
        SNAPSHOT_DATE_COLUMN
    )


def build_change_feed(
    snapshots: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between consecutive snapshots.

    A key may have multiple rows in a snapshot. An attribute counts as changed when its set of
    values across those rows differs, and is then listed in ``changed_columns``. Null keys are
    ignored.
    """
    change_keys = [SNAPSHOT_DATE_COLUMN, key]
    presence_aggs = [F.max("_before").alias("_before"), F.max("_after").alias("_after")]
    is_unmatched = F.col("_before") != F.col("_after")

    aligned = _align_adjacent_snapshots(snapshots).filter(F.col(key).isNotNull())
    versions = materialize(
        aligned.groupBy(*change_keys, *attributes).agg(*presence_aggs), "row_versions"
    )
    # Compare whole rows first, so only the few keys that differ need to be unpivoted.
    candidate_changes = versions.filter(is_unmatched).select(*change_keys).distinct()
    unpivoted = lookup_join(
        versions, candidate_changes, change_keys, "left_semi"
    ).unpivot(
        [*change_keys, "_before", "_after"],
        [F.col(name).cast("string").alias(name) for name in attributes],
        "_attribute",
        "_value",
    )
    changed_cols = [
        F.max(F.when(is_unmatched & (F.col("_attribute") == name), name))
        for name in attributes
    ]
    changes = (
        unpivoted.groupBy(*change_keys, "_attribute", "_value")
        .agg(*presence_aggs)
        .groupBy(*change_keys)
        .agg(*presence_aggs, F.concat_ws(",", *changed_cols).alias("_differing"))
        .filter(F.col("_differing") != "")
    )
    change_type = (
        F.when(~F.col("_before"), "added")
        .when(~F.col("_after"), "removed")
        .otherwise("changed")
    )
    return changes.select(
        *change_keys,
        change_type.alias("change_type"),
        F.when(~is_unmatched, F.col("_differing")).alias("changed_columns"),
    )


def _align_adjacent_snapshots(snapshots: DataFrame) -> DataFrame:
    """Emit each row as the ``_after`` image of its own date and the ``_before`` image of the next."""
    date_window = Window.orderBy(SNAPSHOT_DATE_COLUMN)
    date_pairs = (
        snapshots.select(SNAPSHOT_DATE_COLUMN)
        .distinct()
        .select(
            F.lag(SNAPSHOT_DATE_COLUMN).over(date_window).alias("_earlier"),
            F.col(SNAPSHOT_DATE_COLUMN).alias("_later"),
        )
        .dropna()
        .select(
            F.explode(F.array("_earlier", "_later")).alias(SNAPSHOT_DATE_COLUMN),
            "_later",
        )
    )
    # Safe to broadcast: there are at most two rows per snapshot date.
    return (
        snapshots.join(F.broadcast(date_pairs), SNAPSHOT_DATE_COLUMN)
        .withColumn("_after", F.col(SNAPSHOT_DATE_COLUMN) == F.col("_later"))
        .withColumn("_before", ~F.col("_after"))
        .withColumn(SNAPSHOT_DATE_COLUMN, F.col("_later"))
    )
