"""Idempotent merges of snapshots and batches into stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import merges
from starmart.plans.sales import aggregate_monthly_product_sales
from starmart.session import materialized
from starmart.storage.warehouse import StoredTable

# Duplicate ids in a snapshot are resolved by keeping the row that sorts highest on these columns.
PRODUCT_TIEBREAK_COLUMNS = [
    "price",
    "stock",
    "rating",
    "product_name",
    "category",
    "brand",
]
ADDRESS_TIEBREAK_COLUMNS = ["country", "state", "city"]


class OutOfOrderError(ValueError):
    """Raised when a snapshot is older than the latest one applied to the table."""


def merge_products(
    dimension: StoredTable, snapshot: DataFrame, snapshot_date: date
) -> None:
    """Upsert a product snapshot. Missing products are kept as inactive so old orders still join."""
    _merge_snapshot(
        dimension,
        snapshot_date,
        lambda existing: merges.upsert_scd1(
            existing, snapshot, snapshot_date, "product_id", PRODUCT_TIEBREAK_COLUMNS
        ),
    )


def merge_addresses(
    history: StoredTable, snapshot: DataFrame, snapshot_date: date
) -> None:
    """Merge a user snapshot into the SCD Type 2 address history."""
    _merge_snapshot(
        history,
        snapshot_date,
        lambda existing: merges.merge_scd2(
            existing, snapshot, snapshot_date, "user_id", ADDRESS_TIEBREAK_COLUMNS
        ),
    )


def merge_carts(
    fact: StoredTable, quarantine: StoredTable, snapshot: DataFrame, snapshot_date: date
) -> None:
    """Merge an order snapshot by ``cart_id`` and quarantine lines with a null ``cart_id``."""
    _merge_snapshot(
        fact,
        snapshot_date,
        lambda existing: merges.overwrite_by_key(
            existing, snapshot, snapshot_date, "cart_id"
        ),
    )
    null_key_df = snapshot.filter(F.col("cart_id").isNull()).withColumn(
        "snapshot_date", F.lit(snapshot_date)
    )
    quarantine.append(null_key_df, snapshot_date.toordinal())


def _merge_snapshot(
    table: StoredTable,
    snapshot_date: date,
    merge_fn: Callable[[DataFrame | None], DataFrame],
) -> None:
    batch = snapshot_date.toordinal()
    if table.has_applied(batch):
        return
    if table.exists() and batch < table.version.greatest_batch:
        latest_date = date.fromordinal(table.version.greatest_batch)
        raise OutOfOrderError(
            f"{table.name} is at {latest_date} and cannot take the snapshot of {snapshot_date}"
        )
    table.replace(merge_fn(table.read() if table.exists() else None), batch)


def merge_partitions(
    table: StoredTable,
    incoming_df: DataFrame,
    partition_column: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: int,
) -> None:
    """Merge ``incoming_df`` into the affected partitions, leaving all others unchanged.

    ``partition_column`` is the date column by which the table is partitioned.
    """
    if table.has_applied(batch):
        return
    if not table.exists():
        table.replace_partitions(
            incoming_df.hint("rebalance", partition_column),
            partition_column,
            batch=batch,
        )
        return
    with materialized(incoming_df, "incoming") as batch_df:
        affected_partitions = [
            row[partition_column]
            for row in batch_df.select(partition_column).distinct().collect()
        ]
        merged_df = merge_fn(
            table.read_partitions(affected_partitions).unionByName(batch_df)
        )
        table.replace_partitions(
            merged_df.hint("rebalance", partition_column),
            partition_column,
            affected_partitions,
            batch,
        )


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their data types."""
    measures = [field for field in df.schema if field.name not in keys]
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]
    return df.groupBy(*keys).agg(*sum_exprs)


def merge_running_totals(
    table: StoredTable,
    batch_totals: DataFrame,
    keys: Sequence[str],
    batch: int,
    partition_column: str | None = None,
) -> None:
    """Add a batch's totals, one row per key, to a table of running totals.

    If ``partition_column`` (one of ``keys``) is given, only the affected partitions are rewritten.
    """
    if partition_column:
        merge_partitions(
            table,
            batch_totals,
            partition_column,
            lambda df: sum_by_keys(df, keys),
            batch,
        )
    elif not table.has_applied(batch):
        totals = (
            sum_by_keys(table.read().unionByName(batch_totals), keys)
            if table.exists()
            else batch_totals
        )
        table.replace(totals, batch)


def refresh_product_mart(mart: StoredTable, sales: DataFrame, batch: int) -> None:
    """Add a batch of sales, including late-arriving ones, to the monthly product mart."""
    merge_running_totals(
        mart,
        aggregate_monthly_product_sales(sales),
        ["sale_month", "prod_id"],
        batch,
        "sale_month",
    )


def add_inferred_members(dimension: StoredTable, facts: DataFrame, key: str) -> int:
    """Append an inferred member for each fact key that is missing from the dimension.

    All columns except the key and ``is_inferred`` are null. Returns the number of rows added.
    """
    members = dimension.read()
    missing_keys = facts.select(key).dropna().distinct().join(members, key, "left_anti")
    inferred_members = members.limit(0).unionByName(
        missing_keys.withColumn("is_inferred", F.lit(True)), allowMissingColumns=True
    )
    return dimension.append(inferred_members).rows_written
