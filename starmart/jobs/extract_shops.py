"""Land API pulls from multiple stores as daily snapshots of products, users, orders and dates.

Each pull is landed in full or not at all. Files are sorted by ``store_id`` rather than partitioned
by it, because a partition per store would create millions of small files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.jobs.attempts import run_each_table
from starmart.operators.calendar import build_calendar, today
from starmart.operators.frames import union_with_label, union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.snapshots import SNAPSHOT_DATE_COLUMN, list_snapshot_dates
from starmart.schemas import API_RECORDS, STORES_STAR
from starmart.session import materialize
from starmart.sources import records
from starmart.sources.pages import PULL_KEYS
from starmart.sources.records import STORE_SNAPSHOT_KEYS
from starmart.storage.lake import Lake, LakeTable
from starmart.storage.warehouse import StoredTable, Warehouse

PULL_OUTCOMES = "pull_outcomes"
PULL_REFUSALS = "pull_refusals"
REJECTED_RECORDS = "rejected_records"

# Maps each lake table to its API endpoint and the function that flattens its records into rows.
_ENDPOINT_TABLES = {
    "products": ("products", records.product_rows),
    "users": ("users", records.user_rows),
    "orders": ("carts", records.order_lines),
}


class _EndpointResult(NamedTuple):
    """Rejected records and pull statuses for one endpoint."""

    rejected: DataFrame
    pulls: DataFrame


def extract_shops(
    responses_df: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    dates_df: DataFrame | None = None,
) -> DataFrame:
    """Land all valid pulls and return each pull's ``status`` and ``row_count`` in the lake.

    The status is ``incomplete`` (the record count differs from the stated total), ``invalid`` (a
    record lacks a required field), ``empty`` or ``landed``. In the warehouse's audit layer, this
    report is written to ``pull_outcomes``, rejection reasons to ``pull_refusals``, and invalid
    records to ``rejected_records``. Re-extracting a store and date overwrites only that snapshot.
    The calendar ``dates_df`` is landed once per snapshot date and shared by all stores.
    """
    known_responses_df = responses_df.filter(F.col("endpoint").isin(*API_RECORDS))
    snapshot_dates = list_snapshot_dates(known_responses_df) or [today()]

    def extract_table(name: str) -> _EndpointResult | None:
        table = lake.table(STORES_STAR.name, name)
        if name in _ENDPOINT_TABLES:
            return _land_pulls(known_responses_df, table, snapshot_dates)
        calendar_df = build_calendar(lake.spark) if dates_df is None else dates_df
        return table.land_snapshots(
            calendar_df.withColumn(
                SNAPSHOT_DATE_COLUMN, F.explode(F.lit(snapshot_dates))
            )
        )

    results = run_each_table(lake.spark, STORES_STAR.tables, extract_table)
    pulls_df = union_with_label(
        {name: results[name].pulls for name in _ENDPOINT_TABLES}, "table_name"
    )
    rejected_df = union_by_name(results[name].rejected for name in _ENDPOINT_TABLES)

    def write_audit_table(name: str) -> None:
        table = warehouse.table("audit", name)
        if name == PULL_OUTCOMES:
            table.replace(_outcomes(pulls_df, lake, snapshot_dates))
        else:
            audit_df = (
                rejected_df
                if name == REJECTED_RECORDS
                else _summarize_rejected_pulls(pulls_df, rejected_df)
            )
            _replace_pulls(table, audit_df, pulls_df, snapshot_dates)

    run_each_table(
        lake.spark, [PULL_REFUSALS, PULL_OUTCOMES, REJECTED_RECORDS], write_audit_table
    )
    return warehouse.read("audit", PULL_OUTCOMES)


def _validate_pulls(
    records_df: DataFrame, responses_df: DataFrame, endpoint: str
) -> DataFrame:
    """Return ``record_count``, ``stated_total`` and ``status`` per pull, even with no response."""
    has_rows = (
        F.size("record.products") > 0
        if endpoint == "carts"
        else F.isnotnull("record_index")
    )
    requested_df = responses_df.filter(F.col("endpoint") == endpoint).select(*PULL_KEYS)
    record_count = F.count("record_index")
    stated_total = F.max("stated_total")
    status = (
        F.when(~record_count.eqNullSafe(stated_total), "incomplete")
        .when(F.bool_or(~records.is_valid_record()), "invalid")
        .when(F.bool_or(has_rows), "landed")
        .otherwise("empty")
    )
    return (
        records_df.unionByName(requested_df, allowMissingColumns=True)
        .groupBy(*PULL_KEYS)
        .agg(
            record_count.alias("record_count"),
            stated_total.alias("stated_total"),
            status.alias("status"),
        )
    )


def _land_pulls(
    responses_df: DataFrame, table: LakeTable, snapshot_dates: Sequence[date]
) -> _EndpointResult:
    endpoint, flatten = _ENDPOINT_TABLES[table.name]
    records_df = materialize(records.read_records(responses_df, endpoint), endpoint)
    pulls_df = materialize(_validate_pulls(records_df, responses_df, endpoint), "pulls")
    valid_keys_df = pulls_df.filter(F.col("status") == "landed").select(
        *STORE_SNAPSHOT_KEYS
    )

    snapshot_df = lookup_join(
        flatten(records_df), valid_keys_df, STORE_SNAPSHOT_KEYS, "left_semi"
    )
    if table.batches():
        snapshot_df = snapshot_df.unionByName(
            lookup_join(
                table.read_days(snapshot_dates),
                valid_keys_df,
                STORE_SNAPSHOT_KEYS,
                "left_anti",
            )
        )
    table.land_snapshots(
        snapshot_df.sortWithinPartitions(SNAPSHOT_DATE_COLUMN, "store_id"),
        snapshot_dates,
    )
    return _EndpointResult(records.rejected_records(records_df, endpoint), pulls_df)


def _outcomes(
    pulls_df: DataFrame, lake: Lake, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return the status and current lake row count for each pull and each store's calendar."""
    join_keys = [*STORE_SNAPSHOT_KEYS, "table_name"]
    row_count = F.count("*").alias("row_count")

    def read_snapshots(name: str) -> DataFrame:
        return lake.table(STORES_STAR.name, name).read_days(snapshot_dates)

    lake_rows_df = union_with_label(
        {
            name: read_snapshots(name).select(*STORE_SNAPSHOT_KEYS)
            for name in _ENDPOINT_TABLES
        },
        join_keys[-1],
    )
    pull_counts_df = pulls_df.join(
        lake_rows_df.groupBy(*join_keys).agg(row_count), join_keys, "left"
    )
    landed_count = F.when(F.col("status") == "landed", F.col("row_count")).otherwise(0)
    report_df = pull_counts_df.select(
        *join_keys, "status", landed_count.alias("row_count")
    )
    date_counts_df = (
        read_snapshots("dates").groupBy(SNAPSHOT_DATE_COLUMN).agg(row_count)
    )
    # Safe to broadcast: there is only one row per snapshot date.
    calendars_df = (
        pulls_df.select(*STORE_SNAPSHOT_KEYS)
        .distinct()
        .join(F.broadcast(date_counts_df), SNAPSHOT_DATE_COLUMN)
    )
    labels = {"table_name": F.lit("dates"), "status": F.lit("landed")}
    return report_df.unionByName(calendars_df.withColumns(labels))


def _summarize_rejected_pulls(pulls_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return one row per rejected pull, ``reason`` and ``field_name``."""
    pull_columns = [*PULL_KEYS, "record_count", "stated_total"]
    field_errors_df = (
        rejected_df.select(*PULL_KEYS, F.inline("faults"))
        .groupBy(*PULL_KEYS, "reason", "field_name")
        .agg(F.count("*").alias("bad_records"))
        .join(pulls_df.select(*pull_columns), PULL_KEYS)
    )
    status = F.col("status")
    incomplete_df = pulls_df.filter(status == "incomplete").select(
        *pull_columns, status.alias("reason")
    )
    return field_errors_df.unionByName(incomplete_df, allowMissingColumns=True)


def _replace_pulls(
    table: StoredTable,
    audit_df: DataFrame,
    pulls_df: DataFrame,
    snapshot_dates: Sequence[date],
) -> None:
    """Replace the table's rows for the given pulls with ``audit_df``."""
    if table.exists():
        audit_df = audit_df.unionByName(
            lookup_join(
                table.read_partitions(snapshot_dates), pulls_df, PULL_KEYS, "left_anti"
            )
        )
    table.replace_partitions(audit_df, SNAPSHOT_DATE_COLUMN, snapshot_dates)
