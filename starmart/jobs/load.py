"""Loads the lake into the warehouse: dimensions are replaced, and the fact grows by new rows."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.jobs.attempts import TablesFailedError, try_each_table, format_error
from starmart.operators.frames import (
    get_existing_columns,
    create_empty_df,
    create_literal_df,
)
from starmart.operators.high_water import filter_new_rows_by_group, filter_after_mark
from starmart.operators.joins import lookup_join
from starmart.operators.snapshots import SNAPSHOT_DATE_COLUMN
from starmart.schemas import STRING, LONG, StarSchema, columns
from starmart.storage.lake import Batch, Lake, LakeTable, NoBatchesError
from starmart.storage.warehouse import StoredTable, Version, Warehouse
from starmart.storage.writing import time_from_text

log = logging.getLogger(__name__)


class CorruptBatchError(OSError):
    """Raised when a batch's row count no longer matches the count recorded when it landed."""


@dataclass(frozen=True)
class TableOutcome:
    """Load result for one core table: ``loaded``, ``missing`` from the lake, or ``failed``."""

    table_name: str
    status: str
    table_rows: int | None
    message: str | None


@dataclass(frozen=True)
class LoadReport:
    """The outcome of every table of a load, and the tables that the warehouse then has."""

    warehouse: Warehouse
    outcomes: list[TableOutcome]
    tables: list[str]

    def check(self) -> LoadReport:
        """Raise a single error listing all failures if any table was not loaded."""
        failures = {
            outcome.table_name: outcome.message
            for outcome in self.outcomes
            if outcome.message
        }
        if failures:
            raise TablesFailedError(failures)
        return self

    def to_frame(self) -> DataFrame:
        schema = columns(
            table_name=STRING, status=STRING, table_rows=LONG, message=STRING
        )
        return create_literal_df(
            self.warehouse.spark, map(astuple, self.outcomes), schema
        )


def load_warehouse(
    star: StarSchema, lake: Lake, warehouse: Warehouse, as_of: date | None = None
) -> LoadReport:
    """Load all tables of a star schema. A failed table keeps its data and does not block others.

    Dimensions and snapshot facts load their latest snapshot. A delta fact loads all pending
    batches in order. ``as_of`` replays the load for an earlier date: later batches are ignored,
    and a table that had not landed by then is treated as empty.
    """

    def load(name: str) -> Version:
        return load_table(star, name, lake, warehouse, as_of)

    outcomes = []
    for name, result in try_each_table(lake.spark, star.tables, load).items():
        core_name = star.core_name(name)
        if isinstance(result, Version):
            outcomes.append(TableOutcome(core_name, "loaded", result.table_rows, None))
            continue
        current_version = warehouse.table("core", core_name).version
        status = "missing" if isinstance(result, NoBatchesError) else "failed"
        outcomes.append(
            TableOutcome(
                core_name,
                status,
                current_version and current_version.table_rows,
                format_error(result),
            )
        )
    table_names = [table.name for table in warehouse.tables()]
    log.info("The warehouse holds %s", ", ".join(table_names))
    return LoadReport(warehouse, outcomes, table_names)


def load_table(
    star: StarSchema,
    table_name: str,
    lake: Lake,
    warehouse: Warehouse,
    as_of: date | None = None,
) -> Version:
    """Load one table from the lake through staging into the core layer."""
    lake_table = lake.table(star.name, table_name)
    staging_table = warehouse.table("staging", table_name)
    core_table = warehouse.table("core", star.core_name(table_name))
    notes = {"load_date": as_of.isoformat()} if as_of else {}

    if table_name == star.fact and star.fact_is_delta and lake_table.batches(as_of):
        last_loaded_batch = (
            core_table.version.greatest_batch if core_table.version else None
        )
        for batch in lake_table.batches(as_of):
            if batch.number > (last_loaded_batch or 0):
                stage_batch(lake_table, batch, staging_table)
                append_fact(star, warehouse, batch.number, **notes)
        return core_table.version

    stage_latest_snapshot(star, lake_table, warehouse, as_of)
    if table_name == star.fact:
        return append_fact(star, warehouse, **notes)
    return replace_dimension(core_table, staging_table, **notes)


def stage_batch(
    lake_table: LakeTable, batch: Batch, staging_table: StoredTable, **notes
) -> None:
    """Point the staging table at a lake batch. Batch files are immutable, so no copy is needed."""
    actual_count = lake_table.read_batch(batch).count()
    if actual_count != batch.row_count:
        raise CorruptBatchError(
            f"{batch.path} holds {actual_count} of its {batch.row_count} rows"
        )
    staging_table.point_at(batch.path, batch.columns, batch.row_count, **notes)


def stage_latest_snapshot(
    star: StarSchema,
    lake_table: LakeTable,
    warehouse: Warehouse,
    as_of: date | None = None,
) -> None:
    """Stage the latest snapshot, or the latest per store for a multi-store star schema.

    No data is read or written if nothing has landed since the previous run.
    """
    staging_table = warehouse.table("staging", lake_table.name)
    batches = lake_table.batches(as_of)
    if as_of and not batches:
        later_batches = lake_table.batches()
        empty_df = create_empty_df(lake_table.spark, star.tables[lake_table.name])
        staging_table.replace(
            lake_table.read_batch(later_batches[0]).limit(0)
            if later_batches
            else empty_df
        )
        return
    batch = lake_table.latest(as_of)
    lake_state = [batch.path, batches[-1].number]
    if (
        staging_table.exists()
        and staging_table.version.notes.get("lake_state") == lake_state
    ):
        return
    if star.scope and get_existing_columns(lake_table.read_batch(batch), star.scope):
        latest_dates_table = _newest_days(star, lake_table, batches, warehouse)
        snapshot_df = lake_table.read_days(
            [*map(time_from_text, latest_dates_table.partitions())]
        )
        snapshot_df = lookup_join(
            snapshot_df,
            latest_dates_table.read(),
            [*star.scope, SNAPSHOT_DATE_COLUMN],
            "left_semi",
        )
        staging_table.replace(
            snapshot_df.drop(SNAPSHOT_DATE_COLUMN), lake_state=lake_state
        )
    else:
        stage_batch(lake_table, batch, staging_table, lake_state=lake_state)


def _newest_days(
    star: StarSchema, lake_table: LakeTable, batches: list[Batch], warehouse: Warehouse
) -> StoredTable:
    """Update and return the table of each store's latest snapshot date in ``batches``.

    The table is partitioned by that date and updated incrementally from unprocessed batches. All
    batches are rescanned only when a store's latest snapshot is no longer available, because an
    earlier date is being replayed or the snapshot was overwritten without that store.
    """
    table = warehouse.table("audit", f"{lake_table.name}_newest_days")
    last_batch_number, last_date = (
        table.version.notes["seen_up_to"] if table.exists() else (0, "")
    )
    snapshot_dates = {batch.snapshot_date for batch in batches}
    processed_batches = [
        batch
        for batch in batches
        if batch.number <= last_batch_number and batch.snapshot_date <= last_date
    ]
    processed_dates = {batch.snapshot_date for batch in processed_batches}

    def read_store_dates(dates: set[str]) -> DataFrame:
        return lake_table.read_days([*map(time_from_text, dates)]).select(
            *star.scope, SNAPSHOT_DATE_COLUMN
        )

    store_dates_df = read_store_dates(snapshot_dates - processed_dates)
    if table.exists():
        replaced_df = table.read_partitions({*table.partitions()} - processed_dates)
        is_state_valid = replaced_df.join(
            store_dates_df.distinct(), store_dates_df.columns, "left_anti"
        ).isEmpty()
        store_dates_df = (
            store_dates_df.unionByName(table.read())
            if is_state_valid
            else read_store_dates(snapshot_dates)
        )
    latest_dates_df = store_dates_df.groupBy(*star.scope).agg(
        F.max(SNAPSHOT_DATE_COLUMN).alias(SNAPSHOT_DATE_COLUMN)
    )
    checkpoint = [batches[-1].number, max(snapshot_dates)]
    table.replace_partitions(
        latest_dates_df, SNAPSHOT_DATE_COLUMN, table.partitions(), seen_up_to=checkpoint
    )
    return table


def replace_dimension(
    dimension_table: StoredTable, staging_table: StoredTable, **notes
) -> Version:
    """Replace the dimension with the staged rows, copying only new data stored in the lake."""
    staged_version = staging_table.version
    notes |= {
        "staged_rows": staged_version.table_rows,
        "staged_version": staged_version.number,
    }
    if (
        dimension_table.exists()
        and dimension_table.version.notes.get("staged_version") == staged_version.number
    ):
        version = dimension_table.adopt(dimension_table.version, **notes)
    elif staged_version.rows_written:
        version = dimension_table.adopt(staged_version, **notes)
    else:
        version = dimension_table.replace(staging_table.read(), **notes)
    log.info("Replaced %s with %d rows", dimension_table.name, version.table_rows)
    return version


def get_rows_to_append(
    star: StarSchema, warehouse: Warehouse, staged_df: DataFrame
) -> DataFrame:
    """Return staged rows after the watermark, or all rows if the fact table is missing or empty."""
    fact_table = warehouse.table("core", star.core_name(star.fact))
    if not fact_table.exists() or not fact_table.version.table_rows:
        return staged_df
    if star.scope:
        return filter_new_rows_by_group(
            staged_df,
            _refresh_store_watermarks(star, warehouse),
            star.time_column,
            star.scope,
        )
    return filter_after_mark(
        staged_df, star.time_column, time_from_text(fact_table.version.high_water)
    )


def append_fact(
    star: StarSchema, warehouse: Warehouse, batch: int | None = None, **notes
) -> Version:
    """Append new staged rows to the fact table, committing them atomically with the watermark."""
    fact_table = warehouse.table("core", star.core_name(star.fact))
    staging_table = warehouse.table("staging", star.fact)
    staged_rows = staging_table.version.table_rows
    pending_write = fact_table.prepare_append(
        get_rows_to_append(star, warehouse, staging_table.read()), star.time_column
    )
    version = fact_table.publish(pending_write, batch, staged_rows=staged_rows, **notes)
    log.info(
        "Appended %d of %d staged rows to %s",
        version.rows_written,
        staged_rows,
        fact_table.name,
    )
    if star.scope and version.rows_written:
        _refresh_store_watermarks(star, warehouse)
    return version


def _refresh_store_watermarks(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Update and return each store's ``high_water``, reading only unprocessed loads.

    The watermark table records the last load it processed, so if a run fails right after an
    append, the next append catches up.
    """
    fact_table = warehouse.table("core", star.core_name(star.fact))
    watermark_table = warehouse.table("audit", f"{star.fact}_marks")
    last_processed_load = (
        watermark_table.version.greatest_batch if watermark_table.exists() else 0
    )
    if pending_loads := [
        load for load in map(int, fact_table.partitions()) if load > last_processed_load
    ]:
        event_time = F.col(star.time_column).alias("high_water")
        times_df = fact_table.read_partitions(pending_loads).select(
            *star.scope, event_time
        )
        times_df = (
            times_df.unionByName(watermark_table.read())
            if watermark_table.exists()
            else times_df
        )
        watermarks_df = times_df.groupBy(*star.scope).agg(
            F.max("high_water").alias("high_water")
        )
        watermark_table.replace(watermarks_df, max(pending_loads))
    return watermark_table.read()


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return the staged, loaded, skipped and total row counts for each load of each core table."""
    entries_df = warehouse.journal_entries("core", "load_date date, staged_rows bigint")
    return entries_df.select(
        "table_name",
        F.col("number").alias("load_no"),
        "notes.load_date",
        "notes.staged_rows",
        F.col("rows_written").alias("loaded_rows"),
        (F.col("notes.staged_rows") - F.col("rows_written")).alias("skipped_rows"),
        "table_rows",
    )
