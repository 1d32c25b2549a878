"""Scratch lakes and warehouses for the queries, and the schedule on which they replay history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.attempts import run_each_table
from starmart.operators.calendar import today
from starmart.operators.snapshots import SNAPSHOT_DATE_COLUMN
from starmart.session import create_scratch_folder
from starmart.settings import Settings
from starmart.sources.exports import filter_by_commit_time
from starmart.storage.lake import Lake, LakeTable
from starmart.storage.warehouse import Warehouse

# History is replayed as three runs: one at each of these cutoffs, and a final one with no cutoff.
FIRST_RUN = datetime(2024, 1, 1)
SECOND_RUN = datetime(2024, 7, 1)
RUN_TIMES = (FIRST_RUN, SECOND_RUN, None)


def split_sales_by_run(sales: DataFrame) -> list[DataFrame]:
    """Split sales by commit time into one incremental batch per run."""
    return [
        filter_by_commit_time(sales, start, end)
        for start, end in pairwise([None, *RUN_TIMES])
    ]


def create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, create_scratch_folder(spark, "lake").path)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    root = create_scratch_folder(spark, "warehouse")
    return Warehouse(spark, root.path, root.name)


def create_scratch_settings(
    spark: SparkSession, source: str, exports_dir: str
) -> Settings:
    """Create settings for a pipeline that reads exported tables and writes to a scratch folder."""
    root = create_scratch_folder(spark, "pipeline")
    return Settings(
        source, f"{root.path}/lake", f"{root.path}/warehouse", root.name, exports_dir
    )


def land_all_snapshots(table: LakeTable, snapshots: DataFrame) -> LakeTable:
    """Write all snapshots to ``table``. If it has none, write an empty one so it is readable."""
    table.land_snapshots(snapshots)
    if not table.batches():
        table.land_snapshot(snapshots.drop(SNAPSHOT_DATE_COLUMN), today())
    return table


def create_staged_warehouse(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Warehouse:
    """Create a scratch warehouse with ``tables`` loaded into its staging layer."""
    warehouse = create_scratch_warehouse(spark)
    run_each_table(
        spark, tables, lambda name: warehouse.store("staging", name, tables[name])
    )
    return warehouse
