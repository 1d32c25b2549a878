"""Queries that run individual extract and load steps so their output can be inspected."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import iso_text
from starmart.jobs import load
from starmart.jobs.extract_sales import write_new_sales
from starmart.operators import high_water
from starmart.operators.calendar import today
from starmart.operators.frames import create_literal_df
from starmart.pipelines import Pipeline, create_pipeline
from starmart.queries.workspace import (
    FIRST_RUN,
    RUN_TIMES,
    SECOND_RUN,
    land_all_snapshots,
    create_scratch_lake,
    create_scratch_settings,
    create_scratch_warehouse,
)
from starmart.schemas import (
    BOOLEAN,
    TIMESTAMP_NTZ,
    SALES,
    SALES_STAR,
    SHOP_STAR,
    STRING,
    LONG,
    columns,
)
from starmart.sources.exports import ExportedSales, Exports, filter_by_commit_time
from starmart.storage.lake import Lake, LakeTable
from starmart.storage.writing import time_from_text


def extract_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sales extract twice and return the second run's landed row count per table."""
    first_pipeline, second_pipeline = _create_sales_pipelines(
        spark, folder, [SECOND_RUN, None]
    )
    first_pipeline.extract()
    return second_pipeline.extract()


def lake_snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write all user snapshots to date partitions in the lake and read them back."""
    return _land_shop_table(spark, folder, "users").read_history()


def lake_scan_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest order snapshot from the lake without scanning older ones."""
    return _land_shop_table(spark, folder, "orders").read_latest()


def bookmark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and bookmark of each non-empty batch from three sales extracts."""
    batches = (
        _run_sales_extracts(spark, folder, RUN_TIMES).table("sales", "sales").batches()
    )
    rows = [(batch.row_count, time_from_text(batch.high_water)) for batch in batches]
    batch_stats = create_literal_df(
        spark, rows, columns(row_count=LONG, bookmark=TIMESTAMP_NTZ)
    )
    return batch_stats.filter(F.col("row_count") > 0)


def concat_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full and incremental batches from three sales extracts as one table."""
    return (
        _run_sales_extracts(spark, folder, RUN_TIMES)
        .table("sales", "sales")
        .read_rows()
    )


def timestamp_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip commit timestamps through the ISO bookmark format and derive the commit date."""
    sales = Exports(spark, folder)["sales_facts"]
    formatted = sales.select(
        "committed_at", iso_text(F.col("committed_at")).alias("iso_text")
    )
    parsed = formatted.withColumn("read_back", F.col("iso_text").cast(TIMESTAMP_NTZ))
    return parsed.withColumn("commit_date", F.to_date("read_back"))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sales extract and load, and return the load result for each core table."""
    (pipeline,) = _create_sales_pipelines(spark, folder, [None])
    pipeline.extract()
    return pipeline.load().to_frame()


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest order snapshot twice and return the staged, loaded and skipped row counts."""
    lake = create_scratch_lake(spark)
    warehouse = create_scratch_warehouse(spark)
    land_all_snapshots(
        lake.table("shop", "orders"), Exports(spark, folder)["shop_orders"]
    )
    for _ in range(2):
        load.load_table(SHOP_STAR, "orders", lake, warehouse)
    return load.read_load_log(warehouse).drop("load_date")


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Point the users staging table at the latest lake snapshot and return its rows."""
    warehouse = create_scratch_warehouse(spark)
    load.stage_latest_snapshot(
        SHOP_STAR, _land_shop_table(spark, folder, "users"), warehouse
    )
    return warehouse.read("staging", "users")


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension and read it by its qualified catalog name."""
    lake = create_scratch_lake(spark)
    warehouse = create_scratch_warehouse(spark)
    customers = Exports(spark, folder)["sales_customers"]
    lake.table("sales", "customers").land_snapshot(customers, today())
    load.load_table(SALES_STAR, "customers", lake, warehouse)
    return spark.table(warehouse.qualified("core", "dim_customers"))


def table_has_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the sales fact table has rows before and after its initial load."""
    lake = _run_sales_extracts(spark, folder, [None])
    warehouse = create_scratch_warehouse(spark)
    results = [("before", warehouse.table("core", "fct_sales").has_rows())]
    load.load_table(SALES_STAR, "sales", lake, warehouse)
    results.append(("after", warehouse.table("core", "fct_sales").has_rows()))
    return create_literal_df(
        spark, results, columns(first_load=STRING, has_rows=BOOLEAN)
    )


def fact_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact table after an initial full load, including rows with null dates."""
    return _run_sales_loads(spark, folder, [None])


def fact_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact table after loading a full batch and an incremental batch."""
    return _run_sales_loads(spark, folder, [FIRST_RUN, None])


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum ``time_id`` and the row count across all sales."""
    return high_water.compute_high_water_mark(
        Exports(spark, folder)["sales_facts"], "time_id"
    )


def filter_above_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales committed since the second run that are above the previous high-water mark."""
    sales = Exports(spark, folder)["sales_facts"]
    staged = filter_by_commit_time(sales, since=SECOND_RUN)
    target = filter_by_commit_time(sales, before=SECOND_RUN)
    return high_water.filter_new_rows(staged, target, "time_id")


def _land_shop_table(spark: SparkSession, folder: str, name: str) -> LakeTable:
    snapshots = Exports(spark, folder)[f"shop_{name}"]
    return land_all_snapshots(create_scratch_lake(spark).table("shop", name), snapshots)


def _create_sales_pipelines(
    spark: SparkSession, folder: str, run_times: Sequence[datetime | None]
) -> list[Pipeline]:
    settings = create_scratch_settings(spark, "sales", folder)
    return [
        create_pipeline(spark, replace(settings, committed_before=run_time))
        for run_time in run_times
    ]


def _run_sales_extracts(
    spark: SparkSession, folder: str, run_times: Sequence[datetime | None]
) -> Lake:
    lake = create_scratch_lake(spark)
    for run_time in run_times:
        write_new_sales(
            ExportedSales(Exports(spark, folder), run_time), lake, today()
        ).publish()
    return lake


def _run_sales_loads(
    spark: SparkSession, folder: str, run_times: Sequence[datetime | None]
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    load.load_table(
        SALES_STAR, "sales", _run_sales_extracts(spark, folder, run_times), warehouse
    )
    return warehouse.read("core", "fct_sales").select(*SALES.names)
