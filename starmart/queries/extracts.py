"""Queries that ingest the sources into a data lake and summarize its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import iso_text, month_start, time_literal
from starmart.functions.money import sum_amounts, sum_subtotals
from starmart.jobs.attempts import run_each_table
from starmart.jobs.extract_sales import extract_sales, write_new_sales
from starmart.jobs.extract_shops import PULL_REFUSALS, extract_shops
from starmart.operators.calendar import today
from starmart.operators.frames import union_with_label, create_empty_df, union_by_name
from starmart.operators.snapshots import SNAPSHOT_DATE_COLUMN, get_snapshot
from starmart.quality.profiles import build_lake_inventory
from starmart.queries.workspace import (
    FIRST_RUN,
    RUN_TIMES,
    SECOND_RUN,
    land_all_snapshots,
    create_scratch_lake,
    create_scratch_warehouse,
)
from starmart.reports.revenue import daily_control_totals
from starmart.schemas import TIMESTAMP_NTZ, MONEY, SALES, SALES_STAR
from starmart.sources.exports import EXPORT_SCHEMAS, ExportedSales, Exports
from starmart.sources.pages import PULL_KEYS
from starmart.storage.writing import time_from_text

# The monetary column summed as each table's control total, to reconcile the load to the cent.
_MONEY_COLUMNS = {
    "products": "prod_list_price",
    "customers": "cust_credit_limit",
    "sales": "amount_sold",
}


def shop_extract_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each store's API pulls as dated snapshots and report the status of every pull."""
    responses = Exports(spark, folder)["api_pages"]
    return extract_shops(
        responses, create_scratch_lake(spark), create_scratch_warehouse(spark)
    )


def shop_pull_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Run the API extract and return all recorded reasons for rejected pulls."""
    warehouse = create_scratch_warehouse(spark)
    extract_shops(
        Exports(spark, folder)["api_pages"], create_scratch_lake(spark), warehouse
    )
    detail_columns = [
        "reason",
        "field_name",
        "bad_records",
        "record_count",
        "stated_total",
    ]
    return warehouse.read("audit", PULL_REFUSALS).select(*PULL_KEYS, *detail_columns)


def sales_extract_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full sales extract and report each table's row count, control total and bookmark."""
    lake = create_scratch_lake(spark)
    extract_sales(ExportedSales(Exports(spark, folder)), lake, today())
    table_stats = {}
    for name in SALES_STAR.tables:
        table = lake.table(SALES_STAR.name, name)
        table_stats[name] = table.read_latest().agg(
            F.count("*").alias("row_count"),
            sum_subtotals(_MONEY_COLUMNS.get(name, F.lit(None).cast(MONEY))).alias(
                "money_total"
            ),
            time_literal(table.bookmark()).cast(TIMESTAMP_NTZ).alias("bookmark"),
        )
    return union_with_label(table_stats, "table_name")


def sales_incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract sales at each run time, then with no cutoff, and report each batch and bookmark."""
    lake = create_scratch_lake(spark)
    exports = Exports(spark, folder)
    run_stats = []
    for run_number, run_time in enumerate([*RUN_TIMES, None], 1):
        run = write_new_sales(ExportedSales(exports, run_time), lake, today()).publish()
        batch_df = (
            run.table.read_batch(run.batch)
            if run.batch
            else create_empty_df(spark, SALES)
        )
        run_stats.append(
            batch_df.agg(
                F.lit(run_number).cast("long").alias("run_no"),
                F.lit("full" if run.is_full else "incremental").alias("extract_mode"),
                F.count("*").alias("row_count"),
                sum_amounts("amount_sold").alias("amount_total"),
                iso_text(time_literal(run.table.bookmark()).cast(TIMESTAMP_NTZ)).alias(
                    "bookmark"
                ),
            )
        )
    return union_by_name(run_stats)


def sales_extract_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Restart an extract that stopped before publishing, and return the lake's daily totals."""
    lake = create_scratch_lake(spark)
    exports = Exports(spark, folder)
    write_new_sales(ExportedSales(exports, FIRST_RUN), lake, today()).publish()
    write_new_sales(ExportedSales(exports, SECOND_RUN), lake, today())
    restarted_run = write_new_sales(ExportedSales(exports), lake, today()).publish()
    return daily_control_totals(restarted_run.table.read_rows())


def lake_scan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the order snapshots, retry the latest, and summarize each from the table history."""
    orders = Exports(spark, folder)["shop_orders"]
    table = land_all_snapshots(
        create_scratch_lake(spark).table("shop", "orders"), orders
    )
    latest_date = time_from_text(table.latest().snapshot_date)
    table.land_snapshot(get_snapshot(orders, latest_date), latest_date)
    return (
        table.read_history()
        .groupBy(SNAPSHOT_DATE_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("cart_id").alias("cart_count"),
            sum_amounts("total").alias("revenue"),
        )
        .withColumn(
            "is_latest", F.col(SNAPSHOT_DATE_COLUMN) == table.latest().snapshot_date
        )
    )


def lake_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both sources into one lake and list each table's columns, types and row count."""
    lake = create_scratch_lake(spark)
    exports = Exports(spark, folder)

    def ingest_table(name: str) -> None:
        table = lake.table(*name.split("_", 1))
        df = exports.as_stored(name)
        if SNAPSHOT_DATE_COLUMN in df.columns:
            land_all_snapshots(table, df)
        else:
            table.land_snapshot(df, today())

    run_each_table(
        spark, [name for name in EXPORT_SCHEMAS if name != "api_pages"], ingest_table
    )
    return build_lake_inventory(lake)


def lake_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write one delta per commit month, compact by sale month, and report monthly statistics."""
    sales = Exports(spark, folder)["sales_facts"]
    table = create_scratch_lake(spark).table("sales", "sales")
    deltas = table.write_days(
        sales.withColumn(SNAPSHOT_DATE_COLUMN, month_start("committed_at")), "time_id"
    )
    table.publish_deltas(*deltas or [table.write(sales, today())])
    table.compact("time_id")

    sale_month = month_start("time_id").alias("sale_month")
    before = table.read_history().groupBy(sale_month)
    before = before.agg(F.count_distinct(SNAPSHOT_DATE_COLUMN).alias("delta_count"))
    compacted_df = table.read_rows().withColumn("file", F.input_file_name())
    after = compacted_df.groupBy(sale_month).agg(
        F.count("*").alias("row_count"),
        sum_amounts("amount_sold").alias("amount_total"),
        F.count_distinct("file").alias("file_count"),
    )
    return after.join(before, after.sale_month.eqNullSafe(before.sale_month)).select(
        after.sale_month, "row_count", "amount_total", "delta_count", "file_count"
    )
