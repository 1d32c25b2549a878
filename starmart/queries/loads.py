"""Queries that load the warehouse from the lake, including end-to-end pipeline runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import sum_amounts, coalesce_zero
from starmart.jobs import load, repair
from starmart.jobs.attempts import TablesFailedError, run_each_table
from starmart.jobs.lookback import reload_recent_days
from starmart.jobs.quarantine import load_validated
from starmart.operators import high_water
from starmart.operators.calendar import build_calendar, today
from starmart.operators.frames import isin_null_safe, create_literal_df, union_by_name
from starmart.operators.snapshots import (
    SNAPSHOT_DATE_COLUMN,
    list_snapshot_dates,
    get_snapshot,
)
from starmart.pipelines import Pipeline, create_pipeline
from starmart.plans.shop import build_product_dimension
from starmart.quality.rules import SALE_RULES
from starmart.queries.workspace import (
    RUN_TIMES,
    SECOND_RUN,
    split_sales_by_run,
    land_all_snapshots,
    create_scratch_lake,
    create_scratch_settings,
    create_scratch_warehouse,
)
from starmart.reports.revenue import daily_control_totals
from starmart.schemas import (
    TIMESTAMP_NTZ,
    SALES,
    SALES_STAR,
    SHOP_STAR,
    STRING,
    LONG,
    columns,
)
from starmart.session import materialize
from starmart.sources.exports import Exports, filter_by_commit_time
from starmart.storage.writing import time_from_text


def shop_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the shop warehouse once per snapshot date and return the row counts of each load."""
    lake = create_scratch_lake(spark)
    warehouse = create_scratch_warehouse(spark)
    exports = Exports(spark, folder)
    lake_tables = run_each_table(
        spark,
        ["products", "users", "orders"],
        lambda name: land_all_snapshots(
            lake.table("shop", name), exports[f"shop_{name}"]
        ),
    )
    batches = [
        batch
        for table in lake_tables.values()
        for batch in table.batches()
        if batch.row_count
    ]
    snapshot_dates = sorted({time_from_text(batch.snapshot_date) for batch in batches})
    if snapshot_dates:
        lake.table("shop", "dates").land_snapshot(
            build_calendar(spark), snapshot_dates[0]
        )
    for snapshot_date in snapshot_dates:
        load.load_warehouse(SHOP_STAR, lake, warehouse, as_of=snapshot_date).check()
    count_columns = ["staged_rows", "loaded_rows", "table_rows"]
    return load.read_load_log(warehouse).select(
        "load_date", "table_name", *count_columns
    )


def sales_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact table after loads with one, two and zero pending batches."""
    lake = create_scratch_lake(spark)
    warehouse = create_scratch_warehouse(spark)
    exports = Exports(spark, folder)
    run_each_table(
        spark,
        SALES_STAR.dimensions,
        lambda name: lake.table("sales", name).land_snapshot(
            exports[f"sales_{name}"], today()
        ),
    )
    lake_table = lake.table("sales", "sales")
    first_batch, *later_batches = split_sales_by_run(exports["sales_facts"])
    for pending_batches in ([first_batch], later_batches, []):
        for sales in pending_batches:
            lake_table.publish_deltas(
                lake_table.write(sales.select(*SALES.names), today(), "time_id")
            )
        load.load_warehouse(SALES_STAR, lake, warehouse).check()
    return warehouse.read("core", "fct_sales")


def orders_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order fact table after its last load is interrupted, restarted and replayed."""
    lake = create_scratch_lake(spark)
    warehouse = create_scratch_warehouse(spark)
    orders = Exports(spark, folder)["shop_orders"].withColumn(
        "came_from", F.col(SNAPSHOT_DATE_COLUMN)
    )
    lake_table = land_all_snapshots(lake.table("shop", "orders"), orders)
    for batch in lake_table.batches()[:-1]:
        load.load_table(
            SHOP_STAR, "orders", lake, warehouse, time_from_text(batch.snapshot_date)
        )

    # Simulate an interrupted load: write about half of the rows without publishing them.
    fact_table = warehouse.table("core", "fct_orders")
    new_rows = load.get_rows_to_append(SHOP_STAR, warehouse, lake_table.read_latest())
    fact_table.prepare_append(new_rows.sample(0.5, seed=0), SHOP_STAR.time_column)

    for _ in ("restart", "replay"):
        load.load_table(SHOP_STAR, "orders", lake, warehouse)
    return warehouse.read("core", "fct_orders").withColumnRenamed(
        "came_from", SNAPSHOT_DATE_COLUMN
    )


def dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the product dimension when the oldest snapshot lands last."""
    lake = create_scratch_lake(spark)
    warehouse = create_scratch_warehouse(spark)
    products = Exports(spark, folder)["shop_products"]
    lake_table = lake.table("shop", "products")
    oldest_date = min(list_snapshot_dates(products), default=today())
    lake_table.land_snapshots(
        products.filter(F.col(SNAPSHOT_DATE_COLUMN) > oldest_date)
    )
    lake_table.land_snapshot(get_snapshot(products, oldest_date), oldest_date)
    load.load_table(SHOP_STAR, "products", lake, warehouse, as_of=oldest_date)
    load.load_table(SHOP_STAR, "products", lake, warehouse)
    return build_product_dimension(warehouse.read("core", "dim_products"))


def pending_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run an append of the sales committed since the second run onto the earlier sales."""
    sales = Exports(spark, folder)["sales_facts"]
    staged = filter_by_commit_time(sales, since=SECOND_RUN)
    target = filter_by_commit_time(sales, before=SECOND_RUN)
    return high_water.preview_append(staged, target, "time_id")


def sales_quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid sales and return the quarantined rows with their rejection reasons."""
    warehouse = create_scratch_warehouse(spark)
    exports = Exports(spark, folder)
    fact_table = warehouse.table("core", "fct_sales")
    quarantine = warehouse.table("audit", "bad_sales")
    sales = exports["sales_facts"].select(*SALES.names)
    load_validated(
        sales, SALE_RULES, exports.sales_dimensions(), fact_table, quarantine, batch=1
    )
    return quarantine.read()


def sales_lookback_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload a 30-day lookback window on each run and return the fact table's daily totals."""
    sales = Exports(spark, folder)["sales_facts"]
    fact_table = create_scratch_warehouse(spark).table("core", "fct_sales")
    for run_time in RUN_TIMES:
        reload_recent_days(
            fact_table,
            filter_by_commit_time(sales, before=run_time).select(*SALES.names),
        )
    return daily_control_totals(fact_table.read())


def sales_fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals before and after repairing a fact table loaded by two bookmark runs."""
    sales = Exports(spark, folder)["sales_facts"]
    fact_table = create_scratch_warehouse(spark).table("core", "fct_sales")
    first_batch = filter_by_commit_time(sales, before=SECOND_RUN)
    later_sales = filter_by_commit_time(sales, since=SECOND_RUN)
    second_batch = high_water.filter_new_rows(
        later_sales, first_batch.dropna(subset="time_id"), "time_id"
    )
    repair.overwrite_day_partitions(
        fact_table, first_batch.union(second_batch).select(*SALES.names)
    )

    def compute_daily_totals(df: DataFrame, suffix: str) -> DataFrame:
        row_count = F.count("*").alias(f"rows_{suffix}")
        amount = sum_amounts("amount_sold")
        return repair.summarize_days(df, row_count, amount.alias(f"amount_{suffix}"))

    totals_before = materialize(
        compute_daily_totals(fact_table.read(), "before"), "days_before"
    )
    repaired_days = repair.repair_days(
        fact_table, sales.select(*SALES.names), summary=totals_before
    )
    is_repaired = isin_null_safe(repair.DATE_COLUMN, repaired_days).eqNullSafe(True)
    # Partitions that were not reloaded are unchanged, so reuse their previous totals.
    carried_over = totals_before.withColumns(
        {
            "rows_after": F.when(~is_repaired, F.col("rows_before")),
            "amount_after": F.when(~is_repaired, F.col("amount_before")),
        }
    )
    combined = union_by_name(
        [
            carried_over,
            compute_daily_totals(fact_table.read_partitions(repaired_days), "after"),
        ],
        allow_missing=True,
    )
    return combined.groupBy(repair.DATE_COLUMN, is_repaired.alias("repaired")).agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("rows_before", "rows_after")
        ],
        *[
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("amount_before", "amount_after")
        ],
    )


def shop_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the shop pipeline from raw API pages, and return each store's category mart."""
    pipeline = create_pipeline(spark, create_scratch_settings(spark, "shop", folder))
    pipeline.run()
    return pipeline.reports()["category"]


def store_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the shop pipeline, and return the failed data quality tests for each store."""
    pipeline = create_pipeline(spark, create_scratch_settings(spark, "shop", folder))
    pipeline.run()
    return pipeline.failed_tests()


def sales_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full and then an incremental sales extract and load, and union the four reports."""
    settings = create_scratch_settings(spark, "sales", folder)
    for run_time in (SECOND_RUN, None):
        pipeline = create_pipeline(spark, replace(settings, committed_before=run_time))
        pipeline.extract()
        pipeline.load()
    reports = []
    for name, report in pipeline.reports().items():
        label, *measures = report.columns
        id_columns = [
            F.lit(name).alias("report"),
            F.col(label).cast("string").alias("label"),
        ]
        reports.append(report.select(*id_columns, *measures))
    return union_by_name(reports, allow_missing=True)


def configured_source_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a config-driven extract and load of order items twice, with different dimensions."""
    settings = create_scratch_settings(spark, "wholesale", folder)
    settings = replace(settings, fact="lineitem", time_column="l_shipdate")
    run_overrides = [
        {
            "dimensions": ["customer", "part", "nation"],
            "committed_before": datetime(2000, 1, 1),
        },
        {"dimensions": ["part", "depot", "supplier"]},
    ]
    rows, seen_tables = [], {}
    for run_number, overrides in enumerate(run_overrides, 1):
        pipeline = create_pipeline(spark, replace(settings, **overrides))
        try:
            landed = dict(pipeline.extract().collect())
        except TablesFailedError as error:
            landed = error.results
        star = replace(
            pipeline.star, tables={name: pipeline.star.tables[name] for name in landed}
        )
        load.load_warehouse(star, pipeline.lake, pipeline.warehouse).check()
        seen_tables |= pipeline.star.tables
        states = run_each_table(
            spark, seen_tables, partial(_table_state, pipeline, landed)
        )
        rows += [(run_number, name, *state) for name, state in states.items()]
    count_fields = dict.fromkeys(["landed_rows", "table_rows", "key_count"], LONG)
    schema = columns(
        run_no=LONG,
        table_name=STRING,
        status=STRING,
        **count_fields,
        bookmark=TIMESTAMP_NTZ,
    )
    return create_literal_df(spark, rows, schema)


def _table_state(pipeline: Pipeline, landed: dict[str, int], name: str) -> tuple:
    """Return a table's run status, landed and total row counts, distinct key count and bookmark."""
    if name in pipeline.star.tables and name not in landed:
        return "failed", None, None, None, None
    df = pipeline.warehouse.read("core", pipeline.star.core_name(name))
    counts = df.agg(F.count("*"), F.count_distinct(df[0])).first()
    bookmark = pipeline.lake.table(pipeline.star.name, name).bookmark()
    return (
        "loaded" if name in landed else "kept",
        landed.get(name, 0),
        *counts,
        bookmark,
    )
