"""Tests for the physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from starmart.queries import merges, quality, reports
from starmart.sources.exports import ExportedSales, Exports
from starmart.sources.records import order_lines, read_records


def explain_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, with children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_report_prunes_columns_and_aggregates_before_join(spread_spark, small_folder):
    report_df = reports.top_products(spread_spark, small_folder)
    operators = get_plan_operators(report_df)
    assert "struct<prod_id:bigint,amount_sold:decimal(18,2)>" in explain_plan(report_df)
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert "TakeOrderedAndProject" in operators
    assert "BroadcastExchange" not in operators


def test_bookmark_filter_is_pushed_down_to_scan(spark, small_folder):
    sales_df = ExportedSales(Exports(spark, small_folder)).facts(datetime(2024, 6, 30))
    assert "GreaterThan(time_id,2024-06-30T00:00)" in explain_plan(sales_df)


def test_snapshot_date_filter_prunes_partitions(spark, lake):
    table = lake.table("shop", "users")
    table.land_snapshot(spark.range(1), date(2025, 1, 6))
    snapshot_df = table.read_history().filter("snapshot_date = '2025-01-06'")
    assert re.search(
        r"PartitionFilters: .*snapshot_date#\d+ = 2025-01-06", explain_plan(snapshot_df)
    )


def test_pages_are_parsed_once_without_python_udfs(spark, small_folder):
    lines_df = order_lines(
        read_records(Exports(spark, small_folder)["api_pages"], "carts")
    )
    operators = get_plan_operators(lines_df)
    assert explain_plan(lines_df).count("parseJson") == 1
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert not [name for name in operators if "Python" in name]


def test_fact_quality_rules_use_single_scan_and_no_joins(spark, small_folder):
    plan = explain_plan(quality.quality_report(spark, small_folder))
    assert plan.count("sales_facts.parquet") == 1
    assert "Join" not in plan


def test_top_n_per_category_applies_limit_before_shuffle(spark, small_folder):
    operators = get_plan_operators(
        reports.top_products_per_category(spark, small_folder)
    )
    assert operators.count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "query",
    [
        merges.orders_price_as_of,
        quality.shop_quality_report,
        reports.customer_revenue_rank,
        reports.product_pair_affinity,
        reports.revenue_hierarchy_rollup,
    ],
)
def test_query_uses_only_equi_joins(spread_spark, small_folder, query):
    operators = get_plan_operators(query(spread_spark, small_folder))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)
