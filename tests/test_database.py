"""Tests for the JDBC source, using the embedded Derby database that ships with Spark."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from starmart.functions.money import sum_amounts
from starmart.operators.frames import create_literal_df
from starmart.pipelines import create_pipeline
from starmart.schemas import SALES, SALES_STAR
from starmart.settings import Settings
from starmart.sources.exports import Exports
from tests.support import assert_rows, collect_rows, create_df

SKEWED_DAY = datetime(2024, 6, 30)
ROWS = [
    *[(n, -n * 3, SKEWED_DAY, 1, 1, Decimal("0.10")) for n in range(200)],
    *[(n, None, SKEWED_DAY + timedelta(n - 50), 2, 1, None) for n in range(100)],
    (
        1,
        1,
        SKEWED_DAY + timedelta(microseconds=1),
        1,
        1,
        Decimal("9999999999999999.99"),
    ),
    (2**63 - 1, 2**63 - 1, SKEWED_DAY, 1, 1, None),
    (1, 1, datetime(1901, 1, 1), 1, 1, Decimal("-0.01")),
    *[(None, None, None, None, None, None)] * 2,
]


@pytest.fixture(scope="module")
def url(spark, odd_folder, tmp_path_factory) -> str:
    log_path = tmp_path_factory.mktemp("database") / "log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    jdbc_url = "jdbc:derby:memory:test_sales"
    dimensions = {
        name: Exports(spark, odd_folder)[f"sales_{name}"]
        for name in SALES_STAR.dimensions
    }
    for name, df in {
        **dimensions,
        "sales": create_literal_df(spark, ROWS, SALES),
    }.items():
        uppercase_df = df.toDF(*map(str.upper, df.columns)).coalesce(1)
        uppercase_df.write.jdbc(f"{jdbc_url};create=true", f"retail.{name}")
    return jdbc_url


def test_pipeline_loads_jdbc_tables_into_warehouse_unchanged(
    spark, url, odd_folder, tmp_path
):
    storage_paths = str(tmp_path / "lake"), str(tmp_path / "warehouse")
    pipeline = create_pipeline(
        spark,
        Settings(
            "sales", *storage_paths, "over_jdbc", jdbc_url=url, jdbc_schema="retail"
        ),
    )
    for _ in range(2):
        pipeline.extract()
        pipeline.load()
    assert_rows(pipeline.warehouse.read("core", "fct_sales"), ROWS)
    expected_products = collect_rows(Exports(spark, odd_folder)["sales_products"])
    assert_rows(pipeline.warehouse.read("core", "dim_products"), expected_products)


def test_loads_custom_fact_with_date_column_and_four_decimal_places(
    spark, url, tmp_path
):
    storage_paths = str(tmp_path / "lake"), str(tmp_path / "warehouse")
    settings = Settings(
        "tolls", *storage_paths, jdbc_url=url, fact="passages", time_column="passed_on"
    )
    for day in (date(2024, 1, 1), date(2024, 1, 2)):
        rows = [(gate_id, day, Decimal("0.0040")) for gate_id in range(500)]
        passages_df = create_df(
            spark, rows, "GATE long, PASSED_ON date, FEE decimal(12,4)"
        )
        passages_df.coalesce(1).write.jdbc(url, "passages", mode="append")
        pipeline = create_pipeline(spark, settings)
        assert pipeline.run()
    fact_df = pipeline.warehouse.read("core", "fct_passages")
    assert_rows(
        fact_df.agg(F.count("*"), sum_amounts("fee")), [(1000, Decimal("4.00"))]
    )
