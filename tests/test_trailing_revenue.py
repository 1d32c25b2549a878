"""Tests that trailing revenue is exact and shuffles only narrow daily aggregates."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.reports.products import trailing_revenue
from tests.support import assert_rows, create_df

SALES_SCHEMA = "prod_id long, time_id timestamp_ntz, amount_sold decimal(18,2)"
NEW_YEAR = datetime(2024, 1, 1)
CENT = Decimal("0.01")


def test_sales_are_preaggregated_and_no_decimals_are_shuffled(spark):
    report_df = trailing_revenue(
        create_df(spark, [(1, NEW_YEAR, CENT)] * 2, SALES_SCHEMA)
    )
    node = report_df._jdf.queryExecution().executedPlan().initialPlan()
    shuffles = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            shuffles.append(node)
        node = node.children().head()
    assert shuffles[-1].child().nodeName() == "HashAggregate"
    assert not any(
        "decimal" in shuffle.schema().catalogString() for shuffle in shuffles
    )


@pytest.mark.parametrize("amount", [CENT, 10**10 - CENT, 10**16 - CENT, CENT - 10**16])
def test_totals_are_exact_with_large_amounts_nulls_duplicates_and_returns(
    spark, amount
):
    sales = [
        *[(1, NEW_YEAR, amount)] * 20,
        (1, datetime(2024, 1, 28, 23, 59), -amount),
        (1, datetime(2024, 1, 29), CENT),
        (None, NEW_YEAR, CENT),
        (1, None, CENT),
        (1, datetime(2024, 1, 2), None),
    ]
    expected = [
        (1, date(2024, 1, 1), 20 * amount, 20 * amount, 20 * amount, None),
        (1, date(2024, 1, 28), -amount, 19 * amount, 19 * amount, 27),
        (1, date(2024, 1, 29), CENT, CENT - amount, 19 * amount + CENT, 1),
    ]
    assert_rows(trailing_revenue(create_df(spark, sales, SALES_SCHEMA)), expected)


def test_amounts_with_four_decimal_places_are_rounded_once_per_day(spark):
    sales_df = create_df(
        spark,
        [(1, NEW_YEAR, Decimal("0.0040"))] * 2,
        SALES_SCHEMA.replace("18,2", "19,4"),
    )
    assert_rows(
        trailing_revenue(sales_df), [(1, NEW_YEAR.date(), CENT, CENT, CENT, None)]
    )


def test_totals_round_trip_through_split_and_combine(spark):
    max_total = Decimal("9" * 26 + ".99")
    totals = [
        (total,)
        for total in (None, Decimal(0), -CENT, Decimal(10**10), max_total, -max_total)
    ]
    parts_df = create_df(spark, totals, "total decimal(28,2)").select(
        *money.split_total("total")
    )
    assert_rows(
        parts_df.select(money.combine_total_parts(F.col("trillions"), F.col("cents"))),
        totals,
    )
