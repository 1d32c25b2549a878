from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import dates, money
from tests.support import assert_rows, collect_rows, create_df


def evaluate(spark, *columns) -> tuple:
    return collect_rows(spark.range(1).select(*columns))[0]


def test_iso_text_preserves_timestamp_in_session_dst_gap(spread_spark):
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(987, 1, 2, 3, 4, 5, 60)]
    iso_columns = [
        dates.iso_text(dates.time_literal(timestamp)) for timestamp in timestamps
    ]
    expected = ("2024-03-10T02:30:00.000000", "0987-01-02T03:04:05.000060")
    assert evaluate(spread_spark, *iso_columns) == expected


def test_date_from_day_number_is_null_outside_years_1_to_9999(spark):
    start_date = date(2024, 1, 1)
    min_day = (date.min - start_date).days + 1
    max_day = (date.max - start_date).days + 1
    day_numbers = [1, 60, 367, min_day, max_day, min_day - 1, max_day + 1, -(2**63)]
    actual = evaluate(
        spark,
        *[
            dates.date_from_day_number(F.lit(number), start_date)
            for number in day_numbers
        ],
    )
    assert actual == (
        start_date,
        date(2024, 2, 29),
        date(2025, 1, 1),
        date.min,
        date.max,
        *[None] * 3,
    )


def test_truncates_to_week_month_and_quarter_start(spark):
    sunday = dates.time_literal(datetime(2024, 12, 29, 23, 59))
    starts = (
        dates.week_start(sunday),
        dates.month_start(sunday),
        dates.quarter_start(sunday),
    )
    assert evaluate(spark, *starts) == (
        date(2024, 12, 23),
        date(2024, 12, 1),
        date(2024, 10, 1),
    )


def test_sum_amounts_is_exact_beyond_input_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    amounts = [max_amount] * 30 + [
        -max_amount,
        Decimal("-10000000.01"),
        Decimal("0.29"),
    ]
    rows = [
        *[(1, amount) for amount in amounts],
        (1, None),
        (2, None),
        (3, Decimal("-0.01")),
    ]
    grouped = create_df(spark, rows, "key long, amount decimal(18,2)").groupBy("key")
    expected = [(1, sum(amounts)), (2, None), (3, Decimal("-0.01"))]
    assert_rows(grouped.agg(money.sum_amounts("amount")), expected)


def test_discount_pct_is_null_when_gross_is_zero(spark):
    net = F.lit(Decimal("30.00"))
    discounts = [
        money.discount_pct(net, F.lit(Decimal(gross))) for gross in ("40.00", "0.00")
    ]
    assert evaluate(spark, *discounts) == (25.0, None)
