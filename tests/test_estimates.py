"""Tests that each estimate is within its error bound of the exact result."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from starmart.queries import estimates
from starmart.reports.estimates import estimate_amount_quantiles
from tests.support import assert_rows, collect_rows, fetch_sql_rows, create_df


@pytest.fixture(params=["odd_folder", "large_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_buyers_are_within_five_percent(spark, folder):
    query = """
        SELECT channel_id, span, count(*), count(DISTINCT cust_id) FROM (
            SELECT *, unnest([strftime(time_id, '%Y-%m'), strftime(time_id, '%Y'), 'all']) AS span
            FROM sales_facts WHERE cust_id IS NOT NULL AND time_id IS NOT NULL
        ) GROUP BY ALL
    """
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(query, folder)}
    actual = collect_rows(estimates.approx_distinct_buyers(spark, folder))
    for channel, period, row_count, approx_buyers in actual:
        exact_row_count, exact_buyers = exact.pop((channel, period))
        assert row_count == exact_row_count
        assert abs(approx_buyers - exact_buyers) <= max(2, 0.05 * exact_buyers)
    assert not exact


def test_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    query = """
        SELECT prod_category, channel_id, list(amount_sold ORDER BY amount_sold)
        FROM sales_facts JOIN sales_products USING (prod_id)
        WHERE amount_sold IS NOT NULL GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in fetch_sql_rows(query, folder)}
    for category, channel, n, *actual in collect_rows(
        estimates.approx_amount_quantiles(spark, folder)
    ):
        amounts = exact.pop((category, channel))
        tolerance = 0.002 * n + 1
        assert n == len(amounts)
        for quantile, amount in zip((0.5, 0.9, 0.99), actual, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n <= max_rank + tolerance
    assert not exact


def test_quantiles_preserve_precision_of_large_amounts(spark):
    amounts = [
        Decimal("1234567890123456.78"),
        Decimal("9999999999999999.99"),
        Decimal("-0.01"),
    ]
    rows = [(1, channel, amount) for channel, amount in enumerate(amounts)]
    sales_df = create_df(
        spark, rows, "prod_id long, channel_id long, amount_sold decimal(18,2)"
    )
    products_df = create_df(spark, [(1, "pens")], "prod_id long, prod_category string")
    actual_df = estimate_amount_quantiles(sales_df, products_df).select(
        "p50", "p90", "p99"
    )
    assert_rows(actual_df, [(amount,) * 3 for amount in amounts])


def test_heavy_hitters_have_no_false_negatives_or_positives(spark, folder):
    query = """
        SELECT name, value, count(*) FROM sales_facts
        UNPIVOT (value FOR name IN (prod_id, cust_id, channel_id)) GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in fetch_sql_rows(query, folder)}
    ((total,),) = fetch_sql_rows("SELECT count(*) FROM sales_facts", folder)
    actual = collect_rows(estimates.approx_heavy_keys(spark, folder))
    assert {row[:2] for row in actual} >= {
        key for key, n in exact.items() if n >= 0.01 * total
    }
    for name, value, estimate, total_rows in actual:
        assert total_rows == total
        assert exact[name, value] >= 0.005 * total >= abs(estimate - exact[name, value])


def test_sampled_yearly_revenue_is_within_six_standard_deviations(spark, folder):
    query = """
        SELECT year(time_id), count(*), sum(amount_sold), sum(amount_sold::DOUBLE ** 2)
        FROM sales_facts WHERE time_id IS NOT NULL AND amount_sold IS NOT NULL GROUP BY ALL
    """
    exact = {row[0]: row[1:] for row in fetch_sql_rows(query, folder)}
    for year, n, sample_size, estimate in collect_rows(
        estimates.sampled_revenue_estimate(spark, folder)
    ):
        exact_row_count, revenue, sum_of_squares = exact.pop(year)
        assert n == exact_row_count
        assert abs(sample_size - n / 10) <= 1.8 * math.sqrt(n) + 2
        assert abs(estimate - revenue) <= 18 * math.sqrt(sum_of_squares)
    assert not exact
