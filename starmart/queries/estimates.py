"""Approximate queries that trade a small, bounded error for speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.frames import present
from starmart.operators.sampling import sample_rows
from starmart.queries.workspace import create_scratch_warehouse
from starmart.reports import estimates
from starmart.sources.exports import Exports


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per channel from stored sketches."""
    sketches = estimates.monthly_buyer_sketches(Exports(spark, folder)["sales_facts"])
    stored_sketches = create_scratch_warehouse(spark).store(
        "models", "buyer_sketches", sketches
    )
    return estimates.estimate_distinct_buyers(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, p90 and p99 sale amount per product category and channel."""
    tables = Exports(spark, folder)
    return estimates.estimate_amount_quantiles(
        tables["sales_facts"], tables["sales_products"]
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find products, customers and channels that account for about 1% or more of sales rows."""
    sales = Exports(spark, folder)["sales_facts"]
    return estimates.find_heavy_hitters(sales, ["prod_id", "cust_id", "channel_id"])


def sampled_revenue_estimate(
    spark: SparkSession, folder: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Store a reproducible sample of the sales and use it to estimate yearly revenue."""
    sales = Exports(spark, folder)["sales_facts"].filter(
        present("time_id", "amount_sold")
    )
    sample = sample_rows(sales, rate, seed)
    stored_sample = create_scratch_warehouse(spark).store(
        "models", "sales_sample", sample
    )
    return estimates.estimate_yearly_revenue(sales, stored_sample, rate)
