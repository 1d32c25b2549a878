"""Approximate aggregations from sketches and samples, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.money import sum_amounts, coalesce_zero
from starmart.operators.frames import present
from starmart.operators.joins import lookup_join
from starmart.schemas import MONEY

# 2 ** 14 registers take at most 16 KB and give a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# A KLL sketch of this width takes about 100 KB. Its rank error is under 0.07% at 99% confidence.
QUANTILE_SKETCH_WIDTH = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Return the sale count and a mergeable HyperLogLog sketch of buyers per channel and month."""
    return (
        sales.filter(present("cust_id", "time_id"))
        .groupBy("channel_id", month_start("time_id").alias("sale_month"))
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg("cust_id", BUYER_SKETCH_BITS).alias("buyer_sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per channel for each month, each year and ``all``."""
    year = F.year("sale_month")
    month = F.month("sale_month")
    periods = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        sketches.withColumn("time_span", F.explode(periods))
        .groupBy("channel_id", "time_span")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("buyers"),
        )
    )


def estimate_amount_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category and channel.

    The sketch stores integer cents, so each estimate is an observed amount and large values lose
    no precision.
    """
    valid_sales = sales.select("prod_id", "channel_id", "amount_sold").filter(
        present("amount_sold")
    )
    cents = (F.col("amount_sold") * 100).cast("long")
    sketch = F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_WIDTH)
    estimates = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(QUANTILES.values()))
    )
    quantile_columns = [
        (estimates[index] * F.lit(Decimal("0.01"))).cast(MONEY).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        lookup_join(valid_sales, products.select("prod_id", "prod_category"), "prod_id")
        .groupBy("prod_category", "channel_id")
        .agg(F.count("*").alias("sale_rows"), *quantile_columns)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find each column's values with a relative frequency of at least ``support``.

    Less frequent values may also be returned, but none below ``support / 2``. A single scan builds
    a frequent-items sketch per column, so only the sketches are shuffled. The error in estimated
    frequency is less than ``support / 20``.
    """
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(100 / support)
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k", name, F.lit(top_k), F.lit(max_items_tracked)
            ).alias("top"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"), F.count("*").alias("total_rows"))
        .select(F.inline("sketches"), "total_rows")
        .select(
            "column_name",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("estimated_rows") >= 0.75 * support * F.col("total_rows"))
    )


def estimate_yearly_revenue(
    sales: DataFrame, sample: DataFrame, sample_rate: float
) -> DataFrame:
    """Estimate yearly revenue from a sample, and include the actual and sampled row counts."""
    year = F.year("time_id").cast("long").alias("sale_year")
    counts = sales.groupBy(year).agg(F.count("*").alias("sale_rows"))
    sample_totals = sample.groupBy(year).agg(
        F.count("*").alias("sample_rows"),
        sum_amounts("amount_sold").alias("sample_sold"),
    )
    return counts.join(sample_totals, "sale_year", "left").select(
        *counts.columns,
        F.coalesce("sample_rows", F.lit(0)).alias("sample_rows"),
        coalesce_zero(F.col("sample_sold") / F.lit(Decimal(str(sample_rate)))).alias(
            "estimated_sold"
        ),
    )
