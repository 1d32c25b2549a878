"""Product reports: top sellers, revenue trends, price realization and discount response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.money import (
    sum_amounts,
    discount_pct,
    combine_total_parts,
    sum_subtotals,
    coalesce_zero,
    safe_divide,
    split_total,
)
from starmart.operators.frames import present
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import compute_exact_medians
from starmart.schemas import MONEY_TOTAL
from starmart.session import materialize, estimate_num_partitions

# Minimum range of discounts, in percentage points, required to fit a regression line.
MIN_DISCOUNT_SPAN = 0.01


def top_products_by_category(
    sales: DataFrame, products: DataFrame, times: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Return the top product names by revenue per year and category, up to ``max_rank`` with ties."""
    valid_sales = sales.select("prod_id", "time_id", "amount_sold").dropna()
    totals = (
        lookup_join(valid_sales, times.select("time_id", "calendar_year"), "time_id")
        .groupBy("calendar_year", "prod_id")
        .agg(sum_amounts("amount_sold").alias("total_sold"))
        .join(products, "prod_id")
        .groupBy("calendar_year", "prod_category", "prod_name")
        .agg(sum_subtotals("total_sold").alias("total_sold"))
    )
    rank_window = Window.partitionBy("calendar_year", "prod_category").orderBy(
        F.desc("total_sold")
    )
    # Filter on the uncast rank so each task can prune rows before a large category is shuffled.
    return (
        totals.withColumn("product_rank", F.dense_rank().over(rank_window))
        .filter(F.col("product_rank") <= max_rank)
        .withColumn("product_rank", F.col("product_rank").cast("long"))
    )


def trailing_revenue(sales: DataFrame, days: int = 28) -> DataFrame:
    """Return revenue per product and sale date, with its trailing ``days`` sum and running total."""
    daily = (
        sales.filter(present("prod_id", "time_id", "amount_sold"))
        .groupBy("prod_id", F.unix_date(F.to_date("time_id")).alias("day"))
        .agg(sum_amounts("amount_sold").alias("day_sold"))
        .select("prod_id", "day", *split_total("day_sold"))
        # AQE sizes partitions by bytes, so it would give each sort task more of these narrow rows.
        .repartition(estimate_num_partitions(sales), "prod_id")
    )
    # Each window partition has at most one row per calendar day, regardless of sales volume.
    product_window = Window.partitionBy("prod_id").orderBy("day")

    def sum_revenue_over(window: WindowSpec) -> Column:
        return combine_total_parts(
            F.sum("trillions").over(window), F.sum("cents").over(window)
        )

    # Two running sums each cost one addition per row; a sliding frame is recomputed for every row.
    totals = daily.withColumns(
        {
            "running_sold": sum_revenue_over(product_window),
            "expired": sum_revenue_over(
                product_window.rangeBetween(Window.unboundedPreceding, -days)
            ),
            "previous_day": F.lag("day").over(product_window),
        }
    )
    return totals.select(
        "prod_id",
        F.date_from_unix_date("day").alias("sale_date"),
        combine_total_parts(F.col("trillions"), F.col("cents")).alias("day_sold"),
        (F.col("running_sold") - coalesce_zero("expired"))
        .cast(MONEY_TOTAL)
        .alias("trailing_sold"),
        "running_sold",
        (F.col("day") - F.col("previous_day"))
        .cast("long")
        .alias("days_since_previous"),
    )


def price_realization(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return price realization metrics per product.

    These are the exact median unit price, the ratio of revenue to list value, and the number of
    sales below the minimum price.
    """
    quantity = F.col("quantity_sold")
    amount = F.col("amount_sold")
    count = F.col("sale_rows")
    sale_counts = (
        sales.filter((quantity > 0) & amount.isNotNull() & F.col("prod_id").isNotNull())
        .groupBy("prod_id", "quantity_sold", "amount_sold")
        .agg(F.count("*").alias("sale_rows"))
    )
    sale_counts = materialize(sale_counts, "deals")
    unit_prices = sale_counts.groupBy(
        "prod_id", safe_divide(amount, quantity).alias("unit_price")
    ).agg(F.sum(count).alias("sale_rows"))
    medians = compute_exact_medians(unit_prices, "prod_id", "unit_price", "sale_rows")

    list_price = F.max("prod_list_price")
    list_value = F.sum(quantity.cast("double") * count) * F.when(
        list_price > 0, list_price
    )
    is_below_minimum = amount < quantity * F.col("prod_min_price")
    realization = (
        lookup_join(
            sale_counts,
            products.select("prod_id", "prod_list_price", "prod_min_price"),
            "prod_id",
        )
        .groupBy("prod_id")
        .agg(
            F.sum(count).alias("sale_rows"),
            safe_divide(F.sum(amount * count), list_value).alias("realization"),
            F.sum(F.when(is_below_minimum, count).otherwise(0)).alias("below_min_rows"),
        )
    )
    median = F.col("median").alias("median_unit_price")
    return realization.join(medians, "prod_id").select(
        "prod_id", "sale_rows", median, "realization", "below_min_rows"
    )


def discount_response(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on the discount off list price, per category."""
    quantity = F.col("quantity_sold")
    discount = F.col("discount")
    paid_sales = sales.filter((quantity > 0) & (F.col("amount_sold") > 0))
    priced_products = products.filter(F.col("prod_list_price") > 0)
    observations = lookup_join(
        paid_sales.select("prod_id", "quantity_sold", "amount_sold"),
        priced_products.select("prod_id", "prod_category", "prod_list_price"),
        "prod_id",
    ).withColumn(
        "discount", discount_pct("amount_sold", quantity * F.col("prod_list_price"))
    )

    can_fit = F.max(discount) - F.min(discount) >= MIN_DISCOUNT_SPAN
    has_variance = can_fit & (F.max(quantity) > F.min(quantity))
    return observations.groupBy("prod_category").agg(
        F.count("*").alias("sale_rows"),
        F.when(can_fit, F.regr_slope(quantity, discount)).alias("slope"),
        F.when(can_fit, F.regr_intercept(quantity, discount)).alias("intercept"),
        F.when(has_variance, F.regr_r2(quantity, discount)).alias("r_squared"),
    )
