"""Revenue by channel, product and time.

Sales are pre-aggregated by join key before each dimension join. With one row per key, a best
seller cannot skew the join and no dimension has to fit in memory. Reports group by dimension
attribute: ids with the same attribute value are combined, and unmatched sales are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, month_start
from starmart.functions.money import sum_amounts, sum_subtotals, safe_divide
from starmart.operators.frames import present
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import sort_by_measure_desc
from starmart.operators.rollups import rollups_with_distinct_count
from starmart.schemas import MONEY_TOTAL


def total_sold_by_attribute(
    sales: DataFrame, dimension: DataFrame, join_key: str, attribute: str
) -> DataFrame:
    """Return ``total_sold`` for each value of the dimension column ``attribute`` that has sales."""
    totals_by_key = sales.groupBy(join_key).agg(
        sum_amounts("amount_sold").alias("total_sold")
    )
    joined = totals_by_key.join(dimension.select(join_key, attribute), join_key)
    return joined.groupBy(attribute).agg(
        sum_subtotals("total_sold").alias("total_sold")
    )


def total_sold_by_channel(sales: DataFrame, channels: DataFrame) -> DataFrame:
    """Return revenue per channel description, highest first."""
    totals = total_sold_by_attribute(sales, channels, "channel_id", "channel_desc")
    return sort_by_measure_desc(totals, "total_sold", "channel_desc")


def total_sold_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue per product name."""
    return total_sold_by_attribute(sales, products, "prod_id", "prod_name")


def top_products(sales: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` product names by revenue, breaking ties by ascending name."""
    return sort_by_measure_desc(
        total_sold_by_product(sales, products), "total_sold", "prod_name"
    ).limit(top_n)


def by_year(sales: DataFrame, times: DataFrame) -> DataFrame:
    """Return revenue per year of the time dimension, earliest first."""
    totals = total_sold_by_attribute(sales, times, "time_id", "calendar_year")
    return totals.orderBy(F.asc_nulls_last("calendar_year"))


def channel_ranking(sales: DataFrame, channels: DataFrame) -> DataFrame:
    """Return channels by descending revenue, with their dense rank as ``channel_rank``."""
    totals = total_sold_by_attribute(sales, channels, "channel_id", "channel_desc")
    # The unpartitioned window only processes one row per channel.
    rank = F.dense_rank().over(Window.orderBy(F.desc_nulls_last("total_sold")))
    return totals.withColumn("channel_rank", rank.cast("long")).orderBy("channel_rank")


def daily_control_totals(sales: DataFrame) -> DataFrame:
    """Return row count and total amount per ``sale_date``, including null, for source reconciliation."""
    return sales.groupBy(F.to_date("time_id").alias("sale_date")).agg(
        F.count("*").alias("row_count"),
        sum_amounts("amount_sold").alias("amount_total"),
    )


def channel_control_totals(sales: DataFrame, channels: DataFrame) -> DataFrame:
    """Return row count, total amount and latest time per channel id, including null and unknown ids."""
    measures = {
        "row_count": F.count("*"),
        "amount_total": sum_amounts("amount_sold"),
        "last_time": F.max("time_id"),
    }
    totals = sales.groupBy("channel_id").agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    joined = totals.join(channels, "channel_id", "left")
    return joined.select("channel_id", "channel_desc", *measures)


def channel_growth(sales: DataFrame, channels: DataFrame) -> DataFrame:
    """Return monthly and year-to-date revenue per channel, with MoM and YoY growth.

    Growth is null when the comparison month has no sales or its total is not positive.
    """
    monthly = (
        sales.filter(present("time_id", "amount_sold"))
        .groupBy("channel_id", month_start("time_id").alias("sale_month"))
        .agg(sum_amounts("amount_sold").alias("total_sold"))
        .join(channels, "channel_id")
        .groupBy("channel_desc", "sale_month")
        .agg(sum_subtotals("total_sold").alias("total_sold"))
    )
    channel_window = Window.partitionBy("channel_desc").orderBy("month")
    ytd_window = Window.partitionBy("channel_desc", F.year("sale_month")).orderBy(
        "month"
    )

    def compute_growth_pct(lag_months: int) -> Column:
        baseline = F.max("total_sold").over(
            channel_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(baseline > 0, (safe_divide("total_sold", baseline) - 1) * 100)

    return (
        monthly.withColumn("month", month_index("sale_month"))
        .withColumns(
            {"mom_pct": compute_growth_pct(1), "yoy_pct": compute_growth_pct(12)}
        )
        .withColumn("ytd_sold", F.sum("total_sold").over(ytd_window).cast(MONEY_TOTAL))
        .select(*monthly.columns, "ytd_sold", "mom_pct", "yoy_pct")
    )


def hierarchy_rollup(
    sales: DataFrame, products: DataFrame, times: DataFrame
) -> DataFrame:
    """Roll up sale count, exact distinct buyers and revenue by subcategory, category and overall.

    Each ``product_level`` is reported per year and across all years (flagged by ``all_years``).
    """
    hierarchy = ["prod_category", "prod_subcategory"]
    year_columns = ["calendar_year"]
    with_year = lookup_join(sales, times.select("time_id", *year_columns), "time_id")
    with_hierarchy = lookup_join(
        with_year.select("prod_id", "cust_id", *year_columns, "amount_sold"),
        products.select("prod_id", *hierarchy),
        "prod_id",
        skew_from=sales,
    )
    buyer_totals = with_hierarchy.groupBy(*hierarchy, *year_columns, "cust_id").agg(
        F.count("*").alias("sale_rows"), sum_amounts("amount_sold").alias("total_sold")
    )
    rolled_up = rollups_with_distinct_count(
        buyer_totals,
        chains=[(year_columns, hierarchy), ([], hierarchy)],
        counted="cust_id",
        measures=["sale_rows", "total_sold"],
    )
    return rolled_up.select(
        F.lit(["all", "category", "subcategory"])[F.col("depth")].alias(
            "product_level"
        ),
        (F.col("chain") == 1).alias("all_years"),
        *hierarchy,
        *year_columns,
        "sale_rows",
        F.col("distinct_count").alias("buyers"),
        F.col("total_sold").cast(MONEY_TOTAL),
    )


def monthly_revenue_by_source(line_items: DataFrame) -> DataFrame:
    """Return monthly line count, units and revenue for each source and for ``all`` sources combined."""
    monthly = line_items.groupBy(
        "source_name", month_start("day").alias("sale_month")
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("units").alias("units"),
        sum_amounts("revenue").alias("revenue"),
    )
    return (
        monthly.withColumn(
            "source_name", F.explode(F.array("source_name", F.lit("all")))
        )
        .groupBy("source_name", "sale_month")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            sum_subtotals("revenue").alias("revenue"),
        )
    )
