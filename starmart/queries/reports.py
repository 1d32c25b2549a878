"""Exact reports on revenue, products, customers and carts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.calendar import SHOP_START_DATE, SHOP_END_DATE, build_calendar
from starmart.operators.ranking import sort_by_measure_desc
from starmart.plans.sales import union_revenue_lines
from starmart.reports import baskets, customers, orders, products, revenue
from starmart.sources.exports import Exports


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per channel description, highest first."""
    exports = Exports(spark, folder)
    return revenue.total_sold_by_channel(
        exports["sales_facts"], exports["sales_channels"]
    )


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue for each product name with at least one sale."""
    exports = Exports(spark, folder)
    return revenue.total_sold_by_product(
        exports["sales_facts"], exports["sales_products"]
    )


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten product names with the greatest revenue."""
    exports = Exports(spark, folder)
    return revenue.top_products(exports["sales_facts"], exports["sales_products"])


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per calendar year of the time dimension, earliest first."""
    exports = Exports(spark, folder)
    return revenue.by_year(exports["sales_facts"], exports["sales_times"])


def channel_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank channels by revenue, with ties sharing a rank."""
    exports = Exports(spark, folder)
    return revenue.channel_ranking(exports["sales_facts"], exports["sales_channels"])


def sort_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full product revenue report, sorted by revenue descending with nulls last."""
    return sort_by_measure_desc(
        revenue_by_product(spark, folder), "total_sold", "prod_name"
    )


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily row counts and amounts, sorted by sale date ascending with nulls last."""
    totals = revenue.daily_control_totals(Exports(spark, folder)["sales_facts"])
    return totals.orderBy(totals.sale_date.asc_nulls_last())


def monthly_channel_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per channel, with year-to-date totals and MoM and YoY growth."""
    exports = Exports(spark, folder)
    return revenue.channel_growth(exports["sales_facts"], exports["sales_channels"])


def revenue_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue and distinct buyers along the product hierarchy, per year and overall."""
    exports = Exports(spark, folder)
    return revenue.hierarchy_rollup(
        exports["sales_facts"], exports["sales_products"], exports["sales_times"]
    )


def combined_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly line counts, units and revenue for the sales database, the shop and both."""
    exports = Exports(spark, folder)
    revenue_lines = union_revenue_lines(
        exports["sales_facts"], exports.latest("shop_orders")
    )
    return revenue.monthly_revenue_by_source(revenue_lines)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three best-selling product names per category and year, including ties."""
    exports = Exports(spark, folder)
    return products.top_products_by_category(
        exports["sales_facts"], exports["sales_products"], exports["sales_times"]
    )


def product_trailing_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's daily revenue with its trailing 28-day and running totals."""
    return products.trailing_revenue(Exports(spark, folder)["sales_facts"])


def price_realization(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's realized prices with its list and minimum prices."""
    exports = Exports(spark, folder)
    return products.price_realization(exports["sales_facts"], exports["sales_products"])


def discount_response_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit quantity sold against the discount off list price for each category."""
    exports = Exports(spark, folder)
    return products.discount_response(exports["sales_facts"], exports["sales_products"])


def customer_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by revenue and assign ABC classes by cumulative revenue share."""
    return customers.revenue_ranking(Exports(spark, folder)["sales_facts"])


def revenue_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers, buyers and revenue by country, gender, birth decade and income level."""
    exports = Exports(spark, folder)
    return customers.sales_by_demographics(
        exports["sales_facts"], exports["sales_customers"]
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and revenue by month for each monthly cohort of new customers."""
    return customers.cohort_retention(Exports(spark, folder)["sales_facts"])


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(Exports(spark, folder)["sales_facts"])


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a master id to each group of duplicate customer records."""
    return customers.find_duplicate_groups(Exports(spark, folder)["sales_customers"])


def calendar_daily_orders(
    spark: SparkSession,
    folder: str,
    start_date: date = SHOP_START_DATE,
    end_date: date = SHOP_END_DATE,
) -> DataFrame:
    """Return order line counts and revenue per shop calendar day, including days with no orders."""
    order_lines = Exports(spark, folder).latest("shop_orders")
    return orders.daily_orders(order_lines, build_calendar(spark, start_date, end_date))


def cart_value_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return cart count, gross and net revenue and mean cart value per user country and quarter."""
    exports = Exports(spark, folder)
    return orders.cart_values(
        exports.latest("shop_orders"),
        exports.latest("shop_users"),
        build_calendar(spark),
    )


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least three carts, with confidence and lift."""
    return baskets.pair_affinity(Exports(spark, folder).latest("shop_orders"))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two to four products that appear in at least five carts."""
    return baskets.frequent_bundles(Exports(spark, folder).latest("shop_orders"))


def copurchase_product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return baskets.product_centrality(Exports(spark, folder).latest("shop_orders"))
