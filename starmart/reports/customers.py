"""Customer reports: revenue ranking, demographics, cohorts, RFM scores and duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, month_start
from starmart.functions.money import (
    sum_amounts,
    sum_subtotals,
    coalesce_zero,
    safe_divide,
)
from starmart.operators.components import connected_components
from starmart.operators.frames import present
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import add_running_totals
from starmart.plans.sales import purchases
from starmart.session import materialize

# ABC thresholds: a customer is in class A, or else B, if the cumulative revenue share of
# higher-ranked customers is below that class's percentage.
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def revenue_ranking(sales: DataFrame) -> DataFrame:
    """Return dense rank, cumulative share and ABC class for each customer with positive revenue."""
    totals = (
        sales.filter(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(sum_amounts("amount_sold").alias("total_sold"))
        .filter(F.col("total_sold") > 0)
    )
    totals = materialize(totals, "customer_totals")
    revenue_levels = totals.groupBy("total_sold").agg(
        F.lit(1).alias("step"), sum_subtotals("total_sold").alias("level_sold")
    )
    ranked = add_running_totals(
        revenue_levels,
        F.desc("total_sold"),
        {"revenue_rank": "step", "sold_so_far": "level_sold"},
    )
    grand_total = totals.agg(sum_subtotals("total_sold")).scalar()
    preceding_revenue = F.col("sold_so_far") - F.col("level_sold")
    abc_class = (
        F.when(preceding_revenue * 100 < grand_total * CLASS_A_PCT, "A")
        .when(preceding_revenue * 100 < grand_total * CLASS_B_PCT, "B")
        .otherwise("C")
    )
    classes = ranked.select(
        "total_sold",
        "revenue_rank",
        safe_divide("sold_so_far", grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
    return lookup_join(totals, classes, "total_sold")


def sales_by_demographics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, buyers, sales and revenue by country, gender, birth decade and income."""
    customer_totals = sales.groupBy("cust_id").agg(
        F.count("*").alias("sale_rows"), sum_amounts("amount_sold").alias("total_sold")
    )
    year = F.col("cust_year_of_birth")
    decade = (year - F.pmod(year, F.lit(10))).alias("birth_decade")
    return (
        customers.join(customer_totals, "cust_id", "left")
        .groupBy("country_id", "cust_gender", decade, "cust_income_level")
        .agg(
            F.count("*").alias("customers"),
            F.count("sale_rows").alias("buyers"),
            F.coalesce(F.sum("sale_rows"), F.lit(0)).alias("sale_rows"),
            coalesce_zero(F.sum("total_sold")).alias("total_sold"),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts defined by first purchase month."""
    monthly = (
        purchases(sales)
        .groupBy("cust_id", month_start("day").alias("month"))
        .agg(sum_amounts("amount_sold").alias("total_sold"))
    )
    # In both windows, a partition has at most one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy("cust_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    cohort_age = month_index("month") - month_index("cohort_month")
    return (
        monthly.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            sum_subtotals("total_sold").alias("total_sold"),
        )
        .withColumn("retention", F.col("active_customers") / cohort_size)
    )


def purchase_summary(sales: DataFrame) -> DataFrame:
    """Return ``recency_days``, ``purchase_days`` and ``spend`` for each buyer.

    Recency is relative to the latest purchase date across all customers.
    """
    summary = (
        purchases(sales)
        .groupBy("cust_id")
        .agg(
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("purchase_days"),
            sum_amounts("amount_sold").alias("spend"),
        )
    )
    summary = materialize(summary, "purchase_summary")
    latest_date = F.lit(summary.agg(F.max("last_day")).first()[0])
    recency = F.datediff(latest_date, "last_day").cast("long").alias("recency_days")
    return summary.select("cust_id", recency, "purchase_days", "spend")


def rfm_scores(sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and spend by the exact fraction of customers ranked strictly lower.

    Scores are monotonic in each metric, so only the lower bound of each bucket is needed. Customers
    are then scored against those few thresholds without a sort or join.
    """
    summary = purchase_summary(sales)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("purchase_days"),
        "m_score": F.col("spend"),
    }
    value_counts = (
        summary.unpivot(
            [],
            [metric.alias(name) for name, metric in metrics.items()],
            "score",
            "merit",
        )
        .groupBy("score", "merit")
        .agg(F.count("*").alias("customers"))
    )
    cumulative_counts = add_running_totals(
        value_counts, F.asc("merit"), {"so_far": "customers"}, ["score"]
    )
    num_below = F.col("so_far") - F.col("customers")
    bucket = (
        F.call_function(
            "div", num_below * num_buckets, summary.agg(F.count("*")).scalar()
        )
        + 1
    )
    bucketed = cumulative_counts.withColumn("grade", bucket)
    thresholds = bucketed.groupBy("score", "grade").agg(F.min("merit")).collect()

    def build_score(name: str) -> Column:
        candidate_scores = [
            F.when(metrics[name] >= F.lit(lower_bound), score)
            for score_name, score, lower_bound in thresholds
            if score_name == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores)).cast("long")

    return summary.withColumns({name: build_score(name) for name in metrics})


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Group duplicate customer records and return each one's ``master_id`` and ``group_size``.

    Two records match on first and last name plus either birth year or city, ignoring case and
    surrounding spaces. Matching pairs are never enumerated. Each (name, year) or (name, city) block
    is represented by its minimum id, and each customer is an edge between its two representatives.
    """
    name_columns = ["first_name", "last_name"]
    normalized = customers.select(
        "cust_id",
        _normalize_text("cust_first_name").alias("first_name"),
        _normalize_text("cust_last_name").alias("last_name"),
        F.col("cust_year_of_birth").alias("year"),
        _normalize_text("cust_city").alias("city"),
    )
    with_block_ids = normalized
    for match_column in ("year", "city"):
        blocking_key = [*name_columns, match_column]
        blocks = (
            normalized.filter(present(*blocking_key))
            .groupBy(*blocking_key)
            .agg(
                F.min("cust_id").alias(f"by_{match_column}"),
                F.count("*").alias("members"),
            )
            .filter(F.col("members") > 1)
        )
        with_block_ids = lookup_join(
            with_block_ids,
            blocks.drop("members"),
            blocking_key,
            "left",
            skew_from=normalized,
        )
    with_block_ids = materialize(
        with_block_ids.select("cust_id", "by_year", "by_city"), "customers"
    )

    components = connected_components(
        with_block_ids.select("by_year", "by_city").toDF("a", "b")
    )
    nodes = with_block_ids.select(
        "cust_id", F.coalesce("by_year", "by_city", "cust_id").alias("node")
    )
    members = lookup_join(nodes, components, "node", "left").select(
        "cust_id", F.coalesce("component", "node").alias("person")
    )
    groups = members.groupBy("person").agg(
        F.min("cust_id").alias("master_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, "person").drop("person")


def _normalize_text(column: str) -> Column:
    return F.nullif(F.lower(F.trim(column)), F.lit(""))
