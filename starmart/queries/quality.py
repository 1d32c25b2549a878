"""Queries that test, profile and audit the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.calendar import build_calendar
from starmart.operators.frames import union_with_label
from starmart.operators.snapshots import SNAPSHOT_DATE_COLUMN
from starmart.plans.shop import build_order_fact
from starmart.quality import audits
from starmart.quality.profiles import profile_columns
from starmart.quality.rules import (
    SALE_RULES,
    SHOP_RULES,
    Models,
    NotNull,
    Relationship,
    Unique,
    evaluate_rules,
)
from starmart.sources.exports import Exports


def shop_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the shop's nine data quality tests; ``all_passed`` gives the overall result."""
    return evaluate_rules(SHOP_RULES, _build_shop_models(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each not-null and relationship test on the sales fact table."""
    exports = Exports(spark, folder)
    return evaluate_rules(
        SALE_RULES, {**exports.sales_dimensions(), "fct_sales": exports["sales_facts"]}
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order fact rows with a null cart id."""
    return NotNull("fct_orders", "cart_id").violations(
        _build_shop_models(spark, folder)
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate product and user ids within each snapshot, with their version counts."""
    exports = Exports(spark, folder)
    models = {
        "dim_products": exports["shop_products"],
        "dim_users": exports["shop_users"],
    }
    duplicates = {
        rule.model: rule.violations(models, [SNAPSHOT_DATE_COLUMN]).withColumnRenamed(
            rule.column, "key_value"
        )
        for rule in SHOP_RULES
        if isinstance(rule, Unique) and rule.model in models
    }
    return union_with_label(duplicates, "model")


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines whose product or user is missing from its dimension."""
    models = _build_shop_models(spark, folder)
    orphans = {
        rule.column: rule.violations(models).select(
            "cart_id", "user_id", "product_id", "total"
        )
        for rule in SHOP_RULES
        if isinstance(rule, Relationship)
    }
    return union_with_label(orphans, "column_name")


def order_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's discount and whether its amounts are consistent."""
    audited = audits.audit_order_lines(Exports(spark, folder).latest("shop_orders"))
    pricing_columns = ["total", "discounted_total", "discount_pct"]
    return audited.select("cart_id", "product_id", *pricing_columns, "finding")


def sales_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values and top-value frequency in the large sales tables."""
    exports = Exports(spark, folder)
    table_names = ("sales_facts", "sales_customers", "sales_products")
    return union_with_label(
        {name: profile_columns(exports[name]) for name in table_names}, "table_name"
    )


def late_sales_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late-arriving sales and revenue missed by nightly bookmark extracts, per day."""
    return audits.audit_late_arrivals(Exports(spark, folder)["sales_facts"])


def orders_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines that differ between the append-only fact table and the latest snapshot."""
    return audits.detect_append_drift(
        Exports(spark, folder)["shop_orders"], "order_date"
    )


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each day's sales count with the same weekday in recent weeks to detect anomalies."""
    return audits.detect_volume_anomalies(Exports(spark, folder)["sales_facts"])


def _build_shop_models(spark: SparkSession, folder: str) -> Models:
    exports = Exports(spark, folder)
    dates = build_calendar(spark)
    return {
        "dim_products": exports.latest("shop_products"),
        "dim_users": exports.latest("shop_users"),
        "dim_dates": dates,
        "fct_orders": build_order_fact(exports.latest("shop_orders"), dates),
    }
