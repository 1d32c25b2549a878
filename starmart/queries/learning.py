"""Queries that train a model on part of the data and hold out the rest for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.learning.categories import predict_categories
from starmart.learning.forecast import forecast_channel_revenue
from starmart.learning.recommendations import recommend_products
from starmart.learning.repeat_purchase import predict_repeat_purchases
from starmart.learning.segments import segment_customers
from starmart.reports.customers import purchase_summary
from starmart.sources.exports import Exports

SECOND_HALF_START = date(2024, 7, 1)
LAST_QUARTER_START = date(2024, 10, 1)
YEAR_END = date(2024, 12, 31)


def channel_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily revenue per channel for Q4 2024."""
    tables = Exports(spark, folder)
    return forecast_channel_revenue(
        tables["sales_facts"], tables["sales_channels"], LAST_QUARTER_START, YEAR_END
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(purchase_summary(Exports(spark, folder)["sales_facts"]))


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each prior buyer's repeat purchase probability and actual outcome for H2 2024."""
    tables = Exports(spark, folder)
    return predict_repeat_purchases(
        tables["sales_facts"], tables["sales_customers"], SECOND_HALF_START, YEAR_END
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per customer, excluding those they had bought by mid-2024."""
    tables = Exports(spark, folder)
    return recommend_products(
        tables["sales_facts"],
        tables["sales_products"],
        tables["sales_customers"],
        SECOND_HALF_START,
    )


def product_category_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's category from its text, holding out every fifth id as a test set."""
    split = (
        F.when(F.col("prod_category").isNull(), "unlabelled")
        .when(F.col("prod_id") % 5 == 0, "test")
        .otherwise("train")
    )
    products = Exports(spark, folder)["sales_products"].withColumn("split", split)
    predictions = predict_categories(
        products.filter(F.col("split") == "train"), products
    )
    return predictions.select("prod_id", "prod_category", "split", "predicted_category")
