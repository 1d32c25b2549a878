"""Evaluate the models against simple baselines on held-out data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.learning.categories import predict_categories
from starmart.learning.forecast import forecast_channel_revenue
from starmart.learning.repeat_purchase import predict_repeat_purchases
from starmart.learning.segments import MEASURES, segment_customers
from starmart.operators.communities import communities
from starmart.queries import learning, load_query_sql
from starmart.queries.learning import SECOND_HALF_START, LAST_QUARTER_START, YEAR_END
from starmart.sources.exports import Exports
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    fetch_sql_rows,
    create_df,
)

PURCHASES = f"({load_query_sql('parts/purchases')})"


def count_known_purchases(condition: str, folder: str) -> dict[tuple[int, int], int]:
    """Count purchases matching the SQL condition for each known customer and product."""
    sql = f"""
        SELECT cust_id, prod_id, count(*)
        FROM {PURCHASES} JOIN sales_products USING (prod_id) JOIN sales_customers USING (cust_id)
        WHERE {condition} GROUP BY ALL
    """
    return {row[:2]: row[2] for row in fetch_sql_rows(sql, folder)}


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    ("tables", "bound"),
    [("small_folder", 1.15), ("medium_folder", 1.15), ("large_folder", 0.8)],
)
def test_forecast_error_is_within_bound_of_trailing_year_mean_baseline(
    spark, request, tables, bound
):
    folder = request.getfixturevalue(tables)
    daily_revenue_sql = """
        SELECT channel_id, time_id::DATE, coalesce(sum(amount_sold), 0)
        FROM sales_facts JOIN sales_channels USING (channel_id)
        WHERE time_id IS NOT NULL GROUP BY ALL
    """
    actual = {
        (channel, day): revenue
        for channel, day, revenue in fetch_sql_rows(daily_revenue_sql, folder)
    }
    means = Counter()
    for (channel, day), revenue in actual.items():
        if day < LAST_QUARTER_START:
            means[channel] += (
                float(revenue) / 365 * ((LAST_QUARTER_START - day).days <= 365)
            )

    rows = collect_rows(learning.channel_revenue_forecast(spark, folder))
    assert len(rows) == 92 * len(means)
    assert all(
        revenue == actual.get((channel, day), 0) for channel, day, revenue, _ in rows
    )
    squared_error = sum(
        (float(revenue) - forecast) ** 2 for _, _, revenue, forecast in rows
    )
    assert squared_error <= bound * sum(
        (float(revenue) - means[channel]) ** 2 for channel, _, revenue, _ in rows
    )


def test_forecast_is_robust_to_single_day_outlier(spark, medium_folder):
    exports = Exports(spark, medium_folder)
    sales_df = exports["sales_facts"]
    args = (exports["sales_channels"], LAST_QUARTER_START, YEAR_END)
    outlier_df = sales_df.withColumn(
        "time_id", F.lit("2024-03-09").cast("timestamp_ntz")
    )
    baseline_df, perturbed_df = (
        forecast_channel_revenue(history_df, *args)
        .groupBy("sale_date")
        .sum("forecast_sold")
        for history_df in (sales_df, sales_df.union(outlier_df))
    )
    assert dict(collect_rows(perturbed_df)) == pytest.approx(
        dict(collect_rows(baseline_df)), rel=0.1
    )


def test_oldest_sales_affect_predictions(spark, small_folder):
    exports = Exports(spark, small_folder)

    def sum_predictions(sales_df) -> tuple[float, float]:
        forecast_df = forecast_channel_revenue(
            sales_df, exports["sales_channels"], LAST_QUARTER_START, YEAR_END
        )
        repeat_df = predict_repeat_purchases(
            sales_df, exports["sales_customers"], SECOND_HALF_START, YEAR_END
        )
        return (
            forecast_df.agg(F.sum("forecast_sold")).first()[0],
            repeat_df.where("cust_id > 0").agg(F.sum("probability")).first()[0],
        )

    sales_df = exports["sales_facts"]
    extra_sales_df = sales_df.where("time_id < '2021-03-01'").withColumn(
        "cust_id", -F.abs("cust_id")
    )
    for baseline, perturbed in zip(
        sum_predictions(sales_df),
        sum_predictions(sales_df.union(extra_sales_df)),
        strict=True,
    ):
        assert perturbed != pytest.approx(baseline, rel=1e-4)


def test_future_sales_do_not_leak_into_forecast(spark, small_folder):
    exports = Exports(spark, small_folder)
    sales_df = exports["sales_facts"]
    args = (exports["sales_channels"], LAST_QUARTER_START, YEAR_END)
    without_future_df = forecast_channel_revenue(
        sales_df.where(F.to_date("time_id") < LAST_QUARTER_START), *args
    )
    with_future_df = forecast_channel_revenue(sales_df, *args)
    assert_rows(
        with_future_df.drop("actual_sold"),
        collect_rows(without_future_df.drop("actual_sold")),
    )


@pytest.mark.parametrize("tables", ["small_folder", "large_folder"])
def test_segments_are_compact_and_non_empty(spark, request, tables):
    folder = request.getfixturevalue(tables)
    segmented_df = learning.customer_segments(spark, folder)
    assert_matches_sql(
        segmented_df.drop("segment"), load_query_sql("parts/purchase_summary"), folder
    )

    customers = segmented_df.toPandas()
    features = np.log1p(customers[list(MEASURES)].to_numpy(dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_identical_customers_get_same_segment(spark):
    schema = "recency_days long, purchase_days long, spend long"
    for spends, expected in [([5, 5], [0, 0]), ([9, 5, 9], [1, 0, 1])]:
        summary_df = create_df(spark, [(0, 1, spend) for spend in spends], schema)
        result_df = segment_customers(summary_df).select("spend", "segment")
        assert_rows(result_df, zip(spends, expected, strict=True))


@pytest.mark.parametrize("tables", ["medium_folder", "large_folder"])
def test_repeat_purchases_are_ranked_and_calibrated(spark, request, tables):
    folder = request.getfixturevalue(tables)
    predictions_df = learning.repeat_purchase_model(spark, folder)
    expected_sql = f"""
        SELECT cust_id, max(day) FILTER (day < '2024-07-01') AS last_day,
               bool_or(day BETWEEN '2024-07-01' AND '2024-12-31') AS bought_again
        FROM {PURCHASES} GROUP BY cust_id HAVING last_day IS NOT NULL
    """
    assert_matches_sql(predictions_df.drop("probability"), expected_sql, folder)

    customers = predictions_df.toPandas()
    labels = customers.bought_again
    recency_auc = compute_roc_auc(customers.last_day, labels)
    assert compute_roc_auc(customers.probability, labels) >= recency_auc - 0.03
    assert ((customers.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_future_sales_do_not_leak_into_repeat_purchase_model(spark, small_folder):
    exports = Exports(spark, small_folder)
    sales_df = exports["sales_facts"]
    args = (exports["sales_customers"], SECOND_HALF_START, YEAR_END)
    without_future_df = predict_repeat_purchases(
        sales_df.where(F.to_date("time_id") < SECOND_HALF_START), *args
    )
    with_future_df = predict_repeat_purchases(sales_df, *args)
    assert_rows(
        with_future_df.drop("bought_again"),
        collect_rows(without_future_df.drop("bought_again")),
    )


@pytest.mark.parametrize("tables", ["odd_folder", "small_folder"])
def test_recommendations_match_brute_force_scoring(spread_spark, request, tables):
    folder = request.getfixturevalue(tables)
    purchases = count_known_purchases("day < '2024-07-01'", folder)
    edges = [(*pair, count) for pair, count in purchases.items()]
    edges = create_df(spread_spark, edges, "customer long, product long, n long")
    community_ids = dict(collect_rows(communities(edges, "customer", "product", "n")))
    buyer_counts = Counter(product for _, product in purchases)
    community_counts = Counter(
        (community_ids[customer], product) for customer, product in purchases
    )

    expected = []
    for customer in {customer for customer, _ in purchases}:
        scores = [
            (
                -community_counts[community_ids[customer], product]
                - count / (len(purchases) + 1),
                product,
            )
            for product, count in buyer_counts.items()
            if (customer, product) not in purchases
        ]
        top_ranked = enumerate(sorted(scores)[:10], 1)
        expected += [
            (customer, rank, product, -score) for rank, (score, product) in top_ranked
        ]
    assert_rows(learning.product_recommendations(spread_spark, folder), expected)


def test_recommendations_outperform_popularity_baseline(spark, medium_folder):
    train = count_known_purchases("day < '2024-07-01'", medium_folder)
    holdout = set(count_known_purchases("day >= '2024-07-01'", medium_folder))
    buyer_counts = Counter(product for _, product in train)
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        pair
        for customer in {customer for customer, _ in train}
        for pair in [
            (customer, item) for item in popular if (customer, item) not in train
        ][:10]
    }
    recommended_df = learning.product_recommendations(spark, medium_folder)
    assert len(
        holdout & set(collect_rows(recommended_df.select("cust_id", "prod_id")))
    ) > len(holdout & baseline)


@pytest.mark.parametrize("tables", ["medium_folder", "large_folder"])
def test_category_holdout_accuracy_meets_threshold(spark, request, tables):
    products = learning.product_category_fill(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    train, test = (products[products.split == split] for split in ("train", "test"))
    assert set(products.predicted_category) <= set(train.prod_category)
    assert (test.predicted_category == test.prod_category).mean() >= 0.65


def test_products_without_text_still_get_a_known_category(spark):
    schema = "prod_name string, prod_desc string, prod_category string"
    products_df = create_df(spark, [(None, "", ""), ("pen", None, None)], schema)
    predictions_df = predict_categories(products_df, products_df).select(
        "predicted_category"
    )
    assert_rows(predictions_df, [("",), ("",)])
    untrained_df = predict_categories(products_df.limit(0), products_df).select(
        "predicted_category"
    )
    assert_rows(untrained_df, [(None,), (None,)])


def test_rare_token_determines_category_in_large_vocabulary(spark):
    schema = "prod_name string, prod_desc string, prod_category string"
    common_text = " ".join(f"w{i}" for i in range(70_000))
    train_df = create_df(
        spark, [("quill", common_text, "pens"), ("adze", common_text, "tools")], schema
    )
    predictions_df = predict_categories(
        train_df, train_df.withColumn("prod_desc", F.lit(""))
    )
    assert predictions_df.where("predicted_category = prod_category").count() == 2
