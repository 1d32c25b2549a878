"""Predicts which customers will buy again.

The model is trained on all earlier periods, whose labels were fully known by the cutoff date.
Later sales are used only to report the actual outcome.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import sum_amounts
from starmart.plans.sales import purchases
from starmart.session import materialize

REG_PARAM = 0.003


def predict_repeat_purchases(
    sales: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Predict each prior buyer's ``probability`` of purchasing from ``start_date`` to ``end_date``.

    The probability defaults to 0.5 when there is no earlier period to train on.
    """
    histories = _build_customer_histories(
        sales, start_date, (end_date - start_date).days + 1
    ).join(customers.select("cust_id", "cust_credit_limit"), "cust_id", "left")
    histories = materialize(histories, "histories")
    probability = _fit_probability(histories.filter(F.col("cut_off") < start_date))
    scoring_df = histories.filter(F.col("cut_off") == start_date)
    return scoring_df.select(
        "cust_id", "last_day", "bought_again", probability.alias("probability")
    )


def _build_customer_histories(
    sales: DataFrame, last_cutoff_date: date, period_days: int
) -> DataFrame:
    """Build point-in-time features and a label for each cutoff after a customer's first purchase."""
    daily_spend = (
        purchases(sales)
        .groupBy("cust_id", "day")
        .agg(sum_amounts("amount_sold").alias("spend"))
    )
    period = (
        F.floor(F.datediff("day", F.lit(last_cutoff_date)) / period_days)
        .cast("int")
        .alias("period")
    )
    active_periods = daily_spend.groupBy("cust_id", period).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("days"),
        F.sum("spend").alias("spend"),
    )
    # A customer has at most one row per period, which bounds the window partition size.
    history_window = Window.partitionBy("cust_id").orderBy("period")
    cumulative_df = active_periods.withColumns(
        {
            "first_day": F.min("first_day").over(history_window),
            "purchase_days": F.sum("days").over(history_window),
            "spend": F.sum("spend").over(history_window),
            "next_active": F.lead("period").over(history_window),
        }
    )
    next_period = F.col("period") + 1
    target_period = F.col("asked")
    return (
        cumulative_df.filter(next_period <= 0)
        .withColumn(
            "asked",
            F.explode(F.sequence(next_period, F.least("next_active", F.lit(0)))),
        )
        .withColumns(
            {
                "cut_off": F.date_add(
                    F.lit(last_cutoff_date), target_period * period_days
                ),
                "recent_days": F.when(
                    target_period == next_period, F.col("days")
                ).otherwise(0),
                "bought_again": target_period.eqNullSafe(F.col("next_active")),
            }
        )
    )


def _fit_probability(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression so scoring stays in codegen."""
    if not (num_examples := training_df.count()):
        return F.lit(0.5)
    features = _build_features()
    labelled_df = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REG_PARAM + 1 / num_examples, tol=1e-4).fit(
        labelled_df
    )
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (feature * weight for feature, weight in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_features() -> list[Column]:
    recency = F.datediff("cut_off", "last_day")
    tenure = F.datediff("cut_off", "first_day")
    overdue_purchases = recency * F.col("purchase_days") / tenure
    return [
        F.sqrt(recency),
        F.log1p(recency),
        F.log1p(tenure),
        F.log1p(overdue_purchases),
        F.log1p("purchase_days"),
        F.log1p("recent_days"),
        F.log1p("spend"),
        F.log1p(F.greatest("cust_credit_limit", F.lit(0))),
    ]
