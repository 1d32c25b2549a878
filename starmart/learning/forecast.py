"""Forecasts each channel's daily revenue.

Per-channel daily revenue is noisy, but all channels share the same seasonality and trend. A Poisson
regression is fitted to historical daily totals, and its forecast is allocated by channel share.
Sample weights decay with age, and a robust loss keeps outliers from distorting the seasonality.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import quarter_start
from starmart.functions.money import sum_amounts, coalesce_zero, safe_divide
from starmart.operators.calendar import build_calendar
from starmart.session import materialize

HALF_LIFE_DAYS = 365
# Regularisation strength, in pseudo-days that show no effect. It matters most for short histories.
PRIOR_DAYS = 1.0
# A residual of this many times the 90th percentile of daily revenue halves a day's weight.
ERROR_SCALE = 3
ROBUST_FIT_ITERATIONS = 2


def forecast_channel_revenue(
    sales: DataFrame, channels: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``forecast_sold`` and ``actual_sold`` per channel and day.

    The model is trained only on sales before ``start_date``, and only their channels are forecast.
    """
    daily_revenue = (
        sales.filter(F.col("time_id").isNotNull())
        .groupBy("channel_id", F.to_date("time_id").alias("sale_date"))
        .agg(sum_amounts("amount_sold").alias("sold"))
        .join(channels, "channel_id", "left_semi")
    )
    daily_revenue = materialize(daily_revenue, "daily_revenue")
    sale_date = F.col("sale_date")
    history = daily_revenue.filter(sale_date < start_date)
    daily_predictions = _fit_daily_revenue(history, start_date, end_date)

    # Both broadcasts are small: one row per calendar day.
    history_by_channel = history.join(
        F.broadcast(daily_predictions), "sale_date"
    ).groupBy("channel_id")
    channel_levels = history_by_channel.agg(
        F.sum(F.col("sold") * F.col("weight")).alias("level")
    )
    channel_share = safe_divide(
        "level", channel_levels.agg(F.sum(F.abs("level"))).scalar()
    )
    return (
        channel_levels.withColumn(
            "sale_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .join(F.broadcast(daily_predictions), "sale_date")
        .join(daily_revenue, ["channel_id", "sale_date"], "left")
        .select(
            "channel_id",
            "sale_date",
            coalesce_zero("sold").alias("actual_sold"),
            F.coalesce(channel_share * F.col("expected"), F.lit(0.0)).alias(
                "forecast_sold"
            ),
        )
    )


def _fit_daily_revenue(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the ``expected`` total revenue and sample ``weight`` of each past and forecast day.

    Minimises the Cauchy loss by iterative reweighting, downweighting days with large residuals.
    """
    total_sold = F.greatest(F.sum("sold").cast("double"), F.lit(0.0)).alias("sold")
    daily_totals = (
        history.groupBy("sale_date").agg(total_sold).filter(F.col("sold") > 0)
    )
    history_start, p90_revenue = daily_totals.agg(
        F.min("sale_date"), F.percentile("sold", 0.9)
    ).first()
    sale_date = F.col("sale_date")
    daily_df = (
        build_calendar(history.sparkSession, history_start or start_date, end_date)
        .select(F.col("date").alias("sale_date"))
        .join(daily_totals, "sale_date", "left")
        .select(
            sale_date,
            (F.coalesce("sold", F.lit(0.0)) / (p90_revenue or 1)).alias("label"),
            F.pow(0.5, F.datediff(F.lit(start_date), sale_date) / HALF_LIFE_DAYS).alias(
                "freshness"
            ),
        )
    )
    if not p90_revenue:
        return daily_df.select(
            sale_date, F.lit(0.0).alias("expected"), F.lit(0.0).alias("weight")
        )

    fitted_df = materialize(daily_df, "daily_totals").withColumns(
        {"features": _build_features(sale_date, start_date), "prediction": F.lit(0.5)}
    )
    residual = (F.col("label") - F.col("prediction")) / ERROR_SCALE
    weight = (F.col("freshness") / (1 + residual * residual)).alias("weight")
    effective_days = (
        fitted_df.filter(sale_date < start_date).agg(F.sum("freshness")).first()[0]
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        weightCol="weight",
        regParam=PRIOR_DAYS / effective_days,
        tol=1e-3,
    )
    for _ in range(ROBUST_FIT_ITERATIONS):
        weighted_df = fitted_df.withColumn("weight", weight).drop("prediction")
        fitted_df = regression.fit(
            weighted_df.filter(sale_date < start_date)
        ).transform(weighted_df)
    return fitted_df.select(
        sale_date, (F.col("prediction") * p90_revenue).alias("expected"), weight
    )


def _build_features(day: Column, origin: date) -> Column:
    """Build a vector of weekday, quarter-end, annual seasonality and trend features."""
    years = F.datediff(day, F.lit(origin)) / 365.25
    next_day = F.date_add(day, 1)
    features = [
        *[F.weekday(day) == weekday for weekday in range(7)],
        quarter_start(next_day) == next_day,
        *[trig_fn(years * (2 * math.pi)) for trig_fn in (F.sin, F.cos)],
        years,
    ]
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))
