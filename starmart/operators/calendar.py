"""Build date dimensions and date spines."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, date_parts

# Inclusive date range of the shop calendar.
SHOP_START_DATE = date(2024, 1, 1)
SHOP_END_DATE = date(2024, 12, 31)


def today() -> date:
    """Return the current UTC date, used as the snapshot date."""
    return datetime.now(UTC).date()


def build_calendar(
    spark: SparkSession,
    start_date: date = SHOP_START_DATE,
    end_date: date = SHOP_END_DATE,
) -> DataFrame:
    """Build the date dimension, one row per day from ``start_date`` to ``end_date`` inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The calendar cannot end on {end_date}, before it starts on {start_date}"
        )
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    dates = offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    )
    return derive_date_attributes(dates)


def derive_date_attributes(dates: DataFrame) -> DataFrame:
    """Derive the date dimension's key and attributes from the ``date`` column."""
    return dates.select(date_key("date").alias("date_id"), "date", *date_parts("date"))


def build_date_spine(df: DataFrame, date_column: str) -> DataFrame:
    """Return one row per day from the minimum to the maximum of ``date_column``, inclusive."""
    bounds = df.agg(F.min(date_column).alias("first"), F.max(date_column).alias("last"))
    return bounds.select(F.explode(F.sequence("first", "last")).alias(date_column))
