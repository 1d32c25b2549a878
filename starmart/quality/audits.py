"""Audits of order amounts, daily volume, and rows missed by high-water mark loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import discount_pct, coalesce_zero
from starmart.operators.calendar import build_date_spine
from starmart.operators.snapshots import SNAPSHOT_DATE_COLUMN


def audit_order_lines(orders: DataFrame) -> DataFrame:
    """Add ``discount_pct`` and ``finding``, the line's first failed amount check or ``ok``."""
    gross = F.col("total")
    net = F.col("discounted_total")
    expected_total = F.try_multiply("price", "quantity")
    is_incomplete = (
        F.isnull("quantity") | F.isnull("price") | gross.isNull() | net.isNull()
    )
    # A 0-100% discount puts net between zero and gross, including for returns (negative gross).
    in_range = net.between(F.least(gross, F.lit(0)), F.greatest(gross, F.lit(0)))
    finding = (
        F.when(is_incomplete, "incomplete")
        .when(~gross.eqNullSafe(expected_total), "total_mismatch")
        .when(gross == 0, "zero_total")
        .when(~in_range, "discount_out_of_range")
        .otherwise("ok")
    )
    return orders.withColumns(
        {"discount_pct": discount_pct(net, gross), "finding": finding}
    )


def audit_late_arrivals(sales: DataFrame) -> DataFrame:
    """Summarize by ``commit_date`` the sales missed by extracting past the prior day's bookmark."""
    dated_sales = sales.withColumn("commit_date", F.to_date("committed_at"))
    # The unpartitioned window and the broadcast are safe: there is only one row per day.
    prior_days_window = Window.orderBy("commit_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bookmarks = (
        dated_sales.groupBy("commit_date")
        .agg(F.max("time_id").alias("newest"))
        .select(
            "commit_date", F.max("newest").over(prior_days_window).alias("bookmark")
        )
    )
    event_time = F.col("time_id")
    bookmark = F.col("bookmark")
    is_missed = bookmark.isNotNull() & (event_time.isNull() | (event_time <= bookmark))
    return (
        dated_sales.join(F.broadcast(bookmarks), "commit_date")
        .groupBy("commit_date", "bookmark")
        .agg(
            F.count("*").alias("committed_rows"),
            F.count_if(is_missed).alias("missed_rows"),
            coalesce_zero(F.sum(F.when(is_missed, F.col("amount_sold")))).alias(
                "missed_amount"
            ),
        )
    )


def detect_append_drift(snapshots: DataFrame, time_column: str) -> DataFrame:
    """Return rows whose counts differ between the latest snapshot and an append-only fact table.

    The fact table is the result of loading each snapshot's rows above the high-water mark. Each
    load's mark is derived from the snapshots' maximum timestamps, so no load has to be replayed.
    """
    data_columns = snapshots.drop(SNAPSHOT_DATE_COLUMN).columns
    # The unpartitioned windows and the broadcast are safe: there is only one row per snapshot date.
    snapshot_window = Window.orderBy(SNAPSHOT_DATE_COLUMN)
    prior_window = snapshot_window.rowsBetween(Window.unboundedPreceding, -1)
    has_initial_watermark = F.first("newest").over(snapshot_window).isNotNull()
    watermarks = (
        snapshots.groupBy(SNAPSHOT_DATE_COLUMN)
        .agg(F.max(time_column).alias("newest"))
        .select(
            SNAPSHOT_DATE_COLUMN,
            F.lag(SNAPSHOT_DATE_COLUMN)
            .over(snapshot_window)
            .isNull()
            .alias("_is_first"),
            F.lead(SNAPSHOT_DATE_COLUMN)
            .over(snapshot_window)
            .isNull()
            .alias("_is_last"),
            F.when(has_initial_watermark, F.max("newest").over(prior_window)).alias(
                "_mark"
            ),
        )
    )
    in_source = F.col("_is_last")
    in_fact = F.col("_is_first") | (F.col(time_column) > F.col("_mark"))
    return (
        snapshots.join(F.broadcast(watermarks), SNAPSHOT_DATE_COLUMN)
        .filter(in_source | in_fact)
        .groupBy(*data_columns)
        .agg(
            F.count_if(in_source).alias("source_count"),
            F.count_if(in_fact).alias("warehouse_count"),
        )
        .filter(F.col("source_count") != F.col("warehouse_count"))
    )


def detect_volume_anomalies(sales: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Compare each day's ``row_count`` with that weekday's median over the previous four weeks.

    The ``verdict`` is ``high`` or ``low`` when they differ by more than a factor of ``tolerance``.
    Days without sales are included, since an outage is the most important anomaly to detect.
    """
    sale_dates = sales.select(F.to_date("time_id").alias("sale_date")).dropna()
    counts = sale_dates.groupBy("sale_date").agg(F.count("*").alias("row_count"))
    daily_df = (
        build_date_spine(counts, "sale_date")
        .join(counts, "sale_date", "left")
        .fillna(0)
    )

    weekday_window = Window.partitionBy(F.weekday("sale_date")).orderBy("sale_date")
    history = F.sort_array(
        F.collect_list("row_count").over(weekday_window.rowsBetween(-4, -1))
    )
    median = F.when(F.size(history) == 4, (history[1] + history[2]) / 2)
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(row_count > baseline * tolerance, "high")
        .when(row_count < baseline / tolerance, "low")
        .otherwise("normal")
    )
    return daily_df.withColumn("baseline", median).withColumn("verdict", status)
