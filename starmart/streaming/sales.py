"""Streaming jobs for sales data.

Sales can arrive months late and must all be counted, so these jobs set no watermark. State that
grows with the data is kept in tables rather than in the executors' state store. A batch either
appends to those tables or rewrites only the affected weeks.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.dates import week_start, time_literal
from starmart.functions.money import sum_amounts, sum_subtotals
from starmart.jobs.merge import merge_running_totals, sum_by_keys
from starmart.operators.calendar import today
from starmart.operators.frames import present
from starmart.quality.rules import Models, Relationship, Rule, add_violation_flags
from starmart.session import materialized, estimate_num_partitions
from starmart.storage.lake import LakeTable
from starmart.storage.warehouse import StoredTable
from starmart.storage.writing import time_from_text, format_timestamp
from starmart.streaming.change_log import ChangeLog
from starmart.streaming.feeds import for_each_batch


def _aggregate_sales(sales: DataFrame, *keys) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.count("*").alias("sale_rows"), sum_amounts("amount_sold").alias("total_sold")
    )


def land_sales(
    sales: DataFrame, table: LakeTable, late_hours: int = 48
) -> DataStreamWriter:
    """Write each sale to the lake exactly once, adding ``sale_date`` and ``is_late``.

    Each micro-batch becomes a dated delta, which loads and compaction process like any other.
    """
    deadline = F.col("time_id") + F.make_dt_interval(hours=F.lit(late_hours))
    flagged_df = sales.withColumns(
        {
            "sale_date": F.to_date("time_id"),
            "is_late": F.coalesce(F.col("committed_at") > deadline, F.lit(False)),
        }
    )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        table.land_micro_batch(batch_df, batch, today(), "time_id")

    return for_each_batch(flagged_df, table, process_batch)


def daily_channel_revenue(
    sales: DataFrame, channels: DataFrame, report: StoredTable
) -> DataStreamWriter:
    """Maintain sale counts and revenue per day and channel description.

    The state is one row per day and channel, small enough to keep entirely in the state store.
    """
    dated_df = sales.filter(F.col("time_id").isNotNull()).withColumn(
        "sale_date", F.to_date("time_id")
    )
    totals_df = _aggregate_sales(dated_df, "sale_date", "channel_id")

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        enriched_df = batch_df.join(
            channels.select("channel_id", "channel_desc"), "channel_id"
        )
        report.replace(
            sum_by_keys(enriched_df.drop("channel_id"), ["sale_date", "channel_desc"]),
            batch,
        )

    return for_each_batch(totals_df, report, process_batch, mode="complete")


def finalize_daily_totals(
    sales: DataFrame,
    finalized_table: StoredTable,
    pending_table: StoredTable,
    quarantine_table: StoredTable,
    grace_days: int = 7,
) -> DataStreamWriter:
    """Publish each day's product totals once, after ``grace_days`` full days have passed.

    The stream's clock is the latest ``committed_at`` seen. Sales with no date, and those committed
    or received after their day was finalized, go to ``quarantine_table``. A watermark cannot
    express this, because it would have to be defined on the same column as the daily windows.
    """
    cutoff_date = F.date_add("sale_date", grace_days + 1)
    keys = ["sale_date", "prod_id"]

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        if pending_table.has_applied(batch):
            return
        previous_clock = (
            time_from_text(pending_table.version.notes["clock"])
            if pending_table.exists()
            else None
        )

        dated_df = batch_df.withColumn("sale_date", F.to_date("time_id"))
        arrival_date = F.greatest(
            F.to_date("committed_at"), time_literal(previous_clock)
        )
        is_on_time = F.coalesce(arrival_date < cutoff_date, F.lit(False))
        totals_df = _aggregate_sales(dated_df.filter(is_on_time), *keys)
        if pending_table.exists():
            totals_df = sum_by_keys(pending_table.read().unionByName(totals_df), keys)

        # Commit pending totals last, so a replayed batch sees the same state as its first attempt.
        max_commit_date = _quarantine_late_sales(
            dated_df, ~is_on_time, quarantine_table, batch
        )
        clock = max(filter(None, [previous_clock, max_commit_date]), default=None)
        # Filter on the bare column so predicate pushdown can skip pages with no pending days.
        is_final = F.col("sale_date") < F.date_sub(time_literal(clock), grace_days)
        with materialized(totals_df, "day_totals") as daily_df:
            finalized_table.append(daily_df.filter(is_final), batch)
            pending_table.replace(
                daily_df.filter(~is_final), batch, clock=format_timestamp(clock)
            )

    return for_each_batch(sales, pending_table, process_batch)


def _quarantine_late_sales(
    sales: DataFrame, is_late: Column, table: StoredTable, batch: int
) -> date | None:
    """Quarantine late sales and return the batch's latest commit date, using a single scan."""
    max_commit_date = F.to_date(F.max("committed_at")).alias("day")
    if table.has_applied(batch):
        # A replay writes nothing, so there is no scan to observe.
        return sales.agg(max_commit_date).first()["day"]
    observation = Observation()
    table.append(sales.observe(observation, max_commit_date).filter(is_late), batch)
    return observation.get["day"]


def maintain_sliding_top_products(
    sales: DataFrame,
    products: DataFrame,
    weekly: StoredTable,
    rankings_table: StoredTable,
    weeks: int = 4,
    places: int = 10,
) -> DataStreamWriter:
    """Maintain the top-selling product names per ``weeks``-week window, starting every Monday.

    The only state is weekly totals. A batch rewrites its own weeks, and only the windows that
    contain them are re-ranked. ``rankings_table`` has just a few rows per calendar week.
    """
    keys = ["week", "prod_name"]
    offsets = [timedelta(weeks=offset) for offset in range(weeks)]

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        if rankings_table.has_applied(batch):
            return
        valid_df = batch_df.filter(present("time_id", "amount_sold"))
        product_totals_df = (
            valid_df.groupBy(week_start("time_id").alias("week"), "prod_id")
            .agg(sum_amounts("amount_sold").alias("total_sold"))
            .join(products, "prod_id")
            .select(*keys, "total_sold")
        )
        merge_running_totals(
            weekly, sum_by_keys(product_totals_df, keys), keys, batch, "week"
        )

        changed_weeks = map(date.fromisoformat, weekly.changed_partitions())
        window_starts = {week - offset for week in changed_weeks for offset in offsets}
        is_affected = F.col("window_start").isin(*window_starts)
        weekly_df = weekly.read_partitions(
            {start + offset for start in window_starts for offset in offsets}
        )
        rankings_df = best_of_windows(weekly_df, weeks, places).filter(is_affected)
        if rankings_table.exists():
            rankings_df = (
                rankings_table.read().filter(~is_affected).unionByName(rankings_df)
            )
        rankings_table.replace(rankings_df.hint("rebalance"), batch)

    return for_each_batch(sales, weekly, process_batch)


def best_of_windows(weekly: DataFrame, weeks: int, places: int) -> DataFrame:
    """Return the top ``places`` product names by ``total_sold`` per ``weeks``-week window."""
    window_starts = F.array(
        *[F.date_sub("week", 7 * offset) for offset in range(weeks)]
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("total_sold"), F.asc_nulls_last("prod_name")
    )
    # Partition by product name so windows aggregate locally and only top rows are shuffled again.
    return (
        weekly.repartition(estimate_num_partitions(weekly), "prod_name")
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start", "prod_name")
        .agg(sum_subtotals("total_sold").alias("total_sold"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("window_start", F.col("place").cast("long"), "prod_name", "total_sold")
    )


def count_rule_failures(
    sales: DataFrame, rules: Iterable[Rule], dimensions: Models, counts: StoredTable
) -> DataStreamWriter:
    """Maintain counts of null and unmatched foreign keys per commit date and column."""
    relationships = [rule for rule in rules if isinstance(rule, Relationship)]
    count_exprs = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(F.isnull(rule.column)).alias("null_rows"),
            F.count_if(rule.reason).alias("unknown_rows"),
        )
        for rule in relationships
    ]

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        daily_df = (
            add_violation_flags(batch_df, relationships, dimensions)
            .groupBy(F.to_date("committed_at").alias("commit_date"))
            .agg(F.array(*count_exprs).alias("tallies"))
            .select("commit_date", F.inline("tallies"))
        )
        merge_running_totals(counts, daily_df, ["commit_date", "column_name"], batch)

    return for_each_batch(sales, counts, process_batch)


def with_alerts(
    counts: DataFrame, max_failure_rate: Decimal = Decimal("0.02")
) -> DataFrame:
    """Add an ``alert`` column that is true where the failure rate exceeds ``max_failure_rate``."""
    failed_rows = F.col("null_rows") + F.col("unknown_rows")
    return counts.withColumn(
        "alert", failed_rows > F.col("checked_rows") * F.lit(max_failure_rate)
    )


def session_log(sessions_table: StoredTable, gap_days: int = 30) -> ChangeLog:
    """Return a change log of customer sessions: runs of sale dates at most ``gap_days`` apart."""
    return ChangeLog(sessions_table, lambda df: merge_sessions(df, gap_days))


def customer_spells(sales: DataFrame, change_log: ChangeLog) -> DataStreamWriter:
    """Append each batch's sessions to a :func:`session_log`, which merges them with prior ones."""

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        valid_df = batch_df.filter(present("cust_id", "time_id"))
        daily_df = _aggregate_sales(
            valid_df, "cust_id", F.to_date("time_id").alias("first_day")
        )
        change_log.add(
            change_log.resolve(daily_df.withColumn("last_day", F.col("first_day"))),
            batch,
        )

    return for_each_batch(sales, change_log.table, process_batch)


def merge_sessions(partial_sessions: DataFrame, gap_days: int) -> DataFrame:
    """Merge each customer's partial sessions that overlap or are at most ``gap_days`` apart."""
    # Sales are pre-aggregated by day, so these windows do not grow with the number of sales.
    customer_window = Window.partitionBy("cust_id").orderBy("first_day", "last_day")
    max_previous_end = F.max("last_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "breaks", F.datediff("first_day", max_previous_end) > gap_days
        )
        .withColumn("spell", F.count_if("breaks").over(customer_window))
        .groupBy("cust_id", "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("sale_rows").alias("sale_rows"),
            sum_subtotals("total_sold").alias("total_sold"),
        )
        .drop("spell")
    )
