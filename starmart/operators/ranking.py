"""Ranking and cumulative operators that never sort a whole table or skewed group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize


def sort_by_measure_desc(df: DataFrame, measure_col: str, label_col: str) -> DataFrame:
    """Sort by measure descending, then by label, nulls last. Adding a limit avoids a full sort."""
    return df.orderBy(F.desc_nulls_last(measure_col), F.asc_nulls_last(label_col))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of ``order_cols`` for each key, with nulls sorting lowest.

    Partial aggregation reduces the rows before the shuffle, so hot keys add no extra cost.
    """
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("_best"))
    return max_rows.select(*keys, "_best.*")


def add_running_totals(
    df: DataFrame,
    order_by: Column,
    totals: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums that include the current row. ``totals`` maps output to input columns.

    Rows must be unique on ``group_cols`` and ``order_by``, and the summed columns must be non-null.
    The data is range partitioned and the partitions are summed in parallel. A group that spans
    partitions is then offset by its subtotal from the preceding ones.
    """
    partitioned = df.repartitionByRange(*group_cols, order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned = materialize(partitioned, "ranges").withColumn(
        "_piece", F.struct("_range", *group_cols)
    )

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range", *group_cols)
        .agg(*[F.sum(column).alias(name) for name, column in totals.items()])
        .select(
            F.struct("_range", *group_cols).alias("_piece"),
            F.count("*").over(preceding_window).alias("_ranges_before"),
            F.struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in totals]
            ).alias("_carry"),
        )
        .filter(F.col("_ranges_before") > 0)
    )

    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = [
        (
            F.sum(column).over(running_window)
            + F.coalesce(F.col("_carry")[name], F.lit(0))
        ).alias(name)
        for name, column in totals.items()
    ]
    # Safe to broadcast: only the first group in each range partition can have an offset.
    return partitioned.join(F.broadcast(offsets), "_piece", "left").select(
        *df.columns, *running_sums
    )


def compute_exact_medians(
    frequencies: DataFrame, key: str, value_col: str, count_col: str
) -> DataFrame:
    """Compute the ``median`` per key from a frequency table with one row per key and value.

    If the total count is even, the median is the mean of the two middle values.
    """
    group_sizes = frequencies.groupBy(key).agg(F.sum(count_col).alias("_size"))
    # Prepend a row with the negated group size so the running sum crosses zero at the median.
    # This avoids a skewed join of the group size onto every value of a hot key.
    increments = frequencies.select(
        key, value_col, (2 * F.col(count_col)).alias("_step")
    ).unionByName(
        group_sizes.select(key, (-F.col("_size")).alias("_step")),
        allowMissingColumns=True,
    )
    cumulative = add_running_totals(
        increments, F.asc_nulls_first(value_col), {"_balance": "_step"}, [key]
    )
    median_rows = cumulative.filter(F.col("_balance").between(0, F.col("_step")))
    return median_rows.groupBy(key).agg(F.avg(value_col).alias("median"))
