"""Incremental fact loading: accept only rows strictly after the target's high-water mark.

This makes replays idempotent, but skips late-arriving rows, rows equal to the mark and rows with a
null timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.operators.joins import lookup_join


def compute_high_water_mark(
    df: DataFrame, time_column: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum time as ``high_water`` and the ``row_count``, overall or per group."""
    return df.groupBy(*group_keys).agg(
        F.max(time_column).alias("high_water"), F.count("*").alias("row_count")
    )


def filter_after_mark(
    df: DataFrame, time_column: str, mark: date | datetime | None
) -> DataFrame:
    """Return the rows strictly after ``mark``. A null timestamp or mark never matches."""
    return df.filter(F.col(time_column) > time_literal(mark))


def filter_new_rows(
    staged: DataFrame, target: DataFrame, time_column: str
) -> DataFrame:
    """Return staged rows after the target's high-water mark, or all if the target is empty."""
    mark = compute_high_water_mark(target, time_column).first()
    return (
        filter_after_mark(staged, time_column, mark.high_water)
        if mark.row_count
        else staged
    )


def filter_new_rows_by_group(
    staged: DataFrame, marks: DataFrame, time_column: str, group_keys: Sequence[str]
) -> DataFrame:
    """Apply a ``high_water`` mark per group, such as a store. Groups not in ``marks`` keep all rows."""
    group_marks = marks.select(*group_keys, "high_water", F.lit(True).alias("has_rows"))
    is_new = F.col("has_rows").isNull() | (F.col(time_column) > F.col("high_water"))
    return (
        lookup_join(staged, group_marks, group_keys, "left")
        .filter(is_new)
        .select(*staged.columns)
    )


def preview_append(staged: DataFrame, target: DataFrame, time_column: str) -> DataFrame:
    """Return one row counting the staged rows an append would load and, by reason, would skip."""
    mark = compute_high_water_mark(target, time_column).first()
    has_rows = F.lit(mark.row_count > 0)
    high_water = time_literal(mark.high_water).cast(target.schema[time_column].dataType)
    event_time = F.col(time_column)
    return staged.agg(
        has_rows.alias("target_has_rows"),
        high_water.alias("high_water"),
        F.count_if(~has_rows | (event_time > high_water)).alias("pending_rows"),
        F.count_if(event_time == high_water).alias("equal_rows"),
        F.count_if(event_time < high_water).alias("earlier_rows"),
        F.count_if(has_rows & (event_time.isNull() | high_water.isNull())).alias(
            "undated_rows"
        ),
    )
