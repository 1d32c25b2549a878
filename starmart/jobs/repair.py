"""Reconciles a fact table with its source by reloading only the day partitions that differ.

Bookmark-based incremental loads miss late-arriving sales, undated sales and corrections. Both sides
are aggregated to one checksum per day, so comparing them shuffles no detail rows. The fact table is
partitioned by day, and matching partitions are not rewritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import isin_null_safe
from starmart.session import estimate_num_partitions
from starmart.storage.warehouse import StoredTable

DATE_COLUMN = "sale_date"
Checksums = dict[date | None, list[int]]


class RepairError(RuntimeError):
    """Raised when reloaded days still differ, meaning the source changed during the repair."""


def overwrite_day_partitions(
    fact: StoredTable, df: DataFrame, time_column: str = "time_id"
) -> None:
    """Overwrite the day partitions present in ``df``. Null dates form their own partition."""
    fact.replace_partitions(
        _repartition_by_day(_with_date_column(df, time_column)), DATE_COLUMN
    )


def repair_days(
    fact: StoredTable,
    source_df: DataFrame,
    time_column: str = "time_id",
    summary: DataFrame | None = None,
) -> list[date | None]:
    """Reload, verify and return the days that have missing, extra or changed rows.

    Pass an up-to-date :func:`summarize_days` result for the fact table as ``summary`` to avoid
    scanning the table again.
    """
    fact_df = fact.read()
    source_df = _with_date_column(source_df, time_column)
    fact_checksums = _collect_checksums(
        summarize_days(fact_df) if summary is None else summary
    )
    source_checksums = _collect_checksums(
        summarize_days(source_df.select(*fact_df.columns))
    )
    if mismatched_days := find_mismatched_days(fact_checksums, source_checksums):
        replacement_df = source_df.filter(isin_null_safe(DATE_COLUMN, mismatched_days))
        fact.replace_partitions(
            _repartition_by_day(replacement_df), DATE_COLUMN, emptied=mismatched_days
        )
        reloaded_checksums = _collect_checksums(
            summarize_days(fact.read_partitions(mismatched_days))
        )
        if unresolved_days := find_mismatched_days(
            reloaded_checksums,
            {
                day: source_checksums[day]
                for day in mismatched_days
                if day in source_checksums
            },
        ):
            raise RepairError(
                f"{len(unresolved_days)} days of {fact.name} still differ from the source"
            )
    return mismatched_days


def summarize_days(df: DataFrame, *measures: Column) -> DataFrame:
    """Compute a per-day checksum over all columns, plus any extra ``measures``, in one scan."""
    # xxhash64 ignores nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return df.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("rows"),
        F.sum(F.shiftright(row_hash, 32)).alias("high"),
        F.sum(row_hash % (1 << 31)).alias("low"),
        *measures,
    )


def find_mismatched_days(
    fact_checksums: Checksums, source_checksums: Checksums
) -> list[date | None]:
    """Return the days whose checksums differ or that exist on only one side."""
    return [
        day
        for day in fact_checksums | source_checksums
        if fact_checksums.get(day) != source_checksums.get(day)
    ]


def _collect_checksums(summary: DataFrame) -> Checksums:
    # Safe to collect: there is only one row per calendar day.
    return {
        day: checksum
        for day, *checksum in summary.select(
            DATE_COLUMN, "rows", "high", "low"
        ).collect()
    }


def _with_date_column(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn(DATE_COLUMN, F.to_date(time_column))


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Range-partition evenly so most days produce one file and skewed days span several tasks."""
    return df.repartitionByRange(
        estimate_num_partitions(df), DATE_COLUMN, F.hash(*df.columns)
    )
