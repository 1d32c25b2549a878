"""Reload a fact table's lookback window on every run to pick up late-arriving rows.

Each run computes the start of the next window, writing earlier rows to a closed segment and the
rest to the open segment. The next run overwrites the open segment without rewriting older data.
This avoids the many small files that daily partitions would create.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.storage.warehouse import StoredTable
from starmart.storage.writing import time_from_text, format_timestamp

SEGMENT = "segment"
OPEN_SEGMENT = 0


def reload_recent_days(
    fact_table: StoredTable,
    source_df: DataFrame,
    time_column: str = "time_id",
    days: int = 30,
) -> None:
    """Reload rows from the source, starting ``days`` days before the fact table's latest date.

    Older rows and rows with a null timestamp are preserved. If the table has no non-null
    timestamps, it is fully overwritten.
    """
    # Closed segment n contains only rows before the n-th window start or with a null timestamp.
    window_starts: list[str] = (
        fact_table.version.notes["window_starts"] if fact_table.exists() else []
    )
    window_start = time_from_text(window_starts[-1]) if window_starts else None
    if window_start is None:
        reload_df = source_df
        reopened_segments = range(1, len(window_starts) + 1)
        latest_date = _get_latest_date(source_df, time_column)
        window_starts = []
    else:
        is_outside_window = F.col(time_column).isNull() | (
            F.col(time_column) < _start_of_day(window_start)
        )
        # A closed segment is reopened only when the latest dates were removed from the source.
        reopened_segments = [
            segment
            for segment, start in enumerate(window_starts, 1)
            if start > window_starts[-1]
        ]
        recent_df = source_df.filter(F.col(time_column) >= _start_of_day(window_start))
        reload_df = recent_df.unionByName(
            fact_table.read_partitions(reopened_segments)
            .filter(is_outside_window)
            .drop(SEGMENT)
        )
        latest_date = _get_latest_date(recent_df, time_column)
        latest_date = latest_date or _get_latest_date(
            fact_table.read().filter(is_outside_window), time_column
        )
        window_starts = [min(start, window_starts[-1]) for start in window_starts]

    next_start = latest_date and latest_date - min(
        timedelta(days), latest_date - date.min
    )
    window_starts.append(format_timestamp(next_start))
    is_open = F.col(time_column) >= _start_of_day(next_start)
    segmented_df = reload_df.withColumn(
        SEGMENT, F.when(is_open, OPEN_SEGMENT).otherwise(len(window_starts))
    )
    fact_table.replace_partitions(
        segmented_df,
        SEGMENT,
        [OPEN_SEGMENT, *reopened_segments],
        window_starts=window_starts,
    )


def _get_latest_date(df: DataFrame, time_column: str) -> date | None:
    return df.agg(F.to_date(F.max(time_column))).first()[0]


def _start_of_day(day: date | None) -> Column:
    return time_literal(day and datetime.combine(day, time.min))
