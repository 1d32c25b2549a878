"""Parquet writers that collect statistics while writing, avoiding a second pass over the data."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class WriteStats:
    """A write's row count and high-water mark (its latest time, as an ISO string)."""

    row_count: int
    high_water: str | None


def write_with_stats(
    df: DataFrame,
    path: str,
    time_column: str | None = None,
    partition_by: str | None = None,
) -> WriteStats:
    """Write ``df`` to a path that must not exist yet, and return the write statistics."""
    observation = Observation()
    df.observe(observation, *_build_stats_columns(time_column)).write.parquet(
        path, partitionBy=partition_by
    )
    return _to_write_stats(observation.get)


def write_daily_partitions(
    df: DataFrame, path: str, date_column: str, time_column: str | None = None
) -> dict[str, WriteStats]:
    """Write ``df`` partitioned by date, and compute per-partition statistics from the files."""
    df.write.parquet(path, partitionBy=date_column)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    daily_stats = (
        written_df.groupBy(date_column)
        .agg(*_build_stats_columns(time_column))
        .collect()
    )
    if any(row[date_column] is None for row in daily_stats):
        raise ValueError(f"Every row needs a {date_column}")
    return {
        row[date_column].isoformat(): _to_write_stats(row.asDict())
        for row in sorted(daily_stats)
    }


def _build_stats_columns(time_column: str | None) -> list[Column]:
    row_count = F.count("*").alias("row_count")
    return (
        [row_count, F.max(time_column).alias("high_water")]
        if time_column
        else [row_count]
    )


def _to_write_stats(metrics: dict) -> WriteStats:
    return WriteStats(metrics["row_count"], format_timestamp(metrics.get("high_water")))


def new_write_id() -> str:
    """Return a folder name that is unique across writes and retries."""
    return uuid.uuid4().hex


def schema_to_nullable_ddl(schema: StructType) -> str:
    """Convert a schema to DDL with every column nullable, as it is once stored."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def format_timestamp(value: date | datetime | None) -> str | None:
    """Format a date or datetime as a fixed-width ISO string that sorts chronologically."""
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    return value.isoformat() if value else None


def time_from_text(text: str | None) -> date | datetime | None:
    if text is None:
        return None
    return datetime.fromisoformat(text) if "T" in text else date.fromisoformat(text)
