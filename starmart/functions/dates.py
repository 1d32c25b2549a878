"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(value: date | datetime | None) -> Column:
    """Return a date or ``timestamp_ntz`` literal. Plain ``lit`` treats a datetime as local time."""
    if isinstance(value, datetime):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("date") if value else F.lit(None)


def month_start(time_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(time_col), "month")


def quarter_start(time_col: Column | str) -> Column:
    """Return the first day of the quarter."""
    return F.trunc(F.to_date(time_col), "quarter")


def week_start(time_col: Column | str) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(F.to_date(time_col), "week")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col).cast("long") * 12 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Return the date as an integer key in YYYYMMDD format."""
    return (
        F.year(date_col).cast("long") * 10000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def date_parts(date_col: Column | str) -> list[Column]:
    """Extract the ``day``, ``month``, ``year`` and ``quarter`` columns from a date."""
    extractors = {
        "day": F.dayofmonth,
        "month": F.month,
        "year": F.year,
        "quarter": F.quarter,
    }
    return [
        extract(date_col).cast("long").alias(name)
        for name, extract in extractors.items()
    ]


def date_from_day_number(day_number: Column, start_date: date) -> Column:
    """Convert a day number to a date, with ``start_date`` as day 1; null outside years 1-9999."""
    in_range = day_number.between(
        (date.min - start_date).days + 1, (date.max - start_date).days + 1
    )
    return F.when(in_range, F.date_add(F.lit(start_date), (day_number - 1).cast("int")))


def iso_text(time_col: Column) -> Column:
    """Format a timestamp as an ISO 8601 string, e.g. ``2024-06-30T08:15:00.000000``.

    Uses a string cast because ``date_format`` converts through the session time zone and would
    shift timestamps that fall in a daylight-saving gap.
    """
    text = F.translate(time_col.cast("string"), " ", "T")
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)
