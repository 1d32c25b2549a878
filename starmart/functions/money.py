"""Money arithmetic: sums are exact decimals, and undefined ratios are null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MONEY, MONEY_TOTAL

_CENT = Decimal("0.01")
_BILLION = 10**9
_TRILLION = 10**12


def sum_amounts(column: str) -> Column:
    """Return the exact sum of a column of individual amounts, or null if all are null.

    Spark sums high-precision decimals as objects, at about twice the cost of integers. Cents are
    therefore summed as two integers, billions and remainder, to avoid overflow. A column that is
    not of type ``MONEY``, such as a decimal with scale 4, is summed directly and only its total
    is rounded to cents. The optimizer prunes the unused branch.
    """
    cents = (F.col(column).cast(MONEY) * 100).cast("long")
    billions = F.sum(F.call_function("div", cents, F.lit(_BILLION))).cast(
        "decimal(19,0)"
    )
    total = ((billions * _BILLION + F.sum(cents % _BILLION)) * F.lit(_CENT)).cast(
        MONEY_TOTAL
    )
    is_money_type = F.typeof(F.max(column)) == MONEY.simpleString()
    return F.when(is_money_type, total).otherwise(sum_subtotals(column))


def sum_subtotals(subtotal: Column | str) -> Column:
    """Return the exact sum of subtotals, which may exceed the range of an individual amount."""
    return F.sum(subtotal).cast(MONEY_TOTAL)


def split_total(column: str) -> list[Column]:
    """Split a money total into two integers: ``trillions`` of cents and the remaining ``cents``.

    The pair takes less space in a shuffle or sort than one high-precision decimal. It can represent
    any total, and daily ``cents`` values can be summed through the year 9999 without overflow.
    """
    cents = F.col(column) * 100
    return [
        F.call_function("div", cents, F.lit(_TRILLION)).alias("trillions"),
        (cents % _TRILLION).cast("long").alias("cents"),
    ]


def combine_total_parts(trillions: Column, cents: Column) -> Column:
    """Rebuild a money total from the parts returned by :func:`split_total`, or from their sums."""
    return ((trillions.cast("decimal(19,0)") * _TRILLION + cents) * F.lit(_CENT)).cast(
        MONEY_TOTAL
    )


def coalesce_zero(amount: Column | str) -> Column:
    """Return the amount as a money total, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero.

    Decimal division could reduce the result to as few as six decimal places.
    """
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def discount_pct(net: Column | str, gross: Column | str) -> Column:
    """Return the percentage discount from ``gross`` to ``net``, or null when ``gross`` is zero."""
    return (1 - safe_divide(net, gross)) * 100


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
