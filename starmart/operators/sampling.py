"""Deterministic sampling of tables without a primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import replicate_rows

_RANDOM_BITS = 53


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row, including duplicates, independently with probability ``fraction``.

    ``DataFrame.sample`` returns different rows when file splits or ordering change. This function
    hashes the seed, the row's values and its index among exact duplicates instead, so the sample
    is independent of the table's physical layout.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The sampling rate must be above 0 and at most 1, not {fraction}"
        )
    indexed = replicate_rows(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), "_copies", "_n"
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    null_flags = [F.col(name).isNull() for name in df.columns]
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *null_flags, "_n")
    random_value = F.shiftrightunsigned(row_hash, 64 - _RANDOM_BITS)
    return indexed.filter(random_value < int(fraction * 2**_RANDOM_BITS)).select(
        *df.columns
    )
