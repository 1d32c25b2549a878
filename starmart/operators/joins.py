"""Row-preserving joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from starmart.operators.frames import present
from starmart.session import estimate_size_bytes, materialize, get_shuffle_partitions

SALT_COLUMN = "_salt"
MAX_BROADCAST_KEYS = 1_000_000
MAX_HOT_KEYS = 1000
MAX_SALTS = 1024
_TARGET_SAMPLE_BYTES = 64 << 20
_MIN_SAMPLE_FRACTION = 0.02


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


class HotKeys:
    """Detects and salts join keys that would overload a shuffle partition.

    Hot keys are detected with a frequent-items sketch, on a sample for large inputs. False
    positives and negatives only affect partition balance, never the join result. Salting is
    skipped if there are no hot keys.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        key_hash = F.xxhash64(*keys)
        top_keys = F.call_function("approx_top_k", key_hash, F.lit(MAX_HOT_KEYS))
        fraction = _TARGET_SAMPLE_BYTES / max(
            estimate_size_bytes(df.select(*keys)), _TARGET_SAMPLE_BYTES
        )
        sample = (
            df.sample(max(fraction, _MIN_SAMPLE_FRACTION), seed=0)
            if fraction < 1
            else df
        )
        candidates, total = sample.agg(top_keys, F.count("*")).first()
        hot_hashes = [
            key
            for key, count in candidates
            if count > 1 and count * num_partitions * 2 > total
        ]
        self._is_hot = key_hash.isin(hot_hashes)
        self._salts = min(4 * num_partitions, MAX_SALTS)
        self.join_keys = [*keys, SALT_COLUMN] if hot_hashes else list(keys)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes hot-key rows. All other rows get salt 0.

        The salt is a hash of the row's values and partition ID, so it is stable across task
        retries and also distributes exact duplicates.
        """
        if SALT_COLUMN not in self.join_keys:
            return df
        salt = F.pmod(
            F.hash(F.spark_partition_id(), *_deterministic_columns(df)),
            F.lit(self._salts),
        )
        return df.withColumn(SALT_COLUMN, F.when(self._is_hot, salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        if SALT_COLUMN not in self.join_keys:
            return lookup_df
        max_salt = F.when(self._is_hot, self._salts - 1).otherwise(0)
        return lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
        )


def _deterministic_columns(df: DataFrame) -> list[str]:
    """Return columns that hash the same across retries. Floating-point sums are order-dependent."""
    stable_types = (IntegralType, DecimalType, StringType, DateType, TimestampNTZType)
    return [
        field.name for field in df.schema if isinstance(field.dataType, stable_types)
    ]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup table when it is small enough. Otherwise a shuffle join with salted
    hot keys is used. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``df`` is
    expensive to compute, pass a cheaper DataFrame with the same key distribution as ``skew_from``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup_df):
        joined = df.join(lookup_df, keys, how)
    else:
        hot_keys = HotKeys(df if skew_from is None else skew_from, keys)
        joined = (
            hot_keys.scatter(df)
            .join(hot_keys.replicate(lookup_df), hot_keys.join_keys, how)
            .drop(SALT_COLUMN)
        )
    left_cols = df.columns
    return joined.select(
        *left_cols, *[name for name in joined.columns if name not in left_cols]
    )


def flag_unmatched(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``, true where the row's key has no nulls and is missing from ``lookup_df``.

    There are usually few unmatched keys, even for a very large lookup table. They are computed from
    the distinct keys and, if few enough, broadcast to avoid shuffling ``df``. If ``df`` is
    expensive to compute, pass a cheaper DataFrame with the same keys as ``keys_from``.
    """
    keys = list(keys)
    source_df = df if keys_from is None else keys_from
    lookup_keys = lookup_df.select(*keys).distinct()
    if fits_broadcast(lookup_keys):
        flagged = lookup_join(
            df, lookup_keys.withColumn(flag_col, F.lit(False)), keys, "left"
        )
        return flagged.withColumn(flag_col, F.coalesce(flag_col, present(*keys)))

    source_keys = source_df.filter(present(*keys)).select(*keys).distinct()
    missing_keys = materialize(
        source_keys.join(lookup_keys, keys, "left_anti"), "missing_keys"
    )
    missing_keys = missing_keys.withColumn(flag_col, F.lit(True))
    if missing_keys.count() <= MAX_BROADCAST_KEYS:
        flagged = df.join(F.broadcast(missing_keys), keys, "left")
    else:
        flagged = lookup_join(df, missing_keys, keys, "left", skew_from=source_df)
    return flagged.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))


def filter_unmatched(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key has no nulls and is missing from ``lookup_df``."""
    return (
        flag_unmatched(df, lookup_df, keys, "_unmatched")
        .filter("_unmatched")
        .drop("_unmatched")
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, valid_from_col: str
) -> DataFrame:
    """Left join each row to the latest version of its key on or before ``date_col``.

    ``versions`` must have one row per key and ``valid_from_col`` date. The lookup runs on distinct
    keys and dates, so a window has at most two rows per calendar day regardless of key skew.
    """
    value_cols = [name for name in versions.columns if name != key]
    key_dates = df.select(key, date_col).dropna().distinct()
    version_rows = versions.filter(present(key, valid_from_col)).select(
        key,
        F.col(valid_from_col).alias(date_col),
        F.struct(*value_cols).alias("_version"),
    )
    is_probe_row = F.col("_version").isNull()
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_probe_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved = (
        version_rows.unionByName(key_dates, allowMissingColumns=True)
        .withColumn("_found", F.last("_version", ignorenulls=True).over(as_of_window))
        .filter(is_probe_row & F.col("_found").isNotNull())
        .select(key, date_col, "_found.*")
    )
    return lookup_join(df, resolved, [key, date_col], "left")
