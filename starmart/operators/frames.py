"""DataFrame helpers for unions, projections and row replication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.session import get_shuffle_partitions

EXPANSION_CHUNK_SIZE = 10_000


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def union_by_name(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds each source's name."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as per-table metadata, that needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the logical plan alone guarantees zero rows, for example after ``limit(0)``."""
    max_rows = df._jdf.queryExecution().analyzed().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def present(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down."""
    return reduce(and_, map(F.isnotnull, columns))


def isin_null_safe(column: str, values: Iterable) -> Column:
    """Return an ``isin`` predicate that also matches nulls if ``values`` contains None."""
    values = list(values)
    is_match = F.col(column).isin([value for value in values if value is not None])
    return is_match | F.isnull(column) if None in values else is_match


def require_columns(df: DataFrame, columns: Sequence[str], table: str) -> None:
    """Raise ``MissingColumnsError`` listing any ``columns`` missing from ``df``, ignoring case."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks the declared columns {', '.join(missing)}"
        )


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that exist in ``df``."""
    return [name for name in columns if name in df.columns]


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])


def with_columns_no_inline(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns via a generator so later filters cannot inline and recompute them."""
    fields = [expr.alias(name) for name, expr in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def replicate_rows(
    df: DataFrame,
    count_column: str,
    index_column: str,
    chunk: int = EXPANSION_CHUNK_SIZE,
) -> DataFrame:
    """Replicate each row ``count_column`` times, numbering the copies from 0 in ``index_column``.

    To avoid skew, rows with more than ``chunk`` copies are first split into chunks and
    repartitioned. All other rows are exploded without a shuffle.
    """
    last_index = F.col(count_column).cast("long") - 1
    num_partitions = get_shuffle_partitions(df.sparkSession)
    low_fanout = df.where(last_index.between(0, chunk - 1)).withColumn(
        "_first", F.lit(0).cast("long")
    )
    high_fanout = (
        df.where(last_index >= chunk)
        .withColumn("_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk))))
        .repartition(num_partitions, "_first", count_column)
    )
    indices = F.sequence("_first", F.least(F.col("_first") + (chunk - 1), last_index))
    return (
        low_fanout.unionByName(high_fanout)
        .withColumn(index_column, F.explode(indices))
        .drop("_first")
    )
