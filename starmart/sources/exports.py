"""Reads source tables exported to a folder as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import time_literal
from starmart.operators.frames import lowercase_column_names
from starmart.operators.high_water import filter_after_mark
from starmart.operators.snapshots import get_latest_snapshot

EXPORT_SCHEMAS = {
    "sales_facts": schemas.extend_schema(
        schemas.SALES, committed_at=schemas.TIMESTAMP_NTZ
    ),
    "sales_channels": schemas.SALES_CHANNELS,
    "sales_products": schemas.SALES_PRODUCTS,
    "sales_customers": schemas.SALES_CUSTOMERS,
    "sales_times": schemas.SALES_TIMES,
    "shop_orders": schemas.extend_schema(
        schemas.SHOP_ORDERS, snapshot_date=schemas.DATE
    ),
    "shop_products": schemas.extend_schema(
        schemas.SHOP_PRODUCTS, snapshot_date=schemas.DATE
    ),
    "shop_users": schemas.extend_schema(schemas.SHOP_USERS, snapshot_date=schemas.DATE),
    "api_pages": schemas.API_RESPONSES,
}


@dataclass(frozen=True)
class Exports:
    """Reads exported tables by name, using their declared schemas."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(EXPORT_SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files and lowercase its column names."""
        return lowercase_column_names(self.spark.read.parquet(self.path(name)))

    def latest(self, name: str) -> DataFrame:
        """Return the latest snapshot of a shop table."""
        return get_latest_snapshot(self[name])

    def sales_dimensions(self) -> dict[str, DataFrame]:
        """Return the four dimensions of the sales star schema, keyed by warehouse table name."""
        star = schemas.SALES_STAR
        return {star.core_name(name): self[f"sales_{name}"] for name in star.dimensions}


def filter_by_commit_time(
    sales_df: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return the sales committed in ``[since, before)``. Both bounds are optional."""
    if since:
        sales_df = sales_df.filter(F.col("committed_at") >= time_literal(since))
    if before:
        sales_df = sales_df.filter(F.col("committed_at") < time_literal(before))
    return sales_df


@dataclass(frozen=True)
class ExportedSales:
    """A database source backed by exports, with an optional commit-time cutoff for backfills.

    Dimension file names start with ``prefix``. ``arrival_column`` holds the time each fact row
    was committed to the database.
    """

    exports: Exports
    committed_before: datetime | None = None
    prefix: str = "sales_"
    fact: str = "sales_facts"
    time_column: str = "time_id"
    arrival_column: str = "committed_at"

    def dimension(self, name: str) -> DataFrame:
        return self.exports.as_stored(self.prefix + name)

    def facts(self, after: datetime | None) -> DataFrame:
        facts_df = self.exports.as_stored(self.fact)
        if self.committed_before:
            facts_df = facts_df.filter(
                F.col(self.arrival_column) < time_literal(self.committed_before)
            )
        if after is None:
            return facts_df
        # The emptiness check is cheap: Parquet statistics let Spark skip almost every row.
        incremental_df = filter_after_mark(facts_df, self.time_column, after)
        return incremental_df.limit(0) if incremental_df.isEmpty() else incremental_df
