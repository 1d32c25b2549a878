"""Data profiling: null counts, distinct counts, column types and API fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frames import union_by_name
from starmart.schemas import API_RECORDS
from starmart.session import materialize
from starmart.sources.pages import page_records, get_usable_pages
from starmart.storage.lake import Lake, NoBatchesError


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's 1-based ``ordinal``, ``row_count`` and ``null_count`` in one scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).cast("long").alias("ordinal"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
        )
        for ordinal, name in enumerate(df.columns, 1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact row, null and distinct counts and its top value's frequency.

    Columns of the same type are unpivoted together, so each is read once with no cast to string.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in df.dtypes:
        columns_by_type.setdefault(data_type, []).append(name)
    frequencies = [
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
        .select("column_name", F.col("value").isNull().alias("is_null"), "rows")
        for columns in columns_by_type.values()
    ]
    # Add a zero null count per column so that every column is reported even for an empty table.
    zero_counts = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"),
        F.lit(True).alias("is_null"),
        F.lit(0).alias("rows"),
    )
    is_null = F.col("is_null")
    frequency = F.col("rows")
    return (
        union_by_name([*frequencies, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(is_null, frequency)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(frequency)).alias("top_count"),
        )
        .withColumn("is_key", F.col("distinct_count") == F.col("row_count"))
    )


def build_lake_inventory(
    lake: Lake, snapshot_sources: frozenset[str] = frozenset({"shop"})
) -> DataFrame:
    """List each lake table's columns, data types and total row count across all batches.

    ``snapshot_date`` is listed as a column for the sources in ``snapshot_sources``, whose rows
    would be ambiguous without it.
    """
    tables = lake.tables()
    if not tables:
        raise NoBatchesError(f"Nothing has landed in {lake.root.path}")
    table_profiles = []
    for table in tables:
        column_types = table.types_in_files()
        if table.source in snapshot_sources:
            column_types["snapshot_date"] = "date"
        type_map = F.create_map(
            *[F.lit(item) for pair in column_types.items() for item in pair]
        )
        row_count_df = table.read_rows().agg(F.count("*").alias("row_count"))
        table_profiles.append(
            row_count_df.select(
                F.lit(table.source).alias("source_name"),
                F.lit(table.name).alias("table_name"),
                F.explode(type_map).alias("column_name", "data_type"),
                "row_count",
            )
        )
    return union_by_name(table_profiles)


def profile_api_fields(responses: DataFrame) -> DataFrame:
    """Count records where each top-level field is present, absent or null, by endpoint and day.

    ``is_new`` marks the day a field first appears, unless that is also the endpoint's first day.
    """
    snapshot_keys = ["endpoint", "snapshot_date"]
    record_fields = F.explode(page_records("map<string, variant>")).alias("fields")
    records = get_usable_pages(responses, *API_RECORDS).select(
        *snapshot_keys, record_fields
    )
    # Count each record at its first field to get the daily record count in the same pass.
    field_counts = (
        records.filter(F.col("fields").isNotNull())
        .select(
            *snapshot_keys,
            F.posexplode_outer("fields").alias("place", "field_name", "value"),
        )
        .groupBy(*snapshot_keys, "field_name")
        .agg(
            F.count("*").alias("present_count"),
            F.count_if(F.is_variant_null("value")).alias("null_count"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("objects"),
        )
    )
    field_counts = materialize(field_counts, "field_counts")
    daily_totals = (
        field_counts.groupBy(*snapshot_keys)
        .agg(
            F.sum("objects").alias("day_objects"),
            F.count("field_name").alias("day_fields"),
        )
        .filter(F.col("day_fields") > 0)
        .withColumn(
            "first_day", F.min("snapshot_date").over(Window.partitionBy("endpoint"))
        )
    )
    first_seen = F.min("snapshot_date").over(
        Window.partitionBy("endpoint", "field_name")
    )
    is_new = (first_seen == F.col("snapshot_date")) & (first_seen > F.col("first_day"))
    declared_fields = [
        f"{name}.{field}"
        for name, schema in API_RECORDS.items()
        for field in schema.names
    ]
    # The totals are safe to broadcast: there is only one row per endpoint and day.
    return (
        field_counts.filter(F.col("field_name").isNotNull())
        .join(F.broadcast(daily_totals), snapshot_keys)
        .select(
            *snapshot_keys,
            "field_name",
            "present_count",
            "null_count",
            (F.col("day_objects") - F.col("present_count")).alias("absent_count"),
            F.concat_ws(".", "endpoint", "field_name")
            .isin(declared_fields)
            .alias("is_declared"),
            is_new.alias("is_new"),
        )
    )
