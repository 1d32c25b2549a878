"""Syncs external tables in the Spark catalog with the locations of their published versions."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from starmart.storage.folders import NULL_PARTITION

UNPARTITIONED_KEY = ""
_VERSION_PROPERTY = "starmart.version"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and paths, keyed by partition value or by ``UNPARTITIONED_KEY``."""

    columns: str
    partition_column: str | None
    paths: dict[str, str]


def validate_identifier(name: str) -> str:
    """Validate that ``name`` is safe to interpolate into SQL and return it unchanged."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


def sql_string_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def get_registered_version(spark: SparkSession, table: str) -> str | None:
    """Return the version stamp set by :func:`register`, or None if the table does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    # Another session may have changed the table's location since this one last resolved it.
    spark.catalog.refreshTable(table)
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    if _VERSION_PROPERTY not in properties:
        raise ValueError(
            f"The catalog already has a table {table} that another tool made"
        )
    return properties[_VERSION_PROPERTY]


def register(
    spark: SparkSession,
    table: str,
    home: str,
    layout: TableLayout,
    shown: TableLayout | None,
    stamp: str,
) -> None:
    """Create or update ``table`` to match ``layout``. ``shown`` is its current layout, if any.

    The tables are external, so no data files are modified, and the statements are safe to rerun
    after an interruption. An overwrite or append takes one statement. Changing the schema or
    replacing partitions takes several and is not atomic: a SQL query planned by another session
    in between may see a partial update.
    """
    needs_create = shown is None or replace(shown, paths=layout.paths) != layout
    if needs_create and not layout.partition_column:
        _create_table(spark, table, layout, layout.paths[UNPARTITIONED_KEY], stamp)
        return
    if needs_create:
        _create_table(spark, table, layout, home, stamp="")
        shown = replace(layout, paths={})
    if layout.partition_column:
        _sync_partitions(spark, table, layout, shown)
    else:
        spark.sql(
            f"ALTER TABLE {table} SET LOCATION {sql_string_literal(layout.paths[UNPARTITIONED_KEY])}"
        )
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = {sql_string_literal(stamp)})"
    )


def _create_table(
    spark: SparkSession, table: str, layout: TableLayout, location: str, stamp: str
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({layout.partition_column})" if layout.partition_column else ""
    )
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({layout.columns}) USING parquet {partition_clause} "
        f"LOCATION {sql_string_literal(location)} TBLPROPERTIES ('{_VERSION_PROPERTY}' = {sql_string_literal(stamp)})"
    )


def _sync_partitions(
    spark: SparkSession, table: str, layout: TableLayout, shown: TableLayout
) -> None:
    def format_partition_spec(value: str) -> str:
        literal = "NULL" if value == NULL_PARTITION else sql_string_literal(value)
        return f"PARTITION ({layout.partition_column} = {literal})"

    specs_to_drop = [
        format_partition_spec(value)
        for value in shown.paths
        if value not in layout.paths
    ]
    if specs_to_drop:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs_to_drop)}")
    specs_to_add = []
    for value, path in layout.paths.items():
        if value not in shown.paths:
            specs_to_add.append(
                f"{format_partition_spec(value)} LOCATION {sql_string_literal(path)}"
            )
        elif shown.paths[value] != path:
            spark.sql(
                f"ALTER TABLE {table} {format_partition_spec(value)} SET LOCATION {sql_string_literal(path)}"
            )
    if specs_to_add:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs_to_add)}")
