"""Predefined queries over a folder of exported tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job use their own
scratch lake and warehouse and read the result back from there, so they never modify existing
data.

Where a query has an exact result, ``sql/<name>.sql`` holds its reference SQL in DuckDB's dialect,
over views named after the tables. The tests compare each query against its reference SQL.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "api",
    "extracts",
    "loads",
    "steps",
    "models",
    "merges",
    "quality",
    "reports",
    "estimates",
    "streams",
    "learning",
)


def available_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_query_sql(name: str) -> str | None:
    """Load a query's reference SQL, if any, expanding ``${part}`` placeholders from ``sql/``."""
    sql_file = resources.files(__name__).joinpath("sql", f"{name}.sql")
    if not sql_file.is_file():
        return None
    template = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)}", lambda match: f"(\n{load_query_sql(match[1])})", template
    )
