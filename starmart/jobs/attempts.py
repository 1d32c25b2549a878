"""Process a job's independent tables concurrently, isolating failures per table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class TablesFailedError(RuntimeError):
    """Raised when some tables in a job fail. ``results`` holds the successful tables' results."""

    def __init__(
        self, failures: Mapping[str, str], results: Mapping | None = None
    ) -> None:
        super().__init__(
            "; ".join(f"{table}: {message}" for table, message in failures.items())
        )
        self.failures = dict(failures)
        self.results = dict(results or {})


def try_each_table(
    spark: SparkSession, tables: Iterable[str], process_table: Callable[[str], Result]
) -> dict[str, Result | Exception]:
    """Process tables concurrently and return each table's result or exception."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(process_table), name)
            for name in tables
        }
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    for name, outcome in outcomes.items():
        if isinstance(outcome, Exception):
            log.error("%s failed: %s", name, format_error(outcome))
    return outcomes


def run_each_table(
    spark: SparkSession, tables: Iterable[str], process_table: Callable[[str], Result]
) -> dict[str, Result]:
    """Return each table's result, raising any failures together after attempting all tables."""
    outcomes = try_each_table(spark, tables, process_table)
    errors = {
        name: error for name, error in outcomes.items() if isinstance(error, Exception)
    }
    if errors:
        error_messages = {name: format_error(error) for name, error in errors.items()}
        results = {
            name: result for name, result in outcomes.items() if name not in errors
        }
        raise TablesFailedError(error_messages, results) from ExceptionGroup(
            "causes", [*errors.values()]
        )
    return outcomes


def format_error(error: Exception) -> str:
    """Return the error message without the JVM stack trace that Spark appends."""
    return " ".join(str(error).split("\n\tat ")[0].split()) or type(error).__name__
