"""Helpers for running this package's array code in Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import starmart
from starmart.llm.arrays import chunk_slices
from starmart.session import create_scratch_folder

CHUNK_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package: WeakSet = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Configure the session for Python tasks that process long texts.

    Arrow batches are capped at a few chunks unless the session already sets a limit. By default
    they can reach 64 MB, and the JVM and Python each keep several off-heap copies.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 * CHUNK_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship starmart to the executors once per context, so it need not be installed on them."""
    context = spark.sparkContext
    package_dir = Path(starmart.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.write(path, path.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, "starmart")
    folder.write_new_bytes(f"{folder.name}.zip", archive.getvalue())
    context.addPyFile(f"{folder.uri}/{folder.name}.zip")
    _contexts_with_package.add(context)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def chunks(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES``. Values are never split, so a slice may exceed that."""
    return chunk_slices(
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy()), CHUNK_BYTES
    )


def map_chunks(
    spark: SparkSession,
    values: Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``function`` to chunks of ``values`` in an Arrow UDF that returns ``return_type``."""
    prepare_session(spark)

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(batch):
                yield function(batch[chunk])

    return F.arrow_udf(apply_to_chunks, return_type)(values)


class TaskLocal:
    """A value that is lazily initialised in each task and released when the task ends."""

    def __init__(self, factory: Callable, *args) -> None:
        self._make = partial(factory, *args)

    @cached_property
    def value(self):
        return self._make()


def num_partitions_for(size: Column, partition_size: int) -> Column:
    """Return the number of partitions of ``partition_size`` needed for ``size``, at least one."""
    return F.greatest(F.ceil(size / partition_size), F.lit(1)).cast("int")


def grid_cells(
    row: Column, num_rows: Column, column: Column, num_columns: Column
) -> Column:
    """Return the grid cells in the given row and column, either of which may be null.

    The grid partitions the self-join of a group too large for one task. Each member is replicated
    to the cells of its row and column, so every pair shares a cell and no cell holds more than two
    partitions of the group.
    """

    def make_cell(i: Column, j: Column) -> Column:
        return F.struct(i.alias("cell_row"), j.alias("cell_column"))

    row_cells = F.transform(
        F.sequence(F.lit(0), num_columns - 1), lambda j: make_cell(row, j)
    )
    column_cells = F.transform(
        F.sequence(F.lit(0), num_rows - 1), lambda i: make_cell(i, column)
    )
    all_cells = F.array_union(row_cells, column_cells)
    return (
        F.when(row.isNull(), column_cells)
        .when(column.isNull(), row_cells)
        .otherwise(all_cells)
    )
