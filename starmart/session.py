"""Session defaults, and the shared scratch space in which jobs keep intermediate results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.folders import Folder, TemporaryFolder

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python line of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
SCRATCH_ENV_VAR = "STARMART_SCRATCH"
_BYTES_PER_TASK = 4 << 20
_step_cleanup: ContextVar[ExitStack | None] = ContextVar("step_cleanup", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Leave ``master`` out when ``spark-submit`` chooses it."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks over which the session spreads a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """The size by which the optimizer plans, which for a scan is that of the files it reads."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_num_partitions(rows: DataFrame) -> int:
    """A number of partitions to fix by hand, where adaptive execution cannot choose it."""
    spark = rows.sparkSession
    wanted = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // _BYTES_PER_TASK,
    )
    return min(wanted, get_shuffle_partitions(spark))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting. It then uses the folder named by the
    variable ``STARMART_SCRATCH``, or else one inside Spark's warehouse folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return (
        os.getenv(SCRATCH_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new folder in the shared space that lasts as long as the application."""
    return TemporaryFolder(Folder(spark, get_shared_folder(spark)), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, into a Parquet table in the shared space, and read that back.

    This cuts the lineage in a way that survives lost executors. Unlike ``checkpoint()`` it also
    tells the optimizer the result's real size, on which later joins choose their strategy.
    """
    folder = create_scratch_folder(rows.sparkSession, label)
    if cleanup := _step_cleanup.get():
        cleanup.callback(folder.discard)
    return _write_and_read_back(folder, rows)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Materialize a function's result, and then remove all that it materialized on the way."""

    @wraps(step)
    def run(*arguments, **options) -> DataFrame:
        with ExitStack() as cleanup:
            outer = _step_cleanup.set(cleanup)
            try:
                result = step(*arguments, **options)
            finally:
                _step_cleanup.reset(outer)
            return materialize(result, step.__name__.strip("_"))

    return run


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """:func:`materialize` for the length of a block, so that a stream piles up no files."""
    folder = create_scratch_folder(rows.sparkSession, label)
    try:
        yield _write_and_read_back(folder, rows)
    finally:
        folder.discard()


class IterativeMaterializer:
    """:func:`materialize` for a loop, in which each result supersedes the one before."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which may derive from the previous result, and then remove that."""
        previous, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, self._label
        )
        stored = _write_and_read_back(self._folder, rows)
        if previous:
            previous.discard()
        return stored


def _write_and_read_back(folder: Folder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
