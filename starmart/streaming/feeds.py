"""Parquet file streams, and backfills that replay a stored table through a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starmart.session import create_scratch_folder
from starmart.storage.lake import LakeTable
from starmart.storage.warehouse import StoredTable

StreamJob = Callable[[DataFrame], DataStreamWriter]


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType, **options
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox``, including its subfolders."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(inbox)


def for_each_batch(
    stream: DataFrame,
    table: StoredTable | LakeTable,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its ID.

    The checkpoint is stored in the target table's folder. Batch IDs are only meaningful relative
    to that checkpoint, so the table and checkpoint must be kept, moved and reset together.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.folder.path}/progress")


def catch_up(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(df: DataFrame, batch_key: Column, job: StreamJob) -> None:
    """Replay ``df`` through a job in batches, ordered by the integer ``batch_key``.

    The job is stopped after each batch and restarted for the next, as it would be by a
    scheduler.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "backfill")
    staging = folder / "waiting"
    inbox = (folder / "inbox").create()
    df.withColumn("delivery", batch_key).write.parquet(
        staging.path, partitionBy="delivery"
    )
    if not staging.partitions("delivery"):
        df.write.parquet(f"{staging.path}/delivery=0")
    for partition in sorted(staging.partitions("delivery"), key=int):
        (staging / f"delivery={partition}").move_to(inbox / partition)
        catch_up(job(read_parquet_stream(spark, inbox.path, df.schema)))
