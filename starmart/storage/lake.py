"""The data lake: raw source data stored as immutable, dated Parquet batches.

    <root>/<source>/<table>/landed/write_id=<id>/snapshot_date=<day>/part-*.parquet
    <root>/<source>/<table>/compacted/<id>/lake_month=<day>/part-*.parquet
    <root>/<source>/<table>/journal/<number>.json

A *snapshot* holds the full table and replaces any earlier snapshot for the same day. A *delta*
appends new rows. Readers see only batches committed to the journal, and the bookmark (high-water
mark) is derived from those same batches, so the two are always consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.functions.dates import month_start
from starmart.operators.frames import create_empty_df, union_by_name
from starmart.storage.folders import NULL_PARTITION, Folder
from starmart.storage.journal import TransactionLog
from starmart.storage.writing import (
    schema_to_nullable_ddl,
    new_write_id,
    time_from_text,
    write_daily_partitions,
    write_with_stats,
)


class NoBatchesError(LookupError):
    """Raised when the lake has no batches for the requested table."""


@dataclass(frozen=True)
class Batch:
    """Metadata for one snapshot or delta. Its sequence ``number`` is assigned on publish.

    A delta written by a streaming query also records its ``micro_batch`` ID.
    """

    path: str
    snapshot_date: str
    columns: str
    row_count: int
    high_water: str | None = None
    number: int = 0
    micro_batch: int | None = None


@dataclass(frozen=True)
class _TableManifest:
    entry: int = 0
    batches: list[Batch] = field(default_factory=list)
    compacted_months: dict[str, str] = field(default_factory=dict)
    compacted_through: int = 0

    @property
    def last_number(self) -> int:
        return self.batches[-1].number if self.batches else 0

    @property
    def uncompacted(self) -> list[Batch]:
        return [
            batch for batch in self.batches if batch.number > self.compacted_through
        ]


class Lake:
    """The lake tables under one root folder, organized by source."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def table(self, source: str, name: str) -> LakeTable:
        return LakeTable(self.root / f"{source}/{name}", source, name)

    def tables(self) -> list[LakeTable]:
        """List all tables with at least one published batch."""
        all_tables = [
            self.table(source, name)
            for source in self.root.subfolders()
            for name in (self.root / source).subfolders()
        ]
        return [table for table in all_tables if table.batches()]


class LakeTable:
    """Reads and writes the batches of one table. Stateless between calls."""

    def __init__(self, folder: Folder, source: str, name: str) -> None:
        self.spark = folder.spark
        self.source = source
        self.name = name
        self.folder = folder
        self._landed = f"{folder.path}/landed"
        self._journal = TransactionLog(folder)

    def write(self, df: DataFrame, day: date, time_column: str | None = None) -> Batch:
        """Write a batch's files. They are not visible to readers until the batch is published."""
        path = (
            f"{self._landed}/write_id={new_write_id()}/snapshot_date={day.isoformat()}"
        )
        stats = write_with_stats(df, path, time_column)
        return Batch(
            path,
            day.isoformat(),
            schema_to_nullable_ddl(df.schema),
            stats.row_count,
            stats.high_water,
        )

    def write_days(self, df: DataFrame, time_column: str | None = None) -> list[Batch]:
        """Write one batch per ``snapshot_date`` value in a single pass."""
        path = f"{self._landed}/write_id={new_write_id()}"
        schema_ddl = schema_to_nullable_ddl(df.drop("snapshot_date").schema)
        return [
            Batch(
                f"{path}/snapshot_date={day}",
                day,
                schema_ddl,
                stats.row_count,
                stats.high_water,
            )
            for day, stats in write_daily_partitions(
                df, path, "snapshot_date", time_column
            ).items()
        ]

    def publish_snapshots(self, *batches: Batch) -> None:
        """Publish snapshots, replacing any existing ones with the same snapshot date."""
        manifest = self._contents()
        days = {batch.snapshot_date for batch in batches}
        retained_batches = [
            batch for batch in manifest.batches if batch.snapshot_date not in days
        ]
        self._record(
            _TableManifest(
                manifest.entry,
                retained_batches + _assign_batch_numbers(batches, manifest),
            )
        )

    def publish_deltas(self, *batches: Batch) -> None:
        """Append deltas to the published batches, advancing the bookmark in the same commit."""
        manifest = self._contents()
        self._record(
            replace(
                manifest,
                batches=manifest.batches + _assign_batch_numbers(batches, manifest),
            )
        )

    def publish_full_copy(self, batch: Batch) -> None:
        """Publish a full load that replaces all existing batches as the base for later deltas."""
        manifest = self._contents()
        self._record(
            _TableManifest(manifest.entry, _assign_batch_numbers([batch], manifest))
        )

    def land_micro_batch(
        self, df: DataFrame, batch_id: int, day: date, time_column: str
    ) -> None:
        """Land a streaming micro-batch as a delta. Idempotent for a given ``batch_id``."""
        if all(batch.micro_batch != batch_id for batch in self.batches()):
            self.publish_deltas(
                replace(self.write(df, day, time_column), micro_batch=batch_id)
            )

    def land_snapshot(self, df: DataFrame, day: date) -> Batch:
        batch = self.write(df, day)
        self.publish_snapshots(batch)
        return batch

    def land_snapshots(self, df: DataFrame, days: Sequence[date] = ()) -> None:
        """Land one snapshot per ``snapshot_date`` value in ``df``.

        Any date in ``days`` with no rows is landed as an empty snapshot.
        """
        batches = self.write_days(df)
        written_days = {batch.snapshot_date for batch in batches}
        empty_df = df.drop("snapshot_date").limit(0)
        batches += [
            self.write(empty_df, day)
            for day in days
            if day.isoformat() not in written_days
        ]
        self.publish_snapshots(*batches)

    def batches(self, as_of: date | None = None) -> list[Batch]:
        """List published batches in commit order, optionally through snapshot date ``as_of``."""
        cutoff_date = (as_of or date.max).isoformat()
        return [
            batch
            for batch in self._contents().batches
            if batch.snapshot_date <= cutoff_date
        ]

    def bookmark(self) -> date | datetime | None:
        """Return the high-water mark after which the next incremental extract starts."""
        high_water_marks = [
            batch.high_water for batch in self.batches() if batch.high_water
        ]
        return time_from_text(max(high_water_marks, default=None))

    def latest(self, as_of: date | None = None) -> Batch:
        """Return the latest batch up to ``as_of``, by snapshot date rather than write time."""
        candidates = self.batches(as_of)
        if not candidates:
            raise self._nothing_landed()
        return max(candidates, key=lambda batch: (batch.snapshot_date, batch.number))

    def read_batch(self, batch: Batch) -> DataFrame:
        return self.spark.read.schema(batch.columns).parquet(batch.path)

    def read_latest(self) -> DataFrame:
        return self.read_batch(self.latest())

    def read_history(self, declared_schema: StructType | None = None) -> DataFrame:
        """Read all batches with their ``snapshot_date``, which supports partition pruning.

        Columns are matched by name and are null for batches that lack them. Columns in
        ``declared_schema`` come first and are included even if no batch has them.
        """
        batches = self.batches()
        if not batches:
            raise self._nothing_landed()
        history_df = self._read_together(batches)
        if declared_schema:
            return union_by_name(
                [create_empty_df(self.spark, declared_schema), history_df],
                allow_missing=True,
            )
        return history_df

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read the batches for ``days`` with their ``snapshot_date``, listing only their files."""
        requested_days = {day.isoformat() for day in days}
        batches = [
            batch for batch in self.batches() if batch.snapshot_date in requested_days
        ]
        if not batches:
            return self._read_together([self.latest()]).limit(0)
        return self._read_together(batches)

    def read_rows(self) -> DataFrame:
        """Read every landed row exactly once, using compacted files where available."""
        manifest = self._contents()
        if not manifest.batches:
            raise self._nothing_landed()
        return self._read_months_and_deltas(
            list(manifest.compacted_months.values()), manifest.uncompacted
        )

    def compact(self, time_column: str) -> None:
        """Merge the deltas landed since the last compaction into monthly partitions.

        Only the affected months are rewritten, and readers switch from the deltas to the new
        files atomically. The deltas are retained as an ingestion audit trail and for warehouses
        that have not loaded them yet.
        """
        manifest = self._contents()
        deltas = manifest.uncompacted
        if not any(batch.row_count for batch in deltas):
            return
        month = month_start(time_column)
        existing_paths = []
        if manifest.compacted_months:
            month_rows = (
                self._read_together(deltas)
                .select(month.cast("string"))
                .distinct()
                .collect()
            )
            affected_months = {row[0] or NULL_PARTITION for row in month_rows}
            existing_paths = [
                path
                for name, path in manifest.compacted_months.items()
                if name in affected_months
            ]
        target = self.folder / f"compacted/{new_write_id()}"
        df = self._read_months_and_deltas(existing_paths, deltas).withColumn(
            "lake_month", month
        )
        # Rebalancing coalesces small months into one task and splits large months across tasks.
        df.hint("rebalance", "lake_month").write.parquet(
            target.path, partitionBy="lake_month"
        )
        self._record(
            replace(
                manifest,
                compacted_months=manifest.compacted_months
                | target.partitions("lake_month"),
                compacted_through=manifest.last_number,
            )
        )

    def types_in_files(self) -> dict[str, str]:
        """Return each column's type from the Parquet files, using the latest type on conflict."""
        sample_batches = {batch.columns: batch for batch in self.batches()}.values()
        sorted_batches = sorted(sample_batches, key=lambda batch: batch.snapshot_date)
        schemas = [
            self.spark.read.parquet(batch.path).dtypes for batch in sorted_batches
        ]
        return {
            name.lower(): data_type for schema in schemas for name, data_type in schema
        }

    def paths_in_use(self) -> list[str]:
        manifest = self._contents()
        return [batch.path for batch in manifest.batches] + list(
            manifest.compacted_months.values()
        )

    def written_folders(self) -> list[str]:
        """List the output folder of every write, whether active, superseded or incomplete."""
        parents = [self.folder / "landed", self.folder / "compacted"]
        return [
            f"{parent.path}/{name}"
            for parent in parents
            for name in parent.subfolders()
        ]

    def _read_months_and_deltas(
        self, month_paths: list[str], deltas: list[Batch]
    ) -> DataFrame:
        dfs = []
        if month_paths:
            dfs.append(self.spark.read.parquet(*month_paths, mergeSchema=True))
        if deltas:
            dfs.append(self._read_together(deltas).drop("snapshot_date"))
        return union_by_name(dfs, allow_missing=True)

    def _read_together(self, batches: list[Batch]) -> DataFrame:
        """Read and union batches using one scan per distinct schema rather than per batch."""
        paths_by_schema: dict[str, list[str]] = {}
        for batch in batches:
            paths_by_schema.setdefault(batch.columns, []).append(batch.path)
        dfs = [
            self.spark.read.schema(f"{schema_ddl}, write_id string, snapshot_date date")
            .option("basePath", self._landed)
            .parquet(*batch_paths)
            for schema_ddl, batch_paths in paths_by_schema.items()
        ]
        return union_by_name(dfs, allow_missing=True).drop("write_id")

    def _contents(self) -> _TableManifest:
        entry_number = len(self._journal)
        if not entry_number:
            return _TableManifest()
        fields, parts = self._journal.read(entry_number)
        # Each part is either batch metadata keyed by batch number or a compacted month's path.
        batches = [Batch(**part) for part in parts.values() if isinstance(part, dict)]
        compacted_months = {
            name: part for name, part in parts.items() if isinstance(part, str)
        }
        return _TableManifest(
            entry_number,
            sorted(batches, key=lambda batch: batch.number),
            compacted_months,
            **fields,
        )

    def _record(self, manifest: _TableManifest) -> None:
        batches = {str(batch.number): asdict(batch) for batch in manifest.batches}
        fields = {"compacted_through": manifest.compacted_through}
        self._journal.write(
            manifest.entry + 1, fields, batches | manifest.compacted_months
        )

    def _nothing_landed(self) -> NoBatchesError:
        return NoBatchesError(f"No snapshot of {self.source}.{self.name} has landed")


def _assign_batch_numbers(
    batches: Sequence[Batch], manifest: _TableManifest
) -> list[Batch]:
    next_number = manifest.last_number + 1
    return [
        replace(batch, number=number)
        for number, batch in enumerate(batches, next_number)
    ]
