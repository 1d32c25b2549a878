"""A warehouse of Parquet tables registered in the Spark catalog and organized into layers.

    staging  the batches being loaded, read in place from the lake
    core     fully refreshed dimensions and incrementally loaded facts
    models   staging views, the star schema and marts
    audit    extraction results, test results, quarantined rows and load metadata

Each write goes to a new folder and is committed to the table's transaction log before the catalog
is updated. A table can therefore be overwritten from its own rows, a failed write leaves it
unchanged, and a session without a persistent metastore can restore tables and views from storage.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import isin_null_safe
from starmart.storage import catalog
from starmart.storage.catalog import (
    UNPARTITIONED_KEY,
    TableLayout,
    validate_identifier,
    sql_string_literal,
)
from starmart.storage.folders import NULL_PARTITION, Folder
from starmart.storage.journal import TransactionLog
from starmart.storage.writing import (
    schema_to_nullable_ddl,
    new_write_id,
    write_with_stats,
)

log = logging.getLogger(__name__)

LAYERS = ("staging", "core", "models", "audit")
LOAD_ID = "load_id"


class MissingTableError(LookupError):
    """Raised when a table is read before any job has written it."""


class ColumnMismatchError(ValueError):
    """Raised when a DataFrame's schema does not match the target table's."""


@dataclass(frozen=True)
class Version:
    """The state of a table after one write.

    ``batch`` is the caller's ID for the applied batch. Appends maintain ``table_rows`` and
    ``high_water`` incrementally, so a load never scans the fact table to compute them.
    ``notes`` holds any other metadata a job needs to commit together with its data.
    """

    number: int
    layout: TableLayout
    rows_written: int
    table_rows: int | None = None
    high_water: str | None = None
    batch: int | None = None
    greatest_batch: int | None = None
    notes: dict = field(default_factory=dict)


class Warehouse:
    """The catalog databases ``<name>_<layer>``, stored under ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark = spark
        self.root = root
        self.name = validate_identifier(name)
        self.folder = Folder(spark, root) / name
        self._created_layers: set[str] = set()
        self._opened: dict[str, StoredTable] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str, name: str) -> Warehouse:
        """Open the warehouse and register all its stored tables and views in the catalog."""
        warehouse = cls(spark, root, name)
        warehouse.tables()
        warehouse._restore_views()
        return warehouse

    def close(self) -> None:
        """Drop the tables and views from the catalog, keeping their files for :meth:`open`."""
        for layer, name, _ in self._view_definitions():
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(layer, name)}")
        for table in self.tables():
            self.spark.sql(f"DROP TABLE {table.name}")
        self._opened.clear()

    def database(self, layer: str) -> str:
        """Return a layer's database name, creating the database if it does not exist."""
        if layer not in LAYERS:
            raise ValueError(
                f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}"
            )
        database = f"{self.name}_{layer}"
        if layer not in self._created_layers:
            # Dropping a database deletes its folder, so table files are stored outside it.
            location = sql_string_literal(f"{self.folder.path}/databases/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
            self._created_layers.add(layer)
        return database

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{validate_identifier(name)}"

    def table(self, layer: str, name: str) -> StoredTable:
        """Open a table at its latest committed version. The table need not exist yet."""
        qualified_name = self.qualified(layer, name)
        if qualified_name not in self._opened:
            self._opened[qualified_name] = StoredTable(
                self.folder / f"{layer}/{name}", qualified_name
            )
        return self._opened[qualified_name].refresh()

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def read_view(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(layer, name)
        table.replace(df)
        return table.read()

    def publish_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a non-materialized view defined by ``query``.

        The definition is persisted in the warehouse so that :meth:`open` can restore it.
        """
        self._define_view(layer, name, query)
        txn_log = TransactionLog(self.folder / f"views/{layer}.{name}")
        num_entries = len(txn_log)
        if not num_entries or txn_log.read(num_entries)[0]["query"] != query:
            txn_log.write(num_entries + 1, {"query": query}, {})
        return self.read_view(layer, name)

    def tables(self) -> list[StoredTable]:
        """Return all stored tables, registering each in the catalog for use in SQL."""
        tables = [
            self.table(layer, name)
            for layer in LAYERS
            for name in (self.folder / layer).subfolders()
        ]
        return [table for table in tables if table.exists()]

    def journal_entries(self, layer: str, notes: str) -> DataFrame:
        """Return one row per commit in the layer. ``notes`` is the schema of the notes to read."""
        schema = f"number bigint, rows_written bigint, table_rows bigint, notes struct<{notes}>"
        folder = self.folder / layer
        txn_logs = [TransactionLog(folder / name) for name in folder.subfolders()]
        paths = [txn_log.folder.path for txn_log in txn_logs if len(txn_log)]
        entries_df = self.spark.read.schema(schema).json(paths)
        table_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-3))
        return entries_df.select(table_name.alias("table_name"), "*")

    def _define_view(self, layer: str, name: str, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {query}"
        )

    def _view_definitions(self) -> Iterator[tuple[str, str, str]]:
        """Yield the layer, name and query of each view."""
        for view in (self.folder / "views").subfolders():
            txn_log = TransactionLog(self.folder / f"views/{view}")
            if num_entries := len(txn_log):
                yield *view.split("."), txn_log.read(num_entries)[0]["query"]

    def _restore_views(self) -> None:
        """Recreate views missing from the catalog, retrying those that depend on other views."""
        missing = [
            (layer, name, query)
            for layer, name, query in self._view_definitions()
            if not self.spark.catalog.tableExists(self.qualified(layer, name))
        ]
        while missing:
            errors = {}
            for definition in missing:
                try:
                    self._define_view(*definition)
                except AnalysisException as error:
                    errors[definition] = error
            if len(errors) == len(missing):
                for (layer, name, _), error in errors.items():
                    log.warning(
                        "The view %s.%s must be built again: %s", layer, name, error
                    )
                return
            missing = list(errors)


class StoredTable:
    """A warehouse table. ``version`` is its committed state, or None before the first write."""

    def __init__(self, folder: Folder, name: str) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.name = name
        self._journal = TransactionLog(folder)
        self.version: Version | None = None
        self._shown: Version | None = None

    def refresh(self) -> StoredTable:
        """Load the latest version from the transaction log and sync the catalog to it."""
        num_entries = len(self._journal)
        if num_entries > (self._shown.number if self._shown else 0):
            self.version = self._read_version(num_entries)
            self._shown = None
            self._update_catalog()
        return self

    def exists(self) -> bool:
        return self.version is not None

    def has_rows(self) -> bool:
        """Return whether the table exists and is non-empty. Raises if it is unreadable."""
        return self.exists() and not self.read().isEmpty()

    def read(self) -> DataFrame:
        """Read the committed rows. The ``load_id`` of appended rows is only visible through SQL."""
        if not self.exists():
            raise MissingTableError(f"{self.name} has not been loaded or built yet")
        df = self.spark.table(self.name)
        return (
            df.drop(LOAD_ID) if self.version.layout.partition_column == LOAD_ID else df
        )

    def history(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        latest_number = self.version.number if self.version else 0
        return (self._read_version(number) for number in range(latest_number, 0, -1))

    def has_applied(self, batch: int) -> bool:
        """Return whether this batch is already committed, so reapplying would duplicate it."""
        max_batch = self.version.greatest_batch if self.version else None
        if max_batch is None or batch > max_batch:
            return False
        return batch == max_batch or any(
            version.batch == batch for version in self.history()
        )

    def replace(self, df: DataFrame, batch: int | None = None, **notes) -> Version:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        path = self._new_path()
        row_count = write_with_stats(df, path).row_count
        layout = TableLayout(
            schema_to_nullable_ddl(df.schema), None, {UNPARTITIONED_KEY: path}
        )
        return self.publish(
            Version(self._next_number(), layout, row_count, row_count), batch, **notes
        )

    def point_at(
        self, path: str, schema_ddl: str, row_count: int | None = None, **notes
    ) -> Version:
        """Replace the table's contents with existing Parquet files, without copying them."""
        layout = TableLayout(
            schema_ddl, None, {UNPARTITIONED_KEY: Folder(self.spark, path).path}
        )
        return self.publish(Version(self._next_number(), layout, 0, row_count), **notes)

    def adopt(self, version: Version, **notes) -> Version:
        """Replace the table's contents with the files of a version of this or another table."""
        row_count = version.table_rows
        return self.publish(
            Version(self._next_number(), version.layout, row_count, row_count), **notes
        )

    def append(self, df: DataFrame, batch: int | None = None) -> Version:
        """Append ``df``, unless this batch has already been applied."""
        if batch is not None and self.has_applied(batch):
            return self.version
        return self.publish(self.prepare_append(df), batch)

    def prepare_append(
        self, df: DataFrame, time_column: str | None = None, alone: bool = False
    ) -> Version:
        """Stage ``df`` as a new load, invisible to readers until it is passed to :meth:`publish`.

        If ``alone`` is true, the load replaces all previous loads.
        """
        df = self._aligned(df, LOAD_ID)
        number = self._next_number()
        path = self._new_path()
        stats = write_with_stats(df, path, time_column)
        empty_version = Version(0, TableLayout("", LOAD_ID, {}), 0, 0)
        base = empty_version if alone else self.version or empty_version
        paths = base.layout.paths | ({str(number): path} if stats.row_count else {})
        return Version(
            number,
            TableLayout(
                f"{schema_to_nullable_ddl(df.schema)}, {LOAD_ID} bigint", LOAD_ID, paths
            ),
            rows_written=stats.row_count,
            table_rows=base.table_rows + stats.row_count,
            high_water=max(
                filter(None, [base.high_water, stats.high_water]), default=None
            ),
        )

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        return sorted(self.version.layout.paths) if self.version else []

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions, pruning the rest. None selects the null partition."""
        return self.read().filter(
            isin_null_safe(self.version.layout.partition_column, values)
        )

    def changed_partitions(self) -> list[str | None]:
        """Return the partitions that the latest commit added, overwrote or dropped."""
        latest, *previous = [
            version.layout.paths for version in islice(self.history(), 2)
        ]
        changes = latest.items() ^ (previous[0] if previous else {}).items()
        return [
            None if value == NULL_PARTITION else value
            for value in sorted(dict(changes))
        ]

    def replace_partitions(
        self,
        df: DataFrame,
        partition_column: str,
        emptied: Iterable = (),
        batch: int | None = None,
        **notes,
    ) -> Version:
        """Overwrite the partitions present in ``df`` and drop those listed in ``emptied``.

        All other partitions are left untouched. ``partition_column`` must hold dates or integers.
        """
        df = self._aligned(df, partition_column)
        target = Folder(self.spark, self._new_path())
        row_count = write_with_stats(
            df, target.path, partition_by=partition_column
        ).row_count
        dropped = {NULL_PARTITION if value is None else str(value) for value in emptied}
        current_paths = self.version.layout.paths if self.version else {}
        retained_paths = {
            value: path for value, path in current_paths.items() if value not in dropped
        }
        schema_ddl = schema_to_nullable_ddl(
            df.select(*df.drop(partition_column).columns, partition_column).schema
        )
        layout = TableLayout(
            schema_ddl,
            partition_column,
            retained_paths | target.partitions(partition_column),
        )
        return self.publish(
            Version(self._next_number(), layout, row_count), batch, **notes
        )

    def publish(self, version: Version, batch: int | None = None, **notes) -> Version:
        """Commit a staged version with its batch ID, then update the catalog."""
        previous_max = self.version.greatest_batch if self.version else None
        max_batch = max(
            (batch_id for batch_id in (previous_max, batch) if batch_id is not None),
            default=None,
        )
        version = replace(version, batch=batch, greatest_batch=max_batch, notes=notes)
        fields = asdict(version)
        self._journal.write(version.number, fields, parts=fields["layout"].pop("paths"))
        self.version = version
        self._update_catalog()
        return version

    def paths_in_use(self) -> list[str]:
        return list(self.version.layout.paths.values()) if self.version else []

    def written_folders(self) -> list[str]:
        """Return the folder of every write, whether active, superseded or uncommitted."""
        data_folder = self.folder / "data"
        return [f"{data_folder.path}/{name}" for name in data_folder.subfolders()]

    def _aligned(self, df: DataFrame, partition_column: str) -> DataFrame:
        """Validate column names and types, and return ``df`` in the table's column order."""
        if not self.version:
            return df
        if self.version.layout.partition_column != partition_column:
            raise ValueError(f"{self.name} is not partitioned by {partition_column}")
        table_dtypes = self.read().dtypes
        if sorted(table_dtypes) != sorted(df.dtypes):
            raise ColumnMismatchError(
                f"The rows for {self.name} lack {sorted(set(table_dtypes) - set(df.dtypes))} "
                f"and bring {sorted(set(df.dtypes) - set(table_dtypes))}"
            )
        return df.select(*[name for name, _ in table_dtypes])

    def _update_catalog(self) -> None:
        registered = self._shown or self._registered_version()
        if registered != self.version:
            location = f"{self.folder.path}/data"
            version_tag = f"{self.folder.path}@{self.version.number}"
            layouts = self.version.layout, registered and registered.layout
            # If registration fails partway, the next attempt must query the catalog again.
            self._shown = None
            catalog.register(self.spark, self.name, location, *layouts, version_tag)
        self._shown = self.version

    def _registered_version(self) -> Version | None:
        """Return the version registered in the catalog, if it belongs to this table."""
        path, _, number = (
            catalog.get_registered_version(self.spark, self.name) or ""
        ).rpartition("@")
        belongs_to_table = (
            path == self.folder.path and int(number) <= self.version.number
        )
        return self._read_version(int(number)) if belongs_to_table else None

    def _read_version(self, number: int) -> Version:
        fields, paths = self._journal.read(number)
        return Version(
            **{**fields, "layout": TableLayout(**fields["layout"], paths=paths)}
        )

    def _next_number(self) -> int:
        return self.version.number + 1 if self.version else 1

    def _new_path(self) -> str:
        return f"{self.folder.path}/data/{new_write_id()}"
