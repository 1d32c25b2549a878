"""Merge-on-read streaming state, so that the cost of a batch depends only on its own size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.storage.warehouse import StoredTable

MAX_GROWTH = 4


@dataclass(frozen=True)
class ChangeLog:
    """A table of changes and the function that resolves them into the current state.

    ``resolve`` must return the same result when some of the changes are already resolved.
    """

    table: StoredTable
    resolve: Callable[[DataFrame], DataFrame]

    def add(self, changes: DataFrame, batch: int) -> None:
        """Append a batch's changes idempotently, without reading earlier changes.

        The log is compacted whenever it has grown by a factor of ``MAX_GROWTH``. Over any number
        of batches, compaction rewrites at most a third more rows than were appended.
        """
        previous = self.table.version
        if not self.table.has_applied(batch):
            staged = self.table.prepare_append(changes)
            base_rows = previous.notes["base_rows"] if previous else staged.table_rows
            self.table.publish(staged, batch, base_rows=base_rows)
        if (
            self.table.version.table_rows
            > MAX_GROWTH * self.table.version.notes["base_rows"]
        ):
            self.compact()

    def read(self) -> DataFrame:
        """Resolve the log and return the current rows."""
        return self.resolve(self.table.read())

    def compact(self) -> None:
        """Keep only the current rows. To speed up reads, call this while the stream is stopped."""
        staged = self.table.prepare_append(self.read(), alone=True)
        self.table.publish(staged, base_rows=staged.table_rows)
