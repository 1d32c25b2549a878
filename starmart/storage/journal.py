"""A transaction log of numbered JSON entries, one per committed write."""

from __future__ import annotations

import json
from functools import cache

from starmart.storage.folders import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has modified a table since this job read its state."""


class TransactionLog:
    """A log of immutable entries numbered from 1. The latest defines the current table state.

    Each entry has ``parts``, such as batches or partitions, that grow with the table. They are
    stored as a diff against a base entry, found by clearing the entry number's lowest set bit.
    This keeps most entries small, and any state can be reconstructed from O(log n) entries.

    A table is expected to have a single writer at a time. A concurrent writer is detected when
    it tries to commit an entry number that already exists.
    """

    def __init__(self, table_folder: Folder) -> None:
        self.folder = table_folder / "journal"
        self._seen = 0
        self._stored = cache(
            lambda number: json.loads(self.folder.read_text(_entry_filename(number)))
        )

    def __len__(self) -> int:
        """Count the entries using exponential search, which avoids listing the folder."""
        count, step = self._seen, 1
        while self.folder.holds(_entry_filename(count + step)):
            count, step = count + step, step * 2
        while step := step // 2:
            if self.folder.holds(_entry_filename(count + step)):
                count += step
        self._seen = count
        return count

    def read(self, number: int) -> tuple[dict, dict]:
        """Return an entry's fields and all of its parts, including inherited ones."""
        fields = dict(self._stored(number))
        parts = self._inherited(number) | fields.pop("parts")
        return fields, {name: part for name, part in parts.items() if part is not None}

    def write(self, number: int, fields: dict, parts: dict) -> None:
        base_parts = self._inherited(number)
        changed_parts = {
            name: part for name, part in parts.items() if base_parts.get(name) != part
        }
        entry = {
            **fields,
            "parts": dict.fromkeys(base_parts.keys() - parts.keys()) | changed_parts,
        }
        try:
            self.folder.write_new_text(
                _entry_filename(number), json.dumps(entry) + "\n"
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another writer has already recorded {error}"
            ) from error

    def _inherited(self, number: int) -> dict:
        base_number = number & (number - 1)
        return self.read(base_number)[1] if base_number else {}


def _entry_filename(number: int) -> str:
    return f"{number:010d}.json"
