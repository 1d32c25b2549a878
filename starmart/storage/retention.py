"""Find unreferenced data folders. Deleting them is left to the operator."""

from __future__ import annotations

from starmart.storage.lake import Lake
from starmart.storage.warehouse import Warehouse


def find_unused_folders(lake: Lake, source: str, warehouse: Warehouse) -> list[str]:
    """The superseded and abandoned writes of one source and of the warehouse loaded from it.

    Both are looked at together, because staging tables read lake folders in place. Ask while no
    job is running: a write in progress looks just like an abandoned one.
    """
    tables = [
        table for table in lake.tables() if table.source == source
    ] + warehouse.tables()
    in_use = {path for table in tables for path in table.paths_in_use()}
    in_use |= {path.rpartition("/")[0] for path in in_use}
    return [
        path
        for table in tables
        for path in table.written_folders()
        if path not in in_use
    ]
