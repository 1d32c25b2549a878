from __future__ import annotations

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from starmart.storage import catalog
from starmart.storage.folders import Folder
from starmart.storage.journal import ConcurrentWriteError, TransactionLog
from starmart.storage.warehouse import ColumnMismatchError
from tests.support import assert_rows, reopen_warehouse, create_df

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_table_can_be_overwritten_from_itself_and_survives_failed_overwrite(
    spark, warehouse
):
    table = warehouse.table("core", "numbers")
    table.replace(spark.range(2))
    table.replace(table.read().withColumn("twice", F.col("id") * 2))
    with pytest.raises(Exception, match="out of disk"):
        table.replace(
            table.read().withColumn("twice", F.raise_error("out of disk").cast("long"))
        )
    assert_rows(spark.table(table.name), [(0, 0), (1, 2)])


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("core", "pairs")
    table.append(create_df(spark, [(1, 2)], "a long, b long"))
    table.append(create_df(spark, [(4, 3)], "b long, a long"))
    for schema in ("a long, c long", "a long, b int"):
        with pytest.raises(ColumnMismatchError):
            table.append(create_df(spark, [(5, 6)], schema))
    assert_rows(table.read(), [(1, 2), (3, 4)])


def test_each_batch_is_applied_exactly_once_in_any_order(spark, warehouse):
    table = warehouse.table("core", "batches")
    for batch_id in (3, 0, 3, 2, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(0,), (2,), (3,)])


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    table = warehouse.table("models", "monthly")
    schema = "month date, n long"
    first_version = table.replace_partitions(
        create_df(spark, [(JANUARY, 1), (FEBRUARY, 2), (MARCH, 3), (None, 4)], schema),
        "month",
    )
    second_version = table.replace_partitions(
        create_df(spark, [(FEBRUARY, 20), (None, 40)], schema), "month", emptied=[MARCH]
    )
    assert_rows(
        table.read().select("month", "n"), [(JANUARY, 1), (FEBRUARY, 20), (None, 40)]
    )
    assert (
        second_version.layout.paths["2024-01-01"]
        == first_version.layout.paths["2024-01-01"]
    )
    assert_rows(
        table.read_partitions(table.changed_partitions()).select("n"), [(20,), (40,)]
    )

    table.replace_partitions(table.read().limit(0), "month", emptied=[None])
    assert_rows(table.read().select("n"), [(1,), (20,)])


def test_tables_are_recovered_after_catalog_loss(spark, warehouse):
    warehouse.store("core", "dimension", spark.range(1))
    warehouse.table("core", "fact").append(spark.range(2))
    spark.sql(f"DROP DATABASE {warehouse.database('core')} CASCADE")
    assert [table.read().count() for table in reopen_warehouse(warehouse).tables()] == [
        1,
        2,
    ]


def test_dependent_views_are_restored_in_any_order_despite_broken_view(
    spark, warehouse
):
    def create_view(view: str, layer: str, source: str, columns: str) -> None:
        query = f"SELECT {columns} FROM {warehouse.qualified(layer, source)}"
        warehouse.publish_view("models", view, query)

    warehouse.store("staging", "numbers", spark.range(1).withColumn("extra", F.lit(0)))
    create_view("lower", "staging", "numbers", "id")
    create_view("lower", "staging", "numbers", "id + 1 AS id")
    create_view("higher", "models", "lower", "id * 2 AS id")
    create_view("broken", "staging", "numbers", "extra")
    warehouse.store("staging", "numbers", spark.range(2))
    warehouse.close()
    assert not spark.catalog.listTables(warehouse.database("models"))
    assert_rows(reopen_warehouse(warehouse).read_view("models", "higher"), [(2,), (4,)])


def test_long_transaction_log_stays_compact_and_reconstructs_every_version(
    spark, tmp_path
):
    log, parts, states = TransactionLog(Folder(spark, str(tmp_path))), {}, []
    for version in range(1, 201):
        parts = {
            name: part for name, part in parts.items() if name != str(version // 3)
        }
        parts |= {str(version): "x" * 100, "newest": version}
        states.append(({"note": version}, parts))
        log.write(version, *states[-1])
        assert len(log) == version

    log = TransactionLog(Folder(spark, str(tmp_path)))
    assert [log.read(version) for version in range(1, len(log) + 1)] == states
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.json")) < 200 * 600


def test_reopen_recovers_from_crash_between_log_commit_and_catalog_update(
    spark, warehouse
):
    table = warehouse.table("core", "fact")
    table.append(spark.range(1), batch=1)
    with mock.patch.object(catalog, "register", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.append(spark.range(1, 2), batch=2)

    table = reopen_warehouse(warehouse).table("core", "fact")
    table.append(spark.range(1, 2), batch=2)
    assert_rows(spark.table(table.name).select("id", "load_id"), [(0, 1), (1, 2)])


def test_concurrent_write_from_stale_writer_is_rejected(spark, warehouse):
    stale_writer = warehouse.table("core", "fact")
    other_writer = reopen_warehouse(warehouse).table("core", "fact")
    other_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(spark.range(5))
    assert stale_writer.refresh().read().count() == 1


def test_table_created_by_another_tool_is_not_overwritten(spark, warehouse):
    table_name = warehouse.qualified("core", "theirs")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="another tool"):
        warehouse.store("core", "theirs", spark.range(1))
    assert spark.table(table_name).count() == 3
