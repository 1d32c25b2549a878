from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from starmart.session import (
    IterativeMaterializer,
    materialize,
    materialized,
    get_shared_folder,
    stored_step,
)
from starmart.sources.exports import ExportedSales, Exports
from starmart.storage.lake import NoBatchesError
from starmart.storage.retention import find_unused_folders
from tests.odd_tables import write_tables
from tests.support import assert_rows, create_df

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
WEDNESDAY = date(2025, 1, 8)


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*.parquet"))


def create_exported_sales(
    spark, folder: Path, *timestamps: datetime | None
) -> ExportedSales:
    rows = [(1, 1, ts, 1, 1, None, datetime(2025, 1, 1)) for ts in timestamps]
    return ExportedSales(Exports(spark, write_tables(folder, {"sales_facts": rows})))


def test_latest_snapshot_is_chosen_by_date_and_retry_replaces_only_same_date(
    spark, lake
):
    table = lake.table("shop", "orders")
    table.land_snapshot(spark.range(9), TUESDAY)
    table.land_snapshot(spark.range(3), TUESDAY)
    table.land_snapshot(spark.range(2), MONDAY)
    assert table.read_latest().count() == 3
    assert_rows(
        table.read_history().groupBy("snapshot_date").count(),
        [(MONDAY, 2), (TUESDAY, 3)],
    )


def test_sources_do_not_share_tables(spark, lake):
    lake.table("shop", "products").land_snapshot(spark.range(1), MONDAY)
    with pytest.raises(NoBatchesError, match="sales.products"):
        lake.table("sales", "products").read_latest()


def test_history_matches_columns_by_name_and_widens_types(spark, lake):
    table = lake.table("shop", "products")
    table.land_snapshot(create_df(spark, [(1,)], "id int"), MONDAY)
    table.land_snapshot(
        create_df(spark, [(2**40, "b")], "id long, brand string"), TUESDAY
    )
    table.land_snapshot(
        create_df(spark, [("c", 3)], "brand string, id long"), WEDNESDAY
    )
    assert_rows(
        table.read_history().select("id", "brand"), [(1, None), (2**40, "b"), (3, "c")]
    )


def test_compaction_preserves_rows_and_rewrites_only_affected_months(spark, lake):
    table = lake.table("sales", "sales")
    landed_rows = []

    def land_delta(*months: int | None) -> None:
        rows = [(month and datetime(2024, month, 5),) for month in months]
        landed_rows.extend(rows)
        table.publish_deltas(
            table.write(create_df(spark, rows, "at timestamp_ntz"), MONDAY, "at")
        )

    land_delta(1, 1, 2, None)
    land_delta(1, 3)
    table.compact("at")
    compacted_files = set(table.read_rows().inputFiles())
    table.compact("at")
    assert len(compacted_files) == 4
    assert set(table.read_rows().inputFiles()) == compacted_files

    land_delta(3, 4, None)
    assert_rows(table.read_rows(), landed_rows)
    table.compact("at")
    assert_rows(table.read_rows(), landed_rows)
    assert len(compacted_files & set(table.read_rows().inputFiles())) == 2
    assert table.bookmark() == datetime(2024, 4, 5)


def test_unused_folders_exclude_paths_referenced_by_staging(spark, lake, warehouse):
    table = lake.table("shop", "users")
    staged, superseded, _ = (
        table.land_snapshot(spark.range(1), MONDAY) for _ in range(3)
    )
    unpublished = table.write(spark.range(1), MONDAY)
    warehouse.table("staging", "users").point_at(
        staged.path, staged.columns, staged.row_count
    )
    core_table = warehouse.table("core", "dim_users")
    replaced, _ = (core_table.replace(spark.range(1)) for _ in range(2))

    expected = [batch.path.rpartition("/")[0] for batch in (superseded, unpublished)]
    expected += replaced.layout.paths.values()
    assert sorted(find_unused_folders(lake, "shop", warehouse)) == sorted(expected)


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = materialize(spark.range(1), "probe").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(1), "probe") as df:
        files = [Path(urlsplit(file).path) for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_iterative_materializer_deletes_previous_iteration(spark):
    materializer = IterativeMaterializer("probe")
    first_df = materializer.store(spark.range(1))
    files = [Path(urlsplit(file).path) for file in first_df.inputFiles()]
    assert_rows(materializer.store(first_df.union(first_df)), [(0,), (0,)])
    assert files and not any(file.exists() for file in files)


def test_stored_step_deletes_intermediate_files(spark):
    files = []

    @stored_step
    def double_rows(depth: int):
        df = double_rows(depth - 1) if depth else materialize(spark.range(1), "probe")
        files.extend(Path(urlsplit(file).path) for file in df.inputFiles())
        return df.union(df)

    assert double_rows(1).count() == 4
    assert files and not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
