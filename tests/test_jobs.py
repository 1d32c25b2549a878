"""Tests for the load, build and merge jobs, including failure recovery and idempotency."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from starmart.jobs import build, merge, repair
from starmart.jobs.attempts import TablesFailedError
from starmart.jobs.load import read_load_log, load_table, load_warehouse
from starmart.jobs.lookback import reload_recent_days
from starmart.jobs.quarantine import load_validated
from starmart.operators.calendar import build_calendar
from starmart.operators.frames import MissingColumnsError
from starmart.quality.rules import (
    NotNull,
    Relationship,
    Unique,
    all_passed,
    evaluate_rules,
)
from starmart.queries import loads, load_query_sql
from starmart.queries.workspace import create_staged_warehouse
from starmart.schemas import SALES_STAR, STORES_STAR
from starmart.sources.exports import Exports
from starmart.storage.warehouse import StoredTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    with_read_counter,
    reopen_warehouse,
    collect_rows,
    create_df,
)

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
FIRST, SECOND, THIRD = (datetime(2020, 1, day) for day in (1, 2, 3))


def land_sales(lake, *timestamps: datetime | None) -> None:
    table = lake.table("sales", "sales")
    df = create_df(lake.spark, zip(timestamps), "time_id timestamp_ntz")
    table.publish_deltas(table.write(df, MONDAY, "time_id"))


def test_fact_load_appends_only_rows_after_watermark(lake, warehouse):
    land_sales(lake)
    land_sales(lake, FIRST, SECOND, SECOND)
    land_sales(lake, FIRST, SECOND, THIRD, None)
    land_sales(lake, FIRST, SECOND, THIRD, None)
    land_sales(lake)
    land_sales(lake, THIRD + timedelta(hours=12))
    load_table(SALES_STAR, "sales", lake, warehouse)

    counts_df = read_load_log(warehouse).select(
        "load_no", "loaded_rows", "skipped_rows", "table_rows"
    )
    expected = [
        (1, 0, 0, 0),
        (2, 3, 0, 3),
        (3, 1, 3, 4),
        (4, 0, 4, 4),
        (5, 0, 0, 4),
        (6, 1, 0, 5),
    ]
    assert_rows(counts_df, expected)
    assert warehouse.read("core", "fct_sales").count() == 5


def test_fact_with_only_null_timestamps_loads_no_new_rows(lake, warehouse):
    land_sales(lake, None)
    land_sales(lake, FIRST)
    assert load_table(SALES_STAR, "sales", lake, warehouse).table_rows == 1


def test_latest_snapshot_and_watermark_are_tracked_per_store(spark, lake, warehouse):
    table = lake.table("shop", "orders")
    schema = "store_id long, order_date date"
    early, late = FIRST.date(), THIRD.date()
    snapshots = {
        MONDAY: [(1, late), (2, early), (4, early)],
        TUESDAY: [(1, late), (2, late), (3, None)],
    }
    for day, rows in snapshots.items():
        table.land_snapshot(create_df(spark, rows, schema), day)
        load_table(STORES_STAR, "orders", lake, warehouse)
    assert_rows(warehouse.read("staging", "orders"), [*snapshots[TUESDAY], (4, early)])
    assert_rows(
        warehouse.read("core", "fct_orders"), [*snapshots[MONDAY], (2, late), (3, None)]
    )


def test_load_does_not_read_superseded_snapshots_or_existing_fact(
    spark, lake, warehouse
):
    table = lake.table("shop", "orders")
    days = [MONDAY + timedelta(n) for n in range(10)]

    def land_orders(day: date) -> None:
        rows = [(1, day), (2, day)] if day == days[2] else [(1, day)]
        table.land_snapshot(
            create_df(spark, rows, "store_id long, order_date date"), day
        )

    for day in days[:-1]:
        land_orders(day)
    first_load = load_table(STORES_STAR, "orders", lake, warehouse)
    # Deliberately corrupt the files that the next load should not read.
    superseded_paths = [
        batch.path for batch in table.batches() if batch.snapshot_date != str(days[2])
    ]
    for folder in [*superseded_paths, *first_load.layout.paths.values()]:
        for file in Path(folder.removeprefix("file:")).glob("part-*"):
            file.write_text("not Parquet")
    land_orders(days[-1])

    assert load_table(STORES_STAR, "orders", lake, warehouse).rows_written == 1
    assert_rows(warehouse.read("staging", "orders"), [(1, days[-1]), (2, days[2])])


def test_store_removed_from_latest_snapshot_falls_back_to_previous(
    spark, lake, warehouse
):
    table = lake.table("shop", "users")

    def land_users(day: date, *store_ids: int) -> None:
        rows = [(store_id, day) for store_id in store_ids]
        table.land_snapshot(create_df(spark, rows, "store_id long, seen date"), day)

    def load_users(as_of: date | None = None) -> dict[int, date]:
        load_table(STORES_STAR, "users", lake, warehouse, as_of)
        return dict(collect_rows(warehouse.read("core", "dim_users")))

    land_users(TUESDAY, 1, 2)
    land_users(MONDAY, 1, 2)
    for day in (TUESDAY, MONDAY, TUESDAY):
        assert load_users(as_of=day) == {1: day, 2: day}
    land_users(TUESDAY, 1)
    assert load_users() == {1: TUESDAY, 2: MONDAY}


def test_load_recovers_from_failed_watermark_publish(spark, lake, warehouse):
    df = create_df(spark, [(1, MONDAY)], "store_id long, order_date date")
    lake.table("shop", "orders").land_snapshot(df, MONDAY)
    watermarks = warehouse.table("audit", "orders_marks")
    with mock.patch.object(watermarks, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        load_table(STORES_STAR, "orders", lake, warehouse)
    assert (
        load_table(STORES_STAR, "orders", lake, reopen_warehouse(warehouse)).table_rows
        == 1
    )


def test_unchanged_dimension_is_logged_but_not_rewritten(spark, lake, warehouse):
    lake.table("sales", "channels").land_snapshot(spark.range(3), MONDAY)
    first, second = (
        load_table(SALES_STAR, "channels", lake, warehouse) for _ in range(2)
    )
    lake.table("sales", "channels").land_snapshot(spark.range(4), MONDAY)
    third = load_table(SALES_STAR, "channels", lake, warehouse)
    assert first.layout == second.layout != third.layout
    assert_rows(
        read_load_log(warehouse).select("load_no", "loaded_rows"),
        [(1, 3), (2, 3), (3, 4)],
    )


def test_star_schema_build_produces_expected_rows(spark, odd_folder):
    exports = Exports(spark, odd_folder)
    staged = {
        name: exports.latest(f"shop_{name}") for name in ("products", "users", "orders")
    }
    warehouse = create_staged_warehouse(
        spark, staged | {"dates": build_calendar(spark)}
    )
    build.build_shop_star(warehouse)
    for model in ("dim_products", "dim_users", "fct_orders", build.CATEGORY_MART):
        sql = load_query_sql(model.removeprefix("mart_"))
        assert_matches_sql(warehouse.read("models", model), sql, odd_folder)
    dates = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    assert_rows(
        warehouse.read("models", "dim_dates"),
        [
            (int(f"{d:%Y%m%d}"), d, d.day, d.month, d.year, (d.month + 2) // 3)
            for d in dates
        ],
    )


def test_corrupt_and_missing_tables_fail_in_isolation_and_keep_existing_rows(
    spark, lake, warehouse
):
    def land_dimensions(row_count: int, day: date) -> dict[str, list[Path]]:
        batches = {
            name: lake.table("sales", name).land_snapshot(
                spark.range(0, row_count, 1, 2), day
            )
            for name in ("channels", "products", "customers")
        }
        folders = {
            name: Path(batch.path.removeprefix("file:"))
            for name, batch in batches.items()
        }
        return {name: sorted(folder.glob("part-*")) for name, folder in folders.items()}

    land_dimensions(2, MONDAY)
    land_sales(lake, FIRST)
    load_warehouse(SALES_STAR, lake, warehouse)

    files = land_dimensions(4, TUESDAY)
    land_sales(lake, SECOND)
    # Simulate one corrupt file and one missing file.
    files["customers"][0].write_text("not Parquet")
    files["products"][0].unlink()
    report = load_warehouse(SALES_STAR, lake, warehouse)

    assert [
        (outcome.table_name, outcome.status, outcome.table_rows)
        for outcome in report.outcomes
    ] == [
        ("dim_channels", "loaded", 4),
        ("dim_products", "failed", 2),
        ("dim_customers", "failed", 2),
        ("dim_times", "missing", None),
        ("fct_sales", "loaded", 2),
    ]
    assert warehouse.read("core", "dim_customers").count() == 2
    assert warehouse.read("staging", "customers").count() == 2
    with pytest.raises(
        TablesFailedError, match="dim_products.*dim_customers.*dim_times"
    ):
        report.check()


def test_staging_view_error_lists_missing_columns(spark, warehouse):
    warehouse.store("staging", "channels", spark.range(1).toDF("CHANNEL_ID"))
    with pytest.raises(
        MissingColumnsError, match="lacks .* channel_desc, channel_class"
    ):
        build.publish_staging_view(SALES_STAR, warehouse, "channels")


def test_rules_count_null_rows_duplicate_values_and_orphans(spark):
    rules = [
        NotNull("fact", "id"),
        Unique("fact", "id"),
        Relationship("fact", "id", "up", "key"),
    ]
    parent_df = create_df(spark, zip([1, 1, None]), "key long")
    for ids, failures in [([1, 1, 2, 2, 3, None, None], [2, 2, 3]), ([], [0, 0, 0])]:
        report_df = evaluate_rules(
            rules, {"fact": create_df(spark, zip(ids), "id long"), "up": parent_df}
        )
        rule_names = [rule.name for rule in rules]
        assert_rows(
            report_df.select("rule", "failures"), zip(rule_names, failures, strict=True)
        )
        assert all_passed(report_df) == (not ids)


def test_validated_load_recovers_from_partial_failure_without_duplicates(
    spark, warehouse
):
    df = create_df(spark, zip([1, 1, 2, None]), "id long")
    rules = [NotNull("fact", "id"), Relationship("fact", "id", "known")]

    def run_load(target) -> None:
        tables = target.table("core", "fact"), target.table("audit", "bad")
        load_validated(df, rules, {"known": spark.range(2)}, *tables, batch=1)

    fact = warehouse.table("core", "fact")
    with mock.patch.object(fact, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_load(warehouse)
    for _ in range(2):
        run_load(reopen_warehouse(warehouse))
    assert_rows(warehouse.read("core", "fact"), [(1,), (1,)])
    assert_rows(warehouse.read("audit", "bad"), [(2, "unknown_id"), (None, "null_id")])


def test_snapshot_merge_is_idempotent_and_rejects_older_snapshots(spark, warehouse):
    fact = warehouse.table("core", "fact")
    quarantine = warehouse.table("audit", "strays")
    snapshot_df = create_df(spark, zip([1, 1, None]), "cart_id long")
    for _ in range(2):
        merge.merge_carts(fact, quarantine, snapshot_df, TUESDAY)
    with pytest.raises(merge.OutOfOrderError):
        merge.merge_carts(fact, quarantine, snapshot_df, MONDAY)
    assert_rows(fact.read(), [(1, TUESDAY, False)] * 2)
    assert_rows(quarantine.read(), [(None, TUESDAY)])


def test_mart_refresh_rewrites_only_affected_month_partitions(spark, warehouse):
    mart = warehouse.table("models", "mart")
    schema = "prod_id long, time_id timestamp_ntz, amount_sold decimal(18,2)"
    january = (1, FIRST, Decimal(1))
    june = (1, datetime(2020, 6, 1), Decimal(2))
    merge.refresh_product_mart(mart, create_df(spark, [january, june], schema), 1)
    merge.refresh_product_mart(mart, create_df(spark, [january], schema), 2)
    assert mart.changed_partitions() == ["2020-01-01"]
    assert_rows(mart.read().select("sale_rows", "total_sold"), [(2, 2), (1, 2)])


def test_inferred_members_are_inserted_once(spark, warehouse):
    dimension = warehouse.table("core", "customers")
    schema = "id long, name string, is_inferred boolean"
    dimension.append(create_df(spark, [(1, "a", False)], schema))
    facts_df = create_df(spark, zip([1, 2, 2, None]), "id long")
    assert [
        merge.add_inferred_members(dimension, facts_df, "id") for _ in range(2)
    ] == [1, 0]
    assert_rows(dimension.read(), [(1, "a", False), (2, None, True)])


def test_lookback_does_not_rewrite_files_outside_window(spark, warehouse):
    fact = warehouse.table("core", "fact")
    source_df = create_df(
        spark, zip([FIRST, None, datetime(2020, 6, 1)]), "time_id timestamp_ntz"
    )
    reload_recent_days(fact, source_df)
    historical_path = fact.version.layout.paths["1"]
    reload_recent_days(fact, source_df)
    assert fact.version.layout.paths["1"] == historical_path
    assert_rows(fact.read().select("time_id"), collect_rows(source_df))


def test_lookback_matches_reference_when_source_days_are_deleted(spark, warehouse):
    fact, rng, expected = warehouse.table("core", "fact"), random.Random(3), []
    for last_day in (None, 20, 30, 26, 21, 3, None, 40, 40):
        hours = [rng.randrange(last_day * 4) * 6 for _ in range(40)] if last_day else []
        source = [None, *[FIRST + timedelta(hours=hour) for hour in hours]]
        watermark = max(filter(None, expected), default=None)
        if watermark:
            window_start = watermark.replace(hour=0) - timedelta(5)
            expected = [ts for ts in expected if not ts or ts < window_start]
            expected += [ts for ts in source if ts and ts >= window_start]
        else:
            expected = source
        reload_recent_days(
            fact, create_df(spark, zip(source), "time_id timestamp_ntz"), days=5
        )
        assert_rows(fact.read().select("time_id"), zip(expected))


def test_repair_reloads_only_mismatched_days(spark, warehouse):
    fact = warehouse.table("core", "fact")
    schema = "time_id timestamp_ntz, a long, b long"
    days = [FIRST + timedelta(offset) for offset in range(5)]
    matching = [(days[0], 1, None)] * 2
    stored = [(days[1], 1, None), *[(days[2], 1, 1)] * 2, (days[3], 1, 1)]
    source = [(days[1], None, 1), *[(days[2], 2, 2)] * 2, (days[4], 1, 1), (None, 1, 1)]
    repair.overwrite_day_partitions(fact, create_df(spark, matching + stored, schema))
    unchanged_path = fact.version.layout.paths["2020-01-01"]

    source_df = create_df(spark, matching + source, schema)
    assert set(repair.repair_days(fact, source_df)) == {
        None,
        *[day.date() for day in days[1:]],
    }
    assert repair.repair_days(fact, source_df) == []
    assert_rows(fact.read().drop(repair.DATE_COLUMN), matching + source)
    assert (fact.version.number, fact.version.layout.paths["2020-01-01"]) == (
        2,
        unchanged_path,
    )


def test_repair_report_reads_matching_days_once(spark, odd_folder):
    original_read = StoredTable.read
    rows_read = spark.sparkContext.accumulator(0)
    with mock.patch.object(
        StoredTable,
        "read",
        lambda table: with_read_counter(original_read(table), rows_read),
    ):
        report_rows = loads.sales_fact_repair(spark, odd_folder).collect()
    assert {row.repaired for row in report_rows} == {True, False}
    reloaded_count = sum(row.rows_after for row in report_rows if row.repaired)
    assert (
        rows_read.value
        == sum(row.rows_before for row in report_rows) + 2 * reloaded_count
    )


@pytest.mark.parametrize(
    ("stored", "source", "differing"),
    [
        ([], [], []),
        ([], [(None, None)], [None]),
        ([(None, None)], [], [None]),
        ([(None, None)] * 2, [(None, None)] * 2, []),
        ([(None, 1), (FIRST, 1)], [(None, 1), (FIRST, 1), (FIRST, 1)], [FIRST.date()]),
    ],
)
def test_repair_handles_nulls_duplicates_and_empty_input(
    spark, warehouse, stored, source, differing
):
    fact = warehouse.table("core", "fact")
    schema = "time_id timestamp_ntz, a long"
    repair.overwrite_day_partitions(fact, create_df(spark, stored, schema))
    reordered_df = create_df(spark, source, schema).select("a", "time_id")
    assert repair.repair_days(fact, reordered_df) == differing
    assert_rows(fact.read().drop(repair.DATE_COLUMN), source)


def test_repair_raises_when_reloaded_day_still_differs(spark, warehouse):
    fact = warehouse.table("core", "fact")
    schema = "time_id timestamp_ntz, a long"
    repair.overwrite_day_partitions(fact, create_df(spark, [(FIRST, 1)], schema))
    source_df = create_df(
        spark, [(FIRST, 1), (SECOND, 1), (SECOND, 2), (THIRD, 1)], schema
    )
    original_replace = fact.replace_partitions

    def replace_with_missing_row(df, *args, **kwargs):
        return original_replace(df.filter("a = 1"), *args, **kwargs)

    with (
        mock.patch.object(fact, "replace_partitions", replace_with_missing_row),
        pytest.raises(repair.RepairError, match="^1 days"),
    ):
        repair.repair_days(fact, source_df)
