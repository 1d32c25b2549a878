"""Tests for API page decoding. All response bodies are synthetic, some deliberately malformed."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

from starmart.jobs.extract_shops import PULL_REFUSALS, REJECTED_RECORDS, extract_shops
from starmart.jobs.quarantine import decode_with_quarantine
from starmart.operators.frames import create_literal_df, union_by_name
from starmart.queries import load_query_sql
from starmart.schemas import API_RESPONSES
from starmart.sources import records
from starmart.sources.exports import Exports
from starmart.sources.pages import audit_page_completeness, get_usable_pages
from tests.support import assert_matches_sql, assert_rows, collect_rows

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def product(**overrides: str) -> str:
    """Build a product JSON record, overriding the defaults with the given raw JSON values."""
    defaults = {
        "id": 1,
        "title": '"t"',
        "category": '"c"',
        "price": 1,
        "rating": 2,
        "stock": 3,
    }
    return (
        "{"
        + ",".join(
            f'"{name}":{value}' for name, value in (defaults | overrides).items()
        )
        + "}"
    )


def page(*entries: str) -> str:
    return f'{{"products":[{",".join(entries)}],"total":{len(entries)}}}'


def create_first_page_responses(spark, bodies: dict[int, str], day: date = MONDAY):
    """Create a DataFrame with one response per store for the first page of products."""
    fetched_at = datetime(2025, 1, 1)
    rows = [
        (store_id, store_id, "products", day, 0, 200, fetched_at, body)
        for store_id, body in bodies.items()
    ]
    return create_literal_df(spark, rows, API_RESPONSES)


def test_usable_pages_require_valid_json_with_records_array(spark):
    bodies = [
        ' \n{"products" : [ ] }\n',
        '{"products":[]} trailing',
        '{"products":[]}{"products":[]}',
        '{"products":[]},{"products":[]}',
        '{"products":[]}]',
        '{"products":[],}',
        "{'products':[]}",
        '{"products":[NaN]}',
        '{"Products":[]}',
        '{"products":{}}',
        '{"products":null}',
        '[{"products":[]}]',
        '{"products":[]},"end of document"] junk',
        '{"products":[]},0] junk',
        "",
    ]
    usable_df = get_usable_pages(
        create_first_page_responses(spark, dict(enumerate(bodies))), "products"
    )
    assert_rows(usable_df.select("store_id"), [(0,)])


def test_prices_are_parsed_exactly_and_rounded_half_up(spark):
    prices = [
        "1234567890123456.785",
        "1.005",
        "-1.005",
        "1.00499999999999999999",
        "1e2",
        '"2.5"',
    ]
    responses_df = create_first_page_responses(
        spark, {1: page(*[product(price=price) for price in prices])}
    )
    actual_df = records.product_rows(
        records.read_records(responses_df, "products")
    ).select("price")
    expected = ["1234567890123456.79", "1.01", "-1.01", "1.00", "100.00", "2.50"]
    assert_rows(actual_df, zip(map(Decimal, expected)))


def test_rejects_only_records_with_unparseable_values(spark):
    entries = [
        product(id="3.7"),
        product(id="true", stock="9223372036854775808"),
        product(),
        product(title='{"en":"t"}', category='["c"]'),
        product(price="1e16"),
        product(title='"{not nested}"', category='""', id="3.0"),
        '"text"',
        *[product(rating=text) for text in ('"4d"', '"NaN"', '"inf"', '"1e999"')],
        product(stock="1e2", id='"12E1"'),
        product(stock="1.5e0", id='" 7"', price='"+1"'),
    ]
    decoded_df = records.read_records(
        create_first_page_responses(spark, {1: page(*entries)}), "products"
    )
    rejected_df = records.rejected_records(decoded_df, "products")
    rejected_rows = collect_rows(
        rejected_df.select("record_index", "bad_fields", "record_json")
    )
    assert {index: bad_fields for index, bad_fields, _ in rejected_rows} == {
        0: "id",
        1: "id,stock",
        3: "title,category",
        4: "price",
        6: "id,title,category,price,rating,stock",
        **dict.fromkeys(range(7, 11), "rating"),
        12: "id,price,stock",
    }
    assert all(
        json.loads(record_json) == json.loads(entries[index])
        for index, _, record_json in rejected_rows
    )
    valid_df = records.product_rows(decoded_df).select("product_id", "stock")
    assert_rows(valid_df, [(1, 3), (3, 3), (120, 100)])


def test_accepts_duplicate_json_keys_regardless_of_session_config(spark):
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    body = page(product(meta='{"a":1,"a":2}'), product(stock='5,"stock":6'))
    decoded_df = records.read_records(
        create_first_page_responses(session, {1: body}), "products"
    )
    assert_rows(records.product_rows(decoded_df).select("stock"), [(3,), (6,)])


def test_valid_and_quarantined_records_reconcile_with_input(
    spark, warehouse, odd_folder
):
    quarantine = warehouse.table("audit", "rejected")
    decoded_dfs = decode_with_quarantine(
        Exports(spark, odd_folder)["api_pages"], quarantine
    )
    output_dfs = [
        quarantine.read(),
        *[df.filter(records.is_valid_record()) for df in decoded_dfs.values()],
    ]
    assert not any(df.isEmpty() for df in output_dfs)
    query = f"SELECT response_id, record_index FROM ({load_query_sql('parts/records')})"
    combined_df = union_by_name(
        df.select("response_id", "record_index") for df in output_dfs
    )
    assert_matches_sql(combined_df, query, odd_folder)


def test_total_determines_expected_page_count(spark):
    bodies = {
        total: f'{{"products":[],"total":{total}}}' for total in (-5, 0, 100, 101, 250)
    }
    page_counts_df = (
        audit_page_completeness(create_first_page_responses(spark, bodies))
        .groupBy("store_id")
        .count()
    )
    assert_rows(page_counts_df, [(-5, 1), (0, 1), (100, 1), (101, 2), (250, 3)])


def test_rerun_overwrites_only_landed_dates_and_stores(spark, lake, warehouse):
    initial_bodies = {store_id: page(product(title='"old"')) for store_id in (1, 2, 3)}
    extract_shops(
        create_first_page_responses(spark, initial_bodies).union(
            create_first_page_responses(spark, initial_bodies, TUESDAY)
        ),
        lake,
        warehouse,
    )

    rerun_bodies = {1: page(product(title='"new"')), 2: page(product(title="null"))}
    report_df = extract_shops(
        create_first_page_responses(spark, rerun_bodies, TUESDAY), lake, warehouse
    )

    assert_rows(
        report_df.filter("table_name = 'products'").select(
            "store_id", "status", "row_count"
        ),
        [(1, "landed", 1), (2, "invalid", 0)],
    )
    landed_df = lake.table("shop", "products").read_history()
    expected = [(store_id, MONDAY, "old") for store_id in initial_bodies]
    expected += [(1, TUESDAY, "new"), (2, TUESDAY, "old"), (3, TUESDAY, "old")]
    assert_rows(landed_df.select("store_id", "snapshot_date", "product_name"), expected)


def test_rerun_overwrites_audit_rows_only_for_reprocessed_pulls(spark, lake, warehouse):
    invalid_bodies = {store_id: page(product(title="null")) for store_id in (1, 2, 3)}
    for bodies in (invalid_bodies, {1: page(product()), 2: invalid_bodies[2]}):
        extract_shops(create_first_page_responses(spark, bodies), lake, warehouse)
    rejected_pulls_df = warehouse.read("audit", PULL_REFUSALS).select(
        "store_id", "reason", "field_name"
    )
    assert_rows(
        rejected_pulls_df, [(2, "null_value", "title"), (3, "null_value", "title")]
    )
    assert_rows(
        warehouse.read("audit", REJECTED_RECORDS).select("store_id"), [(2,), (3,)]
    )
