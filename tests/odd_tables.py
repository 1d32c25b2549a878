"""Small edge-case versions of all exported tables. All values, names and pages are synthetic.

The data covers nulls, duplicates, ties, unmatched and skewed keys, boundary timestamps and
malformed JSON.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.schemas import TIMESTAMP_NTZ, STRING, LONG, columns
from starmart.sources.exports import EXPORT_SCHEMAS

# A custom source that is configured only through settings.
WHOLESALE_SCHEMAS = {
    "customer": columns(c_custkey=LONG, c_name=STRING),
    "part": columns(p_partkey=LONG, p_name=STRING),
    "nation": columns(n_nationkey=LONG, n_name=STRING),
    "supplier": columns(s_suppkey=LONG, s_name=STRING),
    "lineitem": columns(l_orderkey=LONG, l_shipdate=TIMESTAMP_NTZ),
}
TABLE_SCHEMAS = EXPORT_SCHEMAS | WHOLESALE_SCHEMAS
LABELS = ["pen", "Pen", " pen", "", "café", "café", "～", "\U0001f33f", 'a"b\n', None]
AMOUNTS = [
    *map(Decimal, ["0.00", "10.10", "20.20", "30.30", "-10.10", "0.01", "999.99"]),
    None,
]
SNAPSHOTS = [date(2024, 2, 29), date(2024, 6, 30), date(2024, 9, 30), date(2025, 1, 7)]
SALE_DAYS = [
    datetime.fromisoformat(day)
    for day in (
        "2022-12-31 2023-01-01 2023-01-31 2023-03-03 2023-06-30 2023-12-01 2023-12-31 2024-01-01 "
        "2024-01-31 2024-03-10 2024-05-31 2024-06-23 2024-06-30 2024-07-01 2024-11-03 2024-12-31"
    ).split()
]


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a Parquet export of every table. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        **_generate_sales_tables(rng),
        **_generate_shop_tables(rng),
        "api_pages": _generate_api_pages(rng),
    }
    return tables | _generate_wholesale_tables(rng)


def _generate_wholesale_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    timestamps = [None, *[datetime(2000, 1, 1) + timedelta(n) for n in (-1, 0, 1)]]
    return {
        name: [
            (
                choice([*range(9), None]),
                choice(timestamps if name == "lineitem" else LABELS),
            )
            for _ in range(rng.randint(10, 30))
        ]
        for name in WHOLESALE_SCHEMAS
    }


def _add_duplicates(rows: list[tuple], rng: random.Random) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _generate_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    sales = []
    for _ in range(500):
        # 02:30 (9000 seconds) falls in New York's DST gap on 10 March 2024.
        sold_at = choice(SALE_DAYS) + timedelta(
            seconds=choice([0, 0, 0, 0, 0, 9000, 1e-6])
        )
        delay = timedelta(hours=choice([0, 0, 0, 9, 48, 49, 191, 192, 24 * 40, -30]))
        keys = choice([1, 1, 1, 1, *range(2, 18), None]), choice(
            [1] * 15 + [*range(2, 45), None]
        )
        event_time = choice([sold_at] * 15 + [None])
        measures = choice([1, 1, 2, 3, 0, -1, None]), choice(AMOUNTS)
        sales.append(
            (
                *keys,
                event_time,
                choice([*range(1, 8), None]),
                *measures,
                sold_at + delay,
            )
        )

    descriptions = ["Web Shop", "Web Shop", "web shop", None, "Store", "Phone"]
    names = ["Ann", " ANN ", "Éva", "éva", "Eva", "", None]
    cities = ["Oslo", "oslo ", "Rome", "Bern", "Riga", " ", None]
    return {
        "sales_facts": _add_duplicates(sales, rng),
        "sales_channels": [
            (key, description, choice(["Online", None]))
            for key, description in enumerate(descriptions, 1)
        ],
        "sales_products": [
            (key, *rng.choices(LABELS, k=3), choice(LABELS[-3:]), None, None)
            + tuple(rng.choices(AMOUNTS, k=2))
            for key in range(16)
        ],
        "sales_customers": [
            (key, choice(names), choice(names[:3]), choice(["F", None]))
            + (choice([1979, 1980, -5, None, key]), None, choice(cities), None)
            + (choice([1, None]), choice(["", None]), choice(AMOUNTS))
            for key in range(-20, 40)
        ],
        "sales_times": [
            (day, *[None] * 9, choice([day.year, day.year, day.year, 1999, None]))
            for day in SALE_DAYS[1:]
        ],
    }


def _generate_shop_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def generate_dimension_rows(
        snapshot_dates: list[date], column_options: list[list]
    ) -> list[tuple]:
        """Generate snapshot rows that randomly change, disappear, reappear or are duplicated."""
        rows = []
        for key in [*range(1, 16), None]:
            values = [choice(options) for options in column_options]
            for day in snapshot_dates:
                for _ in range(choice([0, 1, 1, 1, 1, 2])):
                    if rng.random() < 0.5:
                        column_index = rng.randrange(len(column_options))
                        values[column_index] = choice(column_options[column_index])
                    rows.append((key, *values, day))
        return _add_duplicates(rows, rng)

    order_dates = [
        *SNAPSHOTS,
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 12, 31),
        None,
    ]
    order_lines = [
        (choice([1] * 10 + [*range(2, 25), None]), choice([*range(1, 19), None]))
        + (
            choice([1, 2, 3, 4] * 5 + [*range(5, 19), None]),
            choice(order_dates),
            choice([1, 2, -1, None]),
        )
        + tuple(rng.choices(AMOUNTS, k=3))
        for _ in range(300)
    ]
    orders = []
    for day in (SNAPSHOTS[0], *SNAPSHOTS[2:]):
        deleted_ids = rng.sample(range(2, 25), 4)
        active_lines = [
            line
            for line in order_lines
            if line[0] not in deleted_ids and (line[3] or day) <= day
        ]
        orders += [(*line, day) for line in active_lines if rng.random() < 0.9]

    locations = ["A", "a", "\U0001f33f", None]
    product_values = [LABELS, LABELS, AMOUNTS, LABELS, [0.0, 4.5, None], [-1, 7, None]]
    user_values = [
        LABELS,
        LABELS,
        [30, None],
        ["female", None],
        locations,
        locations,
        locations,
    ]
    return {
        "shop_orders": _add_duplicates(orders, rng),
        "shop_products": generate_dimension_rows(SNAPSHOTS, product_values),
        "shop_users": generate_dimension_rows(
            [*SNAPSHOTS[1:], date(2025, 2, 1)], user_values
        ),
    }


def _record(endpoint: str, record_id: int, rng: random.Random) -> dict:
    choice = rng.choice
    labels = LABELS[:-1]
    if endpoint == "products":
        record = {
            "title": choice(labels),
            "category": choice(labels[:3]),
            "price": choice([5, 1.005, 2.5]),
        }
        record |= {
            "rating": 4.25,
            "stock": 3,
            **choice([{}, {"brand": None}, {"brand": "[b]"}]),
        }
        return {"id": choice([record_id, record_id, 1]), **record}
    if endpoint == "users":
        address = {"city": choice(labels), "state": "", "country": choice(labels)}
        names = {
            "firstName": choice(labels),
            "lastName": choice(labels),
            "FirstName": None,
        }
        return {
            "id": record_id,
            **names,
            "age": 30,
            "gender": "male",
            "address": address,
        }
    items = [
        {"id": choice([1, 2, 3, 999]), "quantity": 1, "price": 2.5}
        | {"total": choice([0, 10.1, 20]), "discountedTotal": choice([0, 9.095])}
        for _ in range(choice([0, 1, 3]))
    ]
    return {
        "id": choice([record_id] * 9 + [367, 2**40, -400_000]),
        "userId": 1,
        "products": items,
    }


def _maybe_corrupt_record(record: dict, rng: random.Random) -> object:
    nested_record = record.get("address") or (record.get("products") or [record])[0]
    target = rng.choice([record, nested_record])
    field = rng.choice(list(target))
    target[field] = rng.choice([None, "n/a"])
    if rng.random() < 0.3:
        del target[field]
    return rng.choice([record] * 4 + [None, 7, {}, []])


def _generate_responses(
    endpoint: str, page: dict, rng: random.Random
) -> Iterator[tuple[int, str | None]]:
    body = json.dumps(
        page, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    stale_body = json.dumps({**page, endpoint: page[endpoint][1:]})
    invalid_responses = [
        (500, body),
        (504, None),
        (200, None),
        (200, body[:-1]),
        (200, f"{stale_body} x"),
    ]
    invalid_responses += [
        (200, f"[{stale_body}]"),
        (200, json.dumps({endpoint: "[]"})),
        (200, "<html>"),
    ]
    yield from rng.choices(
        [(200, stale_body), *invalid_responses], k=rng.choice([0, 0, 2])
    )
    if rng.random() < 0.93:
        yield 200, body
    yield from rng.choices(invalid_responses, k=rng.choice([0, 1]))


def _generate_api_pages(rng: random.Random) -> list[tuple]:
    pulls = [
        (store_id, endpoint, day)
        for store_id in range(1, 13)
        for endpoint in ("products", "users", "carts", "gift cards")
        for day in SNAPSHOTS[2:]
        if rng.random() < 0.9
    ]
    rows = []
    for store_id, endpoint, day in pulls:
        record_count = rng.choice(
            [0, 1, 3, 3, 5, 5, 100, 101, 250] if store_id < 5 else [0, 1, 3, 3, 5]
        )
        extra_fields = {"badge": None} if day == SNAPSHOTS[3] else {}
        records = [
            _record(endpoint, record_id, rng) | extra_fields
            for record_id in range(1, record_count + 1)
        ]
        if rng.random() < 0.25:
            records[::2] = [
                _maybe_corrupt_record(record, rng) for record in records[::2]
            ]
        for offset in range(0, max(record_count, 1), 100):
            total_field = rng.choice(
                [{"total": record_count}] * 15 + [{}, {"total": record_count + 1}]
            )
            page = {endpoint: records[offset:][:100], **total_field}
            for status, body in _generate_responses(endpoint, page, rng):
                rows.append(
                    (
                        len(rows),
                        store_id,
                        endpoint,
                        day,
                        offset,
                        status,
                        SALE_DAYS[0],
                        body,
                    )
                )
    rng.shuffle(rows)
    return rows
