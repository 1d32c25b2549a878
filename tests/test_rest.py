"""Tests for paginated REST fetching, using fake services that need no network."""

from __future__ import annotations

import io
import json
from datetime import date
from unittest import mock
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starmart.sources import http_client
from starmart.sources.http_client import NO_RESPONSE_STATUS, PageClient, http_get
from starmart.sources.pages import audit_page_completeness, parse_responses
from starmart.sources.rest import FETCH_GROWTH_FACTOR, fetch_responses
from tests.support import assert_rows, create_df

OK_RESPONSE = (200, '{"users":[]}')


@pytest.mark.parametrize(
    ("answers", "statuses"),
    [
        ([OK_RESPONSE], [200]),
        (
            [(429, ""), TimeoutError(), (200, '{"users":['), OK_RESPONSE],
            [429, NO_RESPONSE_STATUS, 200, 200],
        ),
        ([(503, None)] * 9, [503] * 4),
        ([(404, ""), OK_RESPONSE], [404]),
    ],
)
def test_retries_only_transient_errors_with_exponential_backoff(answers, statuses):
    transport = mock.Mock(side_effect=answers)
    client = PageClient(transport=transport, timeout_seconds=7)
    with mock.patch.object(http_client.time, "sleep") as sleep:
        attempts = list(client.attempts("https://shop.example/", "users", 200))
    assert [status for status, _ in attempts] == statuses
    assert [call.args[0] for call in sleep.call_args_list] == [0.5, 1, 2][
        : len(statuses) - 1
    ]
    transport.assert_called_with("https://shop.example/users?limit=100&skip=200", {}, 7)


def test_http_get_passes_headers_and_timeout_and_returns_error_responses():
    http_error = HTTPError(
        "https://shop.example", 429, "Slow down", {}, io.BytesIO(b"later")
    )
    with mock.patch.object(http_client, "urlopen", side_effect=http_error) as urlopen:
        assert http_get("https://shop.example", {"Accept": "text/json"}, 3) == (
            429,
            "later",
        )
    assert urlopen.call_args.args[0].get_header("Accept") == "text/json"
    assert urlopen.call_args.kwargs == {"timeout": 3}


@pytest.mark.parametrize(("padding", "batch_sizes"), [(0, [10]), (600_000, [4, 4, 2])])
def test_fetch_yields_responses_in_size_limited_batches(padding, batch_sizes):
    responses = [(503, None), (200, OK_RESPONSE[1] + " " * padding)]
    client = PageClient(
        transport=mock.Mock(side_effect=responses * 5), first_pause_seconds=0
    )
    base_request = {"base_url": "https://shop.example", "endpoint": "users"}
    pages = pa.RecordBatch.from_pylist(
        [{**base_request, "page_skip": skip} for skip in range(5)]
    )
    schema = pa.schema(
        {"page_skip": pa.int64(), "http_status": pa.int64(), "body": pa.string()}
    )
    batches = list(client.fetch([pages], schema))
    assert [batch.num_rows for batch in batches] == batch_sizes
    actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert actual == [(skip, *response) for skip in range(5) for response in responses]


def test_task_groups_requests_by_host(spark):
    connections = []

    def fake_transport(url, headers, timeout):
        """Simulate a single keep-alive connection and report how many have been opened so far."""
        if connections[-1:] != [urlsplit(url).hostname]:
            connections.append(urlsplit(url).hostname)
        return 200, json.dumps(
            {"users": [], "total": 0, "connections": len(connections)}
        )

    stores = [
        (store_id, f"https://{store_id % 2}.example/{store_id}")
        for store_id in range(20)
    ]
    stores = create_df(spark, stores, "store_id long, base_url string")
    client = PageClient(transport=fake_transport)
    responses_df = fetch_responses(
        stores, date(2025, 1, 1), ["users"], client, parallel_requests=1
    )
    requests_per_connection_df = responses_df.groupBy(
        F.get_json_object("body", "$.connections")
    ).count()
    assert_rows(requests_per_connection_df, [("1", 10), ("2", 10)])


def test_fetches_all_pages_with_bounded_parallelism(spark):
    requested_urls = set()

    def fake_transport(url, headers, timeout):
        """Serve n users for store n. Each page fails once with a 503, and store 7 always fails."""
        parsed_url = urlsplit(url)
        total = int(parsed_url.hostname.split(".")[0])
        skip = int(parse_qs(parsed_url.query)["skip"][0])
        if total == 7 or url not in requested_urls:
            requested_urls.add(url)
            return 503, None
        partition_id = TaskContext.get().partitionId()
        users = [{"id": user_id} for user_id in range(skip, min(total, skip + 100))]
        return 200, json.dumps({"users": users, "total": total, "task": partition_id})

    sizes = [0, 7, 100, 101, 1250]
    stores = [(size, f"https://{size}.example") for size in sizes]
    responses_df = fetch_responses(
        create_df(spark, stores, "store_id long, base_url string"),
        date(2025, 1, 1),
        ["users"],
        PageClient(transport=fake_transport, first_pause_seconds=0),
        parallel_requests=3,
    )

    grouped_audit = audit_page_completeness(responses_df).groupBy(
        "store_id", "outcome", "attempts"
    )
    assert_rows(
        grouped_audit.agg(F.sum("record_count")),
        [(7, "failed", 4, None)]
        + [(size, "ok", 2, size) for size in sizes if size != 7],
    )
    tasks_df = responses_df.select(F.get_json_object("body", "$.task")).distinct()
    assert_rows(tasks_df, zip([None, "0", "1", "2"]))
    assert responses_df.select("response_id").distinct().count() == responses_df.count()


def test_pagination_stops_despite_inflated_total_without_blocking_other_stores(spark):
    def fake_transport(url, headers, timeout):
        """Serve 150 users for store 1 but report a trillion. Store 2 correctly reports 2,000."""
        actual_total, reported_total = (150, 10**12) if "//1." in url else (2000, 2000)
        skip = int(parse_qs(urlsplit(url).query)["skip"][0])
        return 200, json.dumps(
            {"users": [{}] * min(actual_total - skip, 100), "total": reported_total}
        )

    stores = [(store_id, f"https://{store_id}.example") for store_id in (1, 2)]
    stores = create_df(spark, stores, "store_id long, base_url string")
    responses_df = fetch_responses(
        stores, date(2025, 1, 1), ["users"], PageClient(transport=fake_transport)
    )
    store_counts_df = (
        parse_responses(responses_df)
        .groupBy("store_id")
        .agg(F.count("*"), F.sum("record_count"))
    )
    assert_rows(store_counts_df, [(1, FETCH_GROWTH_FACTOR, 150), (2, 20, 2000)])
