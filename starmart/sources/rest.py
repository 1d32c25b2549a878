"""Reads paginated collections from live HTTP APIs, distributing requests across the cluster."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starmart import schemas
from starmart.operators.frames import replicate_rows, union_by_name
from starmart.operators.ranking import max_row_per_key
from starmart.session import materialize
from starmart.sources import http_client
from starmart.sources.http_client import PageClient
from starmart.sources.pages import (
    PAGE_KEYS,
    PULL_KEYS,
    is_usable_response,
    parse_responses,
)

# Serialize the client module with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(http_client)

FETCH_GROWTH_FACTOR = 16


def fetch_responses(
    stores_df: DataFrame,
    snapshot_date: date,
    endpoints: Sequence[str] = tuple(schemas.API_RECORDS),
    client: PageClient | None = None,
    parallel_requests: int = 8,
) -> DataFrame:
    """Fetch all endpoints from each store's ``base_url``, tagging rows with ``snapshot_date``."""
    pulls_df = stores_df.select(
        "store_id",
        "base_url",
        F.explode(F.lit(list(endpoints))).alias("endpoint"),
        F.lit(snapshot_date).alias("snapshot_date"),
    )
    return fetch_pulls(pulls_df, client or PageClient(), parallel_requests)


def fetch_pulls(
    pulls_df: DataFrame, client: PageClient, parallel_requests: int = 8
) -> DataFrame:
    """Fetch each pull from its ``base_url`` and return all HTTP responses, including failures.

    The total on each pull's first page determines the remaining pages, which are fetched in
    exponentially growing rounds. A pull stops early and stays incomplete once its pages come back
    empty or fail, so an incorrect total cannot stall the other pulls. At most ``parallel_requests``
    requests are in flight, and a large collection is distributed across all tasks.
    """
    key_columns = [*PULL_KEYS, "base_url"]
    page_size = client.page_size
    pages_df = pulls_df.withColumn("page_skip", F.lit(0).cast("long"))
    response_dfs = []
    pages_fetched = 1
    while True:
        response_dfs.append(_fetch_pages(pages_df, client, parallel_requests))
        last_pages_df = max_row_per_key(
            parse_responses(response_dfs[-1]).where(is_usable_response()),
            key_columns,
            ["page_skip", "response_id", "record_count", "stated_total"],
        )
        active_pulls_df = last_pages_df.where(F.col("record_count") > 0)
        pulls_df = (
            pulls_df.join(active_pulls_df, key_columns, "left_semi")
            if pages_fetched > 1
            else last_pages_df
        )
        pulls_df = materialize(
            pulls_df.where(F.col("stated_total") > pages_fetched * page_size),
            "open_pulls",
        )
        if pulls_df.isEmpty():
            break
        total_pages = (
            F.call_function("div", F.col("stated_total") - 1, F.lit(page_size)) + 1
        )
        round_df = pulls_df.withColumn(
            "pages",
            F.least(total_pages, F.lit(pages_fetched * FETCH_GROWTH_FACTOR))
            - pages_fetched,
        )
        pages_df = replicate_rows(round_df, "pages", "page")
        pages_df = pages_df.withColumn(
            "page_skip", (F.col("page") + pages_fetched) * page_size
        )
        pages_fetched *= FETCH_GROWTH_FACTOR

    # Response IDs restart at 0 in every round, so interleave them to keep them unique.
    responses_df = union_by_name(
        round_df.withColumn(
            "response_id", F.col("response_id") * len(response_dfs) + round_index
        )
        for round_index, round_df in enumerate(response_dfs)
    )
    return responses_df.select(*schemas.API_RESPONSES.names)


def _fetch_pages(
    pages_df: DataFrame, client: PageClient, parallel_requests: int
) -> DataFrame:
    """Fetch pages and materialize the responses so downstream steps do not call the API again."""
    requests_df = pages_df.select(*PAGE_KEYS, "base_url").repartition(
        parallel_requests, *PAGE_KEYS
    )
    # Sort each task's requests by base URL so a pooling transport can reuse connections.
    requests_df = requests_df.sortWithinPartitions("base_url", "endpoint", "page_skip")
    response_schema = schemas.extend_schema(
        requests_df.schema,
        http_status=schemas.LONG,
        fetched_at=schemas.TIMESTAMP_NTZ,
        body=schemas.STRING,
    )
    arrow_schema = to_arrow_schema(response_schema)
    responses_df = requests_df.mapInArrow(
        lambda batches: client.fetch(batches, arrow_schema), response_schema
    )
    with_ids_df = responses_df.withColumn(
        "response_id", F.monotonically_increasing_id()
    )
    return materialize(with_ids_df, "responses")
