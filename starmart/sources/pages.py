"""Deduplicates paginated API responses, keeping the latest usable response for each page.

A *pull* is a full extract of one endpoint for one store on one day. A page body has the form
``{"<endpoint>": [record, ...], "total": n}``, where ``total`` is the size of the whole collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.json_values import member, parse_document, cast_leaves
from starmart.operators.frames import with_columns_no_inline, replicate_rows
from starmart.schemas import LONG
from starmart.session import materialize

PAGE_SIZE = 100
HTTP_OK = 200
PULL_KEYS = ["store_id", "endpoint", "snapshot_date"]
PAGE_KEYS = [*PULL_KEYS, "page_skip"]


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body and add ``document``, ``record_count`` and ``stated_total``."""
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    parsed_df = with_columns_no_inline(
        responses_df, document=parse_document(responses_df.sparkSession, body)
    )
    total = cast_leaves(member(F.col("document"), F.lit("total"), "string"), LONG)
    # Read the records as empty structs to count them without copying their contents.
    count = F.array_size(page_records("struct<>")).cast("long")
    return with_columns_no_inline(parsed_df, record_count=count, stated_total=total)


def page_records(sql_type: str) -> Column:
    """Extract a parsed response's record array. Elements not matching ``sql_type`` become null."""
    return member(F.col("document"), F.col("endpoint"), f"array<{sql_type}>")


def is_usable_response() -> Column:
    """Check for status 200 and a well-formed body with an array under the endpoint's name.

    Error responses are never treated as data, even if the body looks like a valid page.
    """
    return F.col("record_count").isNotNull()


def get_latest_usable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the usable response with the highest ``response_id`` for each page."""
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy(F.desc("response_id"))
    # Spark applies this limit within each task first, so retries of a page do not skew the shuffle.
    return (
        parsed_df.filter(is_usable_response())
        .withColumn("_place", F.row_number().over(page_window))
        .filter(F.col("_place") == 1)
        .select(*PAGE_KEYS, "response_id", "stated_total", "document")
    )


def get_usable_pages(responses_df: DataFrame, *endpoints: str) -> DataFrame:
    """Parse the given endpoints' responses and return the latest usable one for each page."""
    return get_latest_usable_responses(
        parse_responses(responses_df.filter(F.col("endpoint").isin(*endpoints)))
    )


def generate_expected_pages(
    pulls_df: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Generate a row per ``page_skip`` implied by ``stated_total``, always including the first."""
    last_page_index = F.call_function(
        "div", F.greatest("stated_total", F.lit(1)) - 1, F.lit(page_size)
    )
    pages_df = replicate_rows(
        pulls_df.withColumn("_pages", last_page_index + 1), "_pages", "_page"
    )
    return pages_df.withColumn("page_skip", F.col("_page") * page_size).drop(
        "_pages", "_page"
    )


def audit_page_completeness(
    responses_df: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Report ``attempts``, ``record_count`` and ``outcome`` for each expected page.

    The outcome is ``missing`` (no response), ``failed`` (no usable response), ``short`` (fewer
    records than the first page's total implies) or ``ok``.
    """
    usable_id = F.when(is_usable_response(), F.col("response_id"))
    page_stats_df = (
        parse_responses(responses_df)
        .groupBy(*PAGE_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("record_count", usable_id).alias("record_count"),
            F.max_by("stated_total", usable_id).alias("stated_total"),
        )
    )
    page_stats_df = materialize(page_stats_df, "pages")
    first_page_total = F.max(F.when(F.col("page_skip") == 0, F.col("stated_total")))
    expected_df = generate_expected_pages(
        page_stats_df.groupBy(*PULL_KEYS).agg(first_page_total.alias("stated_total")),
        page_size,
    )

    remaining_records = F.coalesce("stated_total", F.lit(0)) - F.col("page_skip")
    outcome = (
        F.when(F.col("attempts").isNull(), "missing")
        .when(F.col("record_count").isNull(), "failed")
        .when(
            F.col("record_count") < F.least(remaining_records, F.lit(page_size)),
            "short",
        )
        .otherwise("ok")
    )
    return expected_df.join(
        page_stats_df.drop("stated_total"), PAGE_KEYS, "left"
    ).select(
        *PAGE_KEYS,
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "record_count",
        outcome.alias("outcome"),
    )
