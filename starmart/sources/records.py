"""Decodes API page records against their declared schemas and flattens them into rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starmart.functions.dates import date_from_day_number
from starmart.functions.json_values import (
    required_field_errors,
    has_null,
    cast_leaves,
    raw_type_ddl,
)
from starmart.operators.calendar import SHOP_START_DATE
from starmart.operators.frames import with_columns_no_inline
from starmart.schemas import API_RECORDS, OPTIONAL_API_FIELDS
from starmart.sources.pages import page_records, get_usable_pages

STORE_SNAPSHOT_KEYS = ("store_id", "snapshot_date")


def decode_records(pages_df: DataFrame, endpoint: str) -> DataFrame:
    """Explode each page into one row per record, keeping the page-level columns.

    ``record`` holds the declared fields. ``bad_fields`` lists required fields that are missing,
    null or cannot be cast to their type, at any nesting level. Invalid records also retain their
    ``record_json``. An empty page produces one row with a null ``record_index``, because its
    stated total is still needed.
    """
    schema = API_RECORDS[endpoint]

    def validate_record(record: Column) -> Column:
        required_fields = _required_fields(endpoint)
        bad_fields = [
            F.when(has_null(record[field.name], field.dataType), field.name)
            for field in required_fields
        ]
        return F.struct(
            record.alias("record"), F.concat_ws(",", *bad_fields).alias("bad_fields")
        )

    decoded = F.transform(
        cast_leaves(page_records(raw_type_ddl(schema)), ArrayType(schema)),
        validate_record,
    )
    # Only pages with an invalid record, which are rare, need a second pass for the raw values.
    has_invalid_record = F.array_max("decoded.bad_fields") != ""
    raw_records = (
        F.when(has_invalid_record, page_records("variant"))
        .otherwise(F.array())
        .alias("as_sent")
    )
    entries = F.posexplode_outer(F.arrays_zip("decoded", raw_records)).alias(
        "record_index", "entry"
    )
    page_columns = pages_df.drop("document").columns
    return (
        with_columns_no_inline(pages_df, decoded=decoded)
        .select(*page_columns, entries)
        .select(*page_columns, "record_index", "entry.decoded.*", "entry.as_sent")
        .withColumn("record_json", F.when(~is_valid_record(), F.to_json("as_sent")))
        .drop("as_sent")
    )


def _required_fields(endpoint: str) -> StructType:
    return StructType(
        [
            field
            for field in API_RECORDS[endpoint]
            if field.name not in OPTIONAL_API_FIELDS
        ]
    )


def read_records(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Decode an endpoint's records from the latest usable response for each page."""
    return decode_records(get_usable_pages(responses_df, endpoint), endpoint)


def is_valid_record() -> Column:
    return F.col("bad_fields") == ""


def rejected_records(records: DataFrame, endpoint: str) -> DataFrame:
    """Return invalid records with their lineage, raw JSON and validation errors (``faults``)."""
    errors = required_field_errors(F.col("as_sent"), _required_fields(endpoint))
    invalid_df = with_columns_no_inline(
        records.filter(~is_valid_record()), as_sent=F.try_parse_json("record_json")
    )
    lineage_columns = [
        *STORE_SNAPSHOT_KEYS,
        "response_id",
        "endpoint",
        F.col("record_index").cast("long"),
    ]
    rejected_df = with_columns_no_inline(invalid_df, faults=errors)
    return rejected_df.select(*lineage_columns, "bad_fields", "record_json", "faults")


def product_rows(
    records: DataFrame, keep: Sequence[str] = STORE_SNAPSHOT_KEYS
) -> DataFrame:
    """The valid product records under the warehouse's column names."""
    return records.filter(is_valid_record()).select(
        *keep,
        F.col("record.id").alias("product_id"),
        F.col("record.title").alias("product_name"),
        "record.category",
        "record.price",
        "record.brand",
        "record.rating",
        "record.stock",
    )


def user_rows(
    records: DataFrame, keep: Sequence[str] = STORE_SNAPSHOT_KEYS
) -> DataFrame:
    """Return valid user records with the address struct flattened into columns."""
    return records.filter(is_valid_record()).select(
        *keep,
        F.col("record.id").alias("user_id"),
        F.col("record.firstName").alias("first_name"),
        F.col("record.lastName").alias("last_name"),
        "record.age",
        "record.gender",
        "record.address.*",
    )


def order_lines(
    records: DataFrame,
    keep: Sequence[str] = STORE_SNAPSHOT_KEYS,
    first_day: date = SHOP_START_DATE,
) -> DataFrame:
    """Explode valid carts into one row per line item.

    The API has no cart dates, so cart 1 is dated ``first_day`` and each subsequent ID a day later.
    """
    items_df = records.filter(is_valid_record()).select(
        *keep,
        F.col("record.id").alias("cart_id"),
        F.col("record.userId").alias("user_id"),
        F.explode("record.products").alias("item"),
    )
    return items_df.select(
        *keep,
        "cart_id",
        "user_id",
        F.col("item.id").alias("product_id"),
        date_from_day_number(F.col("cart_id"), first_day).alias("order_date"),
        "item.quantity",
        "item.price",
        "item.total",
        F.col("item.discountedTotal").alias("discounted_total"),
    )
