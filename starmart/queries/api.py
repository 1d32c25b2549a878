"""Queries over recorded responses from the shops' paginated APIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_day_number
from starmart.jobs.quarantine import decode_with_quarantine
from starmart.operators.calendar import SHOP_START_DATE
from starmart.operators.frames import present
from starmart.quality.profiles import profile_api_fields
from starmart.queries.workspace import create_scratch_warehouse
from starmart.sources import records
from starmart.sources.exports import Exports
from starmart.sources.pages import audit_page_completeness


def rest_paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each pull's expected pages as complete, incomplete, malformed or missing."""
    return audit_page_completeness(Exports(spark, folder)["api_pages"])


def json_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each product page record into its schema fields, with null for unparseable values."""
    decoded_df = records.read_records(Exports(spark, folder)["api_pages"], "products")
    records_df = decoded_df.filter(present("record_index"))
    return records_df.select(
        "response_id", F.col("record_index").cast("long"), "record.*"
    )


def flatten_products(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the valid product records of all stores and days, and rename their columns."""
    return records.product_rows(_read_valid_records(spark, folder, "products"))


def flatten_users(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the valid user records, extracting city, state and country from the address."""
    return records.user_rows(_read_valid_records(spark, folder, "users"))


def explode_cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid carts into one order line per item, deriving the date from the cart id."""
    return records.order_lines(_read_valid_records(spark, folder, "carts"))


def order_date_from_id(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the order date from the id of each valid cart, including empty carts."""
    carts = _read_valid_records(spark, folder, "carts").filter(
        records.is_valid_record()
    )
    cart_id = F.col("record.id")
    order_date = date_from_day_number(cart_id, SHOP_START_DATE).alias("order_date")
    return carts.select(
        *records.STORE_SNAPSHOT_KEYS, cart_id.alias("cart_id"), order_date
    )


def api_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records missing required fields, and return their locations and invalid fields."""
    quarantine = create_scratch_warehouse(spark).table("audit", "rejected_records")
    decode_with_quarantine(Exports(spark, folder)["api_pages"], quarantine)
    return quarantine.read().select(
        "response_id", "record_index", "endpoint", "bad_fields"
    )


def api_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields observed per endpoint and day, flagging undeclared and new fields."""
    return profile_api_fields(Exports(spark, folder)["api_pages"])


def _read_valid_records(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """Return an endpoint's decoded records after quarantining the invalid ones."""
    responses = Exports(spark, folder)["api_pages"]
    quarantine = create_scratch_warehouse(spark).table("audit", "rejected_records")
    return decode_with_quarantine(responses, quarantine, [endpoint])[endpoint]
