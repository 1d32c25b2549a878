"""Schemas for every source table, and the two star schemas built from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + columns(**types).fields)


SALES = columns(
    prod_id=LONG,
    cust_id=LONG,
    time_id=TIMESTAMP_NTZ,
    channel_id=LONG,
    quantity_sold=LONG,
    amount_sold=MONEY,
)
SALES_CHANNELS = columns(channel_id=LONG, channel_desc=STRING, channel_class=STRING)
SALES_PRODUCTS = columns(
    prod_id=LONG,
    prod_name=STRING,
    prod_desc=STRING,
    prod_subcategory=STRING,
    prod_category=STRING,
    prod_category_desc=STRING,
    prod_status=STRING,
    prod_list_price=MONEY,
    prod_min_price=MONEY,
)
SALES_CUSTOMERS = columns(
    cust_id=LONG,
    cust_first_name=STRING,
    cust_last_name=STRING,
    cust_gender=STRING,
    cust_year_of_birth=LONG,
    cust_marital_status=STRING,
    cust_city=STRING,
    cust_state_province=STRING,
    country_id=LONG,
    cust_income_level=STRING,
    cust_credit_limit=MONEY,
)
SALES_TIMES = columns(
    time_id=TIMESTAMP_NTZ,
    day_name=STRING,
    day_number_in_week=LONG,
    day_number_in_month=LONG,
    calendar_week_number=LONG,
    calendar_month_number=LONG,
    calendar_month_desc=STRING,
    calendar_month_name=STRING,
    calendar_quarter_desc=STRING,
    calendar_quarter_number=LONG,
    calendar_year=LONG,
)

SHOP_ORDERS = columns(
    cart_id=LONG,
    user_id=LONG,
    product_id=LONG,
    order_date=DATE,
    quantity=LONG,
    price=MONEY,
    total=MONEY,
    discounted_total=MONEY,
)
SHOP_PRODUCTS = columns(
    product_id=LONG,
    product_name=STRING,
    category=STRING,
    price=MONEY,
    brand=STRING,
    rating=DOUBLE,
    stock=LONG,
)
SHOP_USERS = columns(
    user_id=LONG,
    first_name=STRING,
    last_name=STRING,
    age=LONG,
    gender=STRING,
    city=STRING,
    state=STRING,
    country=STRING,
)
SHOP_DATES = columns(
    date_id=LONG, date=DATE, day=LONG, month=LONG, year=LONG, quarter=LONG
)

API_RESPONSES = columns(
    response_id=LONG,
    store_id=LONG,
    endpoint=STRING,
    snapshot_date=DATE,
    page_skip=LONG,
    http_status=LONG,
    fetched_at=TIMESTAMP_NTZ,
    body=STRING,
)

# The record schema for each API endpoint, followed by the fields that are optional.
API_RECORDS = {
    "products": columns(
        id=LONG,
        title=STRING,
        category=STRING,
        price=MONEY,
        brand=STRING,
        rating=DOUBLE,
        stock=LONG,
    ),
    "users": columns(
        id=LONG,
        firstName=STRING,
        lastName=STRING,
        age=LONG,
        gender=STRING,
        address=columns(city=STRING, state=STRING, country=STRING),
    ),
    "carts": columns(
        id=LONG,
        userId=LONG,
        products=ArrayType(
            columns(
                id=LONG, quantity=LONG, price=MONEY, total=MONEY, discountedTotal=MONEY
            )
        ),
    ),
}
OPTIONAL_API_FIELDS = frozenset({"brand"})


@dataclass(frozen=True)
class StarSchema:
    """A source's fact and dimension tables, and how they are loaded into the warehouse.

    ``fact_is_delta`` is true if the fact table arrives incrementally (new rows only) rather than as
    full snapshots. ``scope`` lists the columns, such as a store id, that ids and dates are scoped to.
    """

    name: str
    tables: Mapping[str, StructType]
    fact: str
    time_column: str
    fact_is_delta: bool
    scope: tuple[str, ...] = ()

    @property
    def dimensions(self) -> list[str]:
        return [table for table in self.tables if table != self.fact]

    def core_name(self, table: str) -> str:
        """The name under which a source table is kept in the warehouse's core layer."""
        return f"fct_{table}" if table == self.fact else f"dim_{table}"


SALES_STAR = StarSchema(
    name="sales",
    tables={
        "channels": SALES_CHANNELS,
        "products": SALES_PRODUCTS,
        "customers": SALES_CUSTOMERS,
        "times": SALES_TIMES,
        "sales": SALES,
    },
    fact="sales",
    time_column="time_id",
    fact_is_delta=True,
)
SHOP_STAR = StarSchema(
    name="shop",
    tables={
        "products": SHOP_PRODUCTS,
        "users": SHOP_USERS,
        "dates": SHOP_DATES,
        "orders": SHOP_ORDERS,
    },
    fact="orders",
    time_column="order_date",
    fact_is_delta=False,
)
STORES_STAR = replace(SHOP_STAR, scope=("store_id",))
