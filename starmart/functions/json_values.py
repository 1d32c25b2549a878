"""Strict JSON parsing, with casting and validation against a declared schema.

Values are kept as variants because ``from_json`` would convert nested numbers through doubles,
accept single quotes and reject an entire array over one malformed element.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?\z"
_FIELD_ERRORS_TYPE = "array<struct<reason: string, field_name: string>>"


def parse_document(spark: SparkSession, text: Column) -> Column:
    """Parse ``text`` as the JSON array ``[hash, text, hash]``, using its hash as a sentinel.

    The parser stops after one value. A text cannot contain its own hash, so reaching the closing
    sentinel proves there is no trailing content. JSON allows duplicate keys, with the last value
    taking precedence. To support this, ``allowDuplicateKeys`` is enabled on the given session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text).cast("string")
    comma = F.lit(",")
    return F.try_parse_json(
        F.concat(F.lit("["), sentinel, comma, text, comma, sentinel, F.lit("]"))
    )


def member(document: Column, field_name: Column, sql_type: str) -> Column:
    """Extract a top-level field of a parsed document; null if it was not a single valid object."""
    start_sentinel, end_sentinel = (
        F.try_variant_get(document, path, "string") for path in ("$[0]", "$[2]")
    )
    path = F.when(
        field_name.rlike('^[^"?]+$'), F.concat(F.lit('$[1]["'), field_name, F.lit('"]'))
    )
    return F.when(
        start_sentinel == end_sentinel, F.try_variant_get(document, path, sql_type)
    )


def raw_type_ddl(data_type: DataType) -> str:
    """Return the DDL of the input type that :func:`cast_leaves` expects for ``data_type``."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"`{field.name}`: {raw_type_ddl(field.dataType)}" for field in data_type
        )
        return f"struct<{fields}>"
    if isinstance(data_type, ArrayType):
        return f"array<{raw_type_ddl(data_type.elementType)}>"
    # Read numbers as strings first, because a direct cast would coerce true to 1 and 3.7 to 3.
    return "variant" if isinstance(data_type, StringType) else "string"


def cast_leaves(raw_value: Column, data_type: DataType) -> Column:
    """Recursively cast leaf values to their declared types. Invalid values become null."""
    if isinstance(data_type, StructType):
        return F.struct(
            *[
                cast_leaves(raw_value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            raw_value, lambda element: cast_leaves(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        text = raw_value.try_cast("string")
        is_nested = F.left(text, F.lit(1)).isin("{", "[") & (
            F.to_json(raw_value) == text
        )
        return F.when(~is_nested, text)
    number = raw_value.try_cast(data_type)
    if isinstance(data_type, LongType):
        decimal_value = raw_value.try_cast("decimal(38, 19)")
        number = F.coalesce(
            number, F.when(decimal_value % 1 == 0, decimal_value.try_cast(data_type))
        )
    if isinstance(data_type, DoubleType):
        number = F.when(F.abs(number) < float("inf"), number)
    return F.when(raw_value.rlike(_NUMBER_PATTERN), number)


def has_null(value: Column, data_type: DataType) -> Column:
    """Check whether the value or any nested field or element is null."""
    if isinstance(data_type, StructType):
        return reduce(
            or_, [has_null(value[field.name], field.dataType) for field in data_type]
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | F.exists(
            value, lambda item: has_null(item, data_type.elementType)
        )
    return value.isNull()


def required_field_errors(
    value: Column, required_schema: StructType, prefix: str = ""
) -> Column:
    """Return the ``reason`` and dotted ``field_name`` of each missing or invalid required field.

    The reason is ``absent``, ``null_value`` or ``unreadable``. If the variant is not an object,
    all its fields are reported as absent.
    """

    def validate_field(name: str, data_type: DataType) -> Column:
        field_value = F.try_variant_get(value, f"$.{name}", "variant")
        nested_prefix = f"{prefix}{name}."
        if isinstance(data_type, StructType):
            parsed = field_value.try_cast("struct<>")
            nested_errors = required_field_errors(field_value, data_type, nested_prefix)
        elif isinstance(data_type, ArrayType):
            parsed = field_value.try_cast("array<variant>")
            element_errors = F.transform(
                parsed,
                lambda item: required_field_errors(
                    item, data_type.elementType, nested_prefix
                ),
            )
            nested_errors = F.array_distinct(F.flatten(element_errors))
        else:
            parsed = cast_leaves(
                field_value.try_cast(raw_type_ddl(data_type)), data_type
            )
            nested_errors = F.array().cast(_FIELD_ERRORS_TYPE)
        reason = (
            F.when(field_value.isNull(), "absent")
            .when(F.is_variant_null(field_value), "null_value")
            .otherwise("unreadable")
        )
        field_error = F.array(
            F.struct(reason.alias("reason"), F.lit(prefix + name).alias("field_name"))
        )
        return F.when(parsed.isNull(), field_error).otherwise(nested_errors)

    return F.concat(
        *[validate_field(field.name, field.dataType) for field in required_schema]
    )
