"""Parsing and casting of individual JSON values.

Values are variants, which preserve their JSON type, so validation can distinguish `7` from `"7"`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_string,
    is_variant_null,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring_index,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

# The format that nearly every meter uses, which Spark can cast directly.
_COMMON_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)

# An ISO 8601 calendar date and time, with optional separators, seconds and offset.
_ISO_TIMESTAMP_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"

# Bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def decode_utf8(raw_bytes: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return expr(f"try_validate_utf8(cast({raw_bytes} AS string))")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date and time, assuming UTC if it has no offset. Return null for any other text."""
    second, fraction, offset = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (6, 7, 8)
    )
    normalized = format_string(
        "%s:%s.%s0%s",
        regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5"),
        lpad(second, 2, "0"),
        fraction,
        when(offset == "", "Z").otherwise(offset),
    )
    return (
        when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def is_json_document(text: str) -> Column:
    """Check that the column `text` is exactly one valid JSON value.

    Spark stops parsing after the first value, so it reads `404 not found` as a number. To detect trailing
    content, wrap the text in an array with a sentinel and check that the sentinel is the second element.
    """
    sentinel = f"""try_variant_get(try_parse_json(concat('[', {text}, ',"end"]')), '$[1]', 'string')"""
    return expr(f"try_parse_json({text}) IS NOT NULL AND {sentinel} <=> 'end'")


def json_type(value: Column) -> Column:
    """Return a value's JSON type name: string, number, boolean, null, array or object."""
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(_is_number(value), "number")
        .when(is_variant_null(value), "null")
        .otherwise(type_name)
    )


def written_type(data_type: DataType) -> DataType:
    """Return the type used to serialize a `data_type` field in JSON. Timestamps are serialized as strings."""
    if not isinstance(
        data_type,
        (StringType, TimestampType, BooleanType, FractionalType, IntegralType),
    ):
        raise TypeError(f"a flat JSON record cannot hold {data_type.simpleString()}")
    return StringType() if isinstance(data_type, TimestampType) else data_type


def cast_strict(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to `written_type(data_type)`, or null if that needs coercion. `1.0` counts as an integer."""
    target_type = written_type(data_type)
    source_type = schema_of_variant(value)
    if isinstance(target_type, IntegralType):
        is_integral_double = (source_type == "DOUBLE") & (
            value.try_cast("double") % 1 == 0
        )
        is_compatible = (
            (source_type == "BIGINT")
            | source_type.like("DECIMAL(%,0)")
            | is_integral_double
        )
    elif isinstance(target_type, FractionalType):
        is_compatible = _is_number(value)
    else:
        is_compatible = source_type == target_type.simpleString().upper()
    return when(is_compatible, value.try_cast(target_type.simpleString()))


def cast_lenient(value: Column, data_type: DataType, raw_text: Column) -> Column:
    """Cast a JSON value to `data_type`, returning null if it cannot be converted.

    Unlike `cast_strict`, this coerces a number in a string field to its text, given by `raw_text`. Integers
    must be written without a fractional part, and are treated as epoch seconds in timestamp fields.
    """
    if isinstance(data_type, StringType):
        return coalesce(
            cast_strict(value, data_type), when(_is_number(value), raw_text)
        )
    if isinstance(data_type, IntegralType):
        return _cast_if_bigint(value).try_cast(data_type.simpleString())
    if isinstance(data_type, TimestampType):
        seconds = _cast_if_bigint(value)
        from_epoch = when(
            seconds.between(_FIRST_SECOND, _LAST_SECOND), timestamp_seconds(seconds)
        )
        return coalesce(from_epoch, parse_iso_timestamp(cast_strict(value, data_type)))
    return cast_strict(value, data_type)


def _is_number(value: Column) -> Column:
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def _cast_if_bigint(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
