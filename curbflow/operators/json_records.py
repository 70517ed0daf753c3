"""Parse JSON strings into records with a flat schema, on batch or streaming DataFrames.

Spark's typed parser is fast, but it coerces any value in a string field to a string, and its partial result for a
malformed record depends on where the error occurs. Variants preserve every value's type but are much more expensive.
Every row therefore goes through the typed parser, and only the few ambiguous ones fall back to variant parsing.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    explode,
    from_json,
    is_variant_null,
    lit,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from curbflow.functions.json_values import (
    parse_iso_timestamp,
    cast_lenient,
    cast_strict,
    written_type,
)

FIELD_STATES = ("unreadable", "missing", "null", "mistyped", "ok")

# The field in which the parser stores the raw text of a record it could not fully parse.
_CORRUPT_RECORD_COLUMN = "_faulty_text"

# Matches strings that the typed parser may have coerced from an array, object, boolean or number.
_MAYBE_NON_STRING_PATTERN = (
    r'^(?:[\[{"]|(?:true|false|-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?)\z)'
)


def with_json_value(df: DataFrame, column: str) -> DataFrame:
    """Add a `json` variant column with the leading standard JSON value of each string, or null if there is none."""
    return _with_parsed_column(df, try_parse_json(column), "json")


def with_strict_record(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Add a `record` struct cast with `cast_strict`; null unless the input starts with a standard JSON object."""

    def from_variants(variants: Column) -> Column:
        return _build_struct(
            schema, lambda field: cast_strict(variants[field.name], field.dataType)
        )

    typed = F.col("typed").dropFields(_CORRUPT_RECORD_COLUMN)
    return _with_fallback_parse(
        df,
        column,
        schema,
        typed,
        _parse_as_variants(column, schema, from_variants),
        "record",
    )


def with_lenient_record(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Add a `record` struct cast with `cast_lenient`; null unless the input starts with a JSON object.

    Single quotes and unquoted NaN are accepted.
    """
    typed = F.col("typed")
    raw_strings = from_json(column, _build_parse_schema(schema, lambda _: StringType()))

    def from_typed(field: StructField) -> Column:
        return (
            parse_iso_timestamp(typed[field.name])
            if field.dataType == TimestampType()
            else typed[field.name]
        )

    def from_variants(variants: Column) -> Column:
        return _build_struct(
            schema,
            lambda field: cast_lenient(
                variants[field.name], field.dataType, raw_strings[field.name]
            ),
        )

    fallback = _parse_as_variants(column, schema, from_variants, lenient=True)
    return _with_fallback_parse(
        df, column, schema, _build_struct(schema, from_typed), fallback, "record"
    )


def with_field_states(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Add a `states` array with each field's state under strict parsing, as an index into `FIELD_STATES`."""
    unreadable, missing, null, mistyped, ok = map(lit, range(len(FIELD_STATES)))

    def from_variants(variants: Column) -> Column:
        return array(
            [
                when(variants[field.name].isNull(), missing)
                .when(is_variant_null(variants[field.name]), null)
                .when(
                    cast_strict(variants[field.name], field.dataType).isNull(), mistyped
                )
                .otherwise(ok)
                for field in schema
            ]
        )

    fallback = coalesce(
        _parse_as_variants(column, schema, from_variants),
        array_repeat(unreadable, len(schema)),
    )
    # The typed parser does not distinguish a missing field from an explicit null.
    all_non_null = reduce(
        operator.and_, (F.col("typed")[field.name].isNotNull() for field in schema)
    )
    fast_path = when(all_non_null, array_repeat(ok, len(schema))).otherwise(fallback)
    return _with_fallback_parse(df, column, schema, fast_path, fallback, "states")


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, so predicate pushdown cannot inline it into downstream filters."""
    return (
        df.withColumn("_costly", expr)
        .withColumn(output_col, explode(array("_costly")))
        .drop("_costly")
    )


def _with_fallback_parse(
    df: DataFrame,
    column: str,
    schema: StructType,
    fast_path: Column,
    fallback: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` from `fast_path` where the typed parse is unambiguous, and from `fallback` otherwise.

    `fast_path` is an expression over the temporary `typed` struct column.
    """
    typed = F.col("typed")
    string_cols = [
        typed[field.name]
        for field in schema
        if written_type(field.dataType) == StringType()
    ]
    ambiguity_checks = [
        typed.isNull(),
        typed[_CORRUPT_RECORD_COLUMN].isNotNull(),
        *(col.rlike(_MAYBE_NON_STRING_PATTERN) for col in string_cols),
    ]
    parsed_df = df.withColumn(
        "typed",
        _parse_json_column(
            column, _build_parse_schema(schema, written_type), lenient=False
        ),
    )
    return _with_parsed_column(
        parsed_df,
        when(reduce(operator.or_, ambiguity_checks), fallback).otherwise(fast_path),
        output_col,
    ).drop("typed")


def _with_parsed_column(df: DataFrame, parsed: Column, output_col: str) -> DataFrame:
    """Add a column parsed from JSON behind a pushdown barrier.

    Spark has no per-expression option to keep the last value of a duplicate key, so this is enabled
    in the session config. The setting is not restored because the DataFrame is evaluated lazily.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    return with_pushdown_barrier(df, output_col, parsed)


def _parse_as_variants(
    column: str,
    schema: StructType,
    convert: Callable[[Column], Column],
    *,
    lenient: bool = False,
) -> Column:
    """Apply `convert` to a struct of the fields as variants; null unless the input starts with a complete object.

    The struct is bound to a `transform` lambda variable, so it is parsed once, and only for rows on this branch.
    """
    parsed = array(
        _parse_json_column(
            column, _build_parse_schema(schema, lambda _: VariantType()), lenient
        )
    )
    return transform(
        parsed,
        lambda variants: when(
            variants.isNotNull() & variants[_CORRUPT_RECORD_COLUMN].isNull(),
            convert(variants),
        ),
    )[0]


def _parse_json_column(column: str, layout: StructType, lenient: bool) -> Column:
    options = {
        "allowSingleQuotes": lenient,
        "allowNonNumericNumbers": lenient,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return from_json(column, layout.add(_CORRUPT_RECORD_COLUMN, StringType()), options)


def _build_parse_schema(
    schema: StructType, map_type: Callable[[DataType], DataType]
) -> StructType:
    return StructType(
        [StructField(field.name, map_type(field.dataType)) for field in schema]
    )


def _build_struct(
    schema: StructType, build_field: Callable[[StructField], Column]
) -> Column:
    return struct([build_field(field).alias(field.name) for field in schema])
