"""Parse raw bytes into typed reports, in batch or streaming. These operators never fail on malformed input.

A schema is applied in one of two modes:

* strict: a text is valid if it is a standard JSON object in which every required field has the right
  JSON type. Nothing is coerced.
* lenient: every text produces a row. Single quotes and a bare NaN are accepted, and unparseable
  values become null.

In both modes, field names are case-sensitive, unknown fields and trailing text are ignored, and the last
value of a duplicate field is used.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, isnull, when
from pyspark.sql.types import StructType, TimestampType

from curbflow.functions.json_values import (
    is_json_document,
    parse_iso_timestamp,
    decode_utf8,
)
from curbflow.operators.json_records import (
    with_pushdown_barrier,
    with_json_value,
    with_lenient_record,
    with_strict_record,
)
from curbflow.schemas import (
    DOCUMENTED_REPORT_SCHEMA,
    REPORT_SCHEMA,
    STORED_REPORT_SCHEMA,
)


def decode_records(records: DataFrame) -> DataFrame:
    """Add `key_text` and `payload_text` to topic records; each is null unless its bytes are valid UTF-8."""
    return _with_payload_text(records.withColumn("key_text", decode_utf8("msg_key")))


def parse_json(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose text starts with a standard JSON value, and add it as the variant column `json`."""
    return with_json_value(df, column).filter("json IS NOT NULL")


def validate_strict(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Add a `valid` flag and a typed column for each field of a flat schema. Nullable fields are optional.

    Timestamp fields accept any string. An unparseable one produces a valid row with a null timestamp.
    """
    parsed = with_strict_record(df, column, schema)
    values = {field.name: parsed.record[field.name] for field in schema}
    not_null_checks = [
        values[field.name].isNotNull() for field in schema if not field.nullable
    ]
    values |= {
        field.name: parse_iso_timestamp(values[field.name])
        for field in schema
        if field.dataType == TimestampType()
    }
    return parsed.withColumns(
        {**values, "valid": reduce(operator.and_, not_null_checks, isnotnull("record"))}
    ).drop("record")


def parse_strict(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Keep the rows that pass strict validation, with a typed column for each field."""
    return validate_strict(df, column, schema).filter("valid").drop("valid")


def parse_lenient(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Add a typed column for each field to every row. A whole number in a time field is epoch seconds."""
    return (
        with_lenient_record(df, column, schema).select("*", "record.*").drop("record")
    )


def validate_reports(
    records: DataFrame, schema: StructType = REPORT_SCHEMA
) -> DataFrame:
    """Add the parsed report columns and a `valid` flag to every topic record.

    Arrival-time jobs start from these rows, because rejected records still advance their watermark.
    """
    return _rename_event_timestamp(
        validate_strict(_with_payload_text(records), "payload_text", schema)
    )


def valid_reports(records: DataFrame) -> DataFrame:
    """Return the topic records that pass strict validation, with both required and optional report columns."""
    return _filter_valid(validate_reports(records, DOCUMENTED_REPORT_SCHEMA))


def lenient_reports(records: DataFrame) -> DataFrame:
    """Parse every topic record leniently, leaving unparseable report fields null."""
    return _rename_event_timestamp(
        parse_lenient(_with_payload_text(records), "payload_text", REPORT_SCHEMA)
    )


def to_stored_reports(records: DataFrame) -> DataFrame:
    """Convert every topic record to `STORED_REPORT_SCHEMA` without validation, as input for stored-report analyses.

    `report_id` is derived from the partition and offset, so it is deterministic. It supports up to 65,536 partitions.
    """
    reports = _rename_event_timestamp(
        parse_lenient(
            _with_payload_text(records), "payload_text", DOCUMENTED_REPORT_SCHEMA
        )
    )
    return reports.withColumn(
        "report_id", expr("msg_offset * 65536 + partition_id")
    ).select(STORED_REPORT_SCHEMA.names)


def parse_log_reports_strict(lines: DataFrame) -> DataFrame:
    """Return the meter log lines that pass strict validation, with their parsed report columns."""
    return _filter_valid(
        _rename_event_timestamp(validate_strict(lines, "line_text", REPORT_SCHEMA))
    )


def parse_log_reports_lenient(lines: DataFrame) -> DataFrame:
    """Parse every meter log line leniently, leaving unparseable report fields null."""
    return _rename_event_timestamp(parse_lenient(lines, "line_text", REPORT_SCHEMA))


def filter_with_ride_id(reports: DataFrame) -> DataFrame:
    """Keep the reports with a non-null ride id. An empty string counts as an id."""
    return reports.filter("ride_id IS NOT NULL")


def rejected_records(
    records: DataFrame, schema: StructType = REPORT_SCHEMA
) -> DataFrame:
    """Return the original topic records that fail strict validation, with the `reason` and any `bad_fields`."""
    parsed = with_strict_record(_with_payload_text(records), "payload_text", schema)
    invalid_fields = [
        when(parsed.record[field.name].isNull(), field.name)
        for field in schema
        if not field.nullable
    ]
    reason = (
        when(isnull("payload"), "no_payload")
        .when(isnotnull("record"), "bad_fields")
        .when(is_json_document("payload_text"), "not_object")
        .otherwise("not_json")
    )
    return (
        parsed.withColumn("failing", concat_ws(",", *invalid_fields))
        .filter("record IS NULL OR failing != ''")
        .select(
            *records.columns,
            reason.alias("reason"),
            expr("if(record IS NULL, NULL, failing) AS bad_fields"),
        )
    )


def _with_payload_text(records: DataFrame) -> DataFrame:
    return records.withColumn("payload_text", decode_utf8("payload"))


def _filter_valid(validated: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        validated.filter("valid").drop("valid"), "event_ts", col("event_ts")
    )


def _rename_event_timestamp(parsed: DataFrame) -> DataFrame:
    return parsed.withColumnRenamed("timestamp", "event_ts")
