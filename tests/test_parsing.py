"""Tests for strict and lenient parsing of individual payloads. The malformed payloads are synthetic."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from curbflow.operators import parsing, profiling
from curbflow.schemas import REPORT_COLUMNS, TOPIC_RECORD_SCHEMA, UPLOADED_LINE_SCHEMA
from tests.support import at, frame, message, record, collect_dicts, collect_tuples

VALID_MESSAGE = message(event=5)
VALID_FIELDS = dict(
    zip(REPORT_COLUMNS, ["a", 0, 40.7512, -73.9871, 1.0, at(5), "enroute"])
)
NULL_FIELDS = dict.fromkeys(REPORT_COLUMNS)
ALL_FIELDS = (
    "ride_id,point_idx,latitude,longitude,meter_increment,timestamp,ride_status"
)


def with_extra_member(member):
    """Return the valid message with a JSON member appended, which overrides any field with the same key."""
    return f"{VALID_MESSAGE[:-1]},{member}}}"


# Case name -> (payload, strict rejection reason or failing fields, overrides to VALID_FIELDS under lenient parsing).
CASES = {
    "valid": (VALID_MESSAGE, None, {}),
    "extra field": (with_extra_member('"trace":{"a":1,"a":[2]}'), None, {}),
    "text after the object": (VALID_MESSAGE + " ack", None, {}),
    "line breaks": (VALID_MESSAGE.replace(",", ",\r\n"), None, {}),
    "repeated field": (with_extra_member('"latitude":41'), None, {"latitude": 41.0}),
    "repeated field, mistyped last": (
        with_extra_member('"latitude":"41"'),
        "latitude",
        {"latitude": None},
    ),
    "repeated field, mistyped first": (
        '{"latitude":"x",' + VALID_MESSAGE[1:],
        None,
        {},
    ),
    "exponent": (
        with_extra_member('"meter_increment":1e-07'),
        None,
        {"meter_increment": 1e-7},
    ),
    "empty id": (with_extra_member('"ride_id":""'), None, {"ride_id": ""}),
    "escapes": (with_extra_member(r'"ride_id":" é\"\n"'), None, {"ride_id": ' é"\n'}),
    "index with a zero fraction": (
        with_extra_member('"point_idx":10.0'),
        None,
        {"point_idx": None},
    ),
    "index with an exponent": (
        with_extra_member('"point_idx":1e1'),
        None,
        {"point_idx": None},
    ),
    "fractional index": (
        with_extra_member('"point_idx":1.5'),
        "point_idx",
        {"point_idx": None},
    ),
    "least index": (
        with_extra_member('"point_idx":-2147483648'),
        None,
        {"point_idx": -(2**31)},
    ),
    "index beyond 32 bits": (
        with_extra_member('"point_idx":2147483648'),
        "point_idx",
        {"point_idx": None},
    ),
    "numeric id": (with_extra_member('"ride_id":7'), "ride_id", {"ride_id": "7"}),
    "id that looks like a number": (
        with_extra_member('"ride_id":"-7.5e3"'),
        None,
        {"ride_id": "-7.5e3"},
    ),
    "id that looks like an object": (
        with_extra_member('"ride_id":"{}"'),
        None,
        {"ride_id": "{}"},
    ),
    "status that looks like a boolean": (
        with_extra_member('"ride_status":"true"'),
        None,
        {"ride_status": "true"},
    ),
    "array status": (
        with_extra_member('"ride_status":["pickup"]'),
        "ride_status",
        {"ride_status": None},
    ),
    "empty string for a number": (
        with_extra_member('"latitude":""'),
        "latitude",
        {"latitude": None},
    ),
    "mistyped and cut off": (
        with_extra_member('"latitude":"41"')[:-1],
        "not_json",
        NULL_FIELDS,
    ),
    "fractional status": (
        with_extra_member('"ride_status":1.0'),
        "ride_status",
        {"ride_status": "1.0"},
    ),
    "boolean id": (with_extra_member('"ride_id":true'), "ride_id", {"ride_id": None}),
    "object id": (
        with_extra_member('"ride_id":{"a":1,"a":2}'),
        "ride_id",
        {"ride_id": None},
    ),
    "boolean number": (
        with_extra_member('"longitude":true'),
        "longitude",
        {"longitude": None},
    ),
    "quoted NaN": (
        with_extra_member('"latitude":"NaN"'),
        "latitude",
        {"latitude": None},
    ),
    "two nulls": (
        with_extra_member('"ride_status":null,"ride_id":null'),
        "ride_id,ride_status",
        {"ride_id": None, "ride_status": None},
    ),
    "name in another case": (
        VALID_MESSAGE.replace("longitude", "Longitude"),
        "longitude",
        {"longitude": None},
    ),
    "unreadable time": (
        with_extra_member('"timestamp":"soon"'),
        None,
        {"event_ts": None},
    ),
    "epoch seconds": (
        with_extra_member('"timestamp":1704067207'),
        "timestamp",
        {"event_ts": at(7)},
    ),
    "fractional epoch seconds": (
        with_extra_member('"timestamp":1704067207.5'),
        "timestamp",
        {"event_ts": None},
    ),
    "overflowing epoch seconds": (
        with_extra_member('"timestamp":99999999999999999'),
        "timestamp",
        {"event_ts": None},
    ),
    "empty object": ("{}", ALL_FIELDS, NULL_FIELDS),
    "single quotes": (VALID_MESSAGE.replace('"', "'"), "not_json", {}),
    "bare NaN": (
        with_extra_member('"latitude":NaN'),
        "not_json",
        {"latitude": pytest.approx(math.nan, nan_ok=True)},
    ),
    "no payload": (None, "no_payload", NULL_FIELDS),
    "empty": ("", "not_json", NULL_FIELDS),
    "blank": (" \n", "not_json", NULL_FIELDS),
    "cut off": (VALID_MESSAGE[:-1], "not_json", NULL_FIELDS),
    "broken inside": (
        with_extra_member('"ride_id":[1,,2],"point_idx":1'),
        "not_json",
        NULL_FIELDS,
    ),
    "trailing comma": (with_extra_member(""), "not_json", NULL_FIELDS),
    "not UTF-8": (
        VALID_MESSAGE.encode().replace(b"enroute", b"en\xffroute"),
        "not_json",
        NULL_FIELDS,
    ),
    "prose that starts with a number": ("404 not found", "not_json", NULL_FIELDS),
    "two numbers": ("1 , 2", "not_json", NULL_FIELDS),
    "number": (" 42 ", "not_object", NULL_FIELDS),
    "string": ('"ping"', "not_object", NULL_FIELDS),
    "JSON null": ("null", "not_object", NULL_FIELDS),
    "array": (f"[{VALID_MESSAGE}]", "not_object", NULL_FIELDS),
}

TIMESTAMP_CASES = {
    "2023-12-31T19:00:05.12345-05:00": at(5.12345),
    "2024-01-01T00:00:05Z": at(5),
    "2024-01-01T00:00:05": at(5),
    "2024-01-01 00:00:05,5": at(5.5),
    "2024-01-01T00:01Z": at(60),
    "2024-01-01T01:00:05+01": at(5),
    "20240101T053005+0530": at(5),
    "2024-01-01T00:00:05.123456999Z": at(5.123456),
    "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    **dict.fromkeys(
        [
            "",
            "2024",
            "2024-01-01",
            "00:00:05",
            "now",
            "2024-02-30T00:00:00Z",
            "2024-01-01T00:00:05Z\n",
        ]
    ),
}


@pytest.fixture(scope="module")
def read(spark):
    """Return the parsed rows for all cases, keyed by operator and then by case name."""
    records = frame(
        spark,
        [record(payload, topic=name) for name, (payload, *_) in CASES.items()],
        TOPIC_RECORD_SCHEMA,
    )
    operators = parsing.valid_reports, parsing.lenient_reports, parsing.rejected_records
    return {
        operator: {row["topic"]: row for row in collect_dicts(operator(records))}
        for operator in operators
    }


@pytest.mark.parametrize("name", CASES)
def test_payload_is_valid_or_rejected_with_expected_reason(read, name):
    rejected = read[parsing.rejected_records].get(name)
    assert (rejected and (rejected["bad_fields"] or rejected["reason"])) == CASES[name][
        1
    ]
    assert (name in read[parsing.valid_reports]) == (rejected is None)


@pytest.mark.parametrize("name", CASES)
def test_lenient_parsing_keeps_parseable_fields(read, name):
    row = read[parsing.lenient_reports][name]
    assert {column: row[column] for column in REPORT_COLUMNS} == VALID_FIELDS | CASES[
        name
    ][2]


def test_strict_parsing_returns_expected_values(read):
    for name, row in read[parsing.valid_reports].items():
        strict_overrides = {"point_idx": 10} if name.startswith("index with") else {}
        assert {
            column: row[column] for column in REPORT_COLUMNS
        } == VALID_FIELDS | CASES[name][2] | strict_overrides


def test_rejected_records_preserve_raw_payload(read):
    assert (
        read[parsing.rejected_records]["not UTF-8"]["payload"] == CASES["not UTF-8"][0]
    )


def test_only_iso_timestamps_with_date_and_time_are_parsed(spark):
    records = frame(
        spark,
        [record(message(ride_id=text, timestamp=text)) for text in TIMESTAMP_CASES],
        TOPIC_RECORD_SCHEMA,
    )
    assert (
        dict(collect_tuples(parsing.valid_reports(records), "ride_id", "event_ts"))
        == TIMESTAMP_CASES
    )


def test_invalid_optional_fields_do_not_reject_record(spark):
    payloads = [
        message("a", meter_reading=2, passenger_count=3.0),
        message("b", meter_reading="2", passenger_count=1.5),
    ]
    reports = parsing.valid_reports(
        frame(spark, map(record, payloads), TOPIC_RECORD_SCHEMA)
    )
    assert collect_tuples(reports, "ride_id", "meter_reading", "passenger_count") == [
        ("a", 2.0, 3),
        ("b", None, None),
    ]


def test_validation_supports_arbitrary_flat_schemas(spark):
    schema = (
        StructType()
        .add("odd.name`s", LongType(), nullable=False)
        .add("it's on", BooleanType())
    )
    texts = [
        '{"odd.name`s":3000000000,"it\'s on":true}',
        '{"odd.name`s":1,"it\'s on":1}',
        '{"odd.name`s":null}',
        "[",
    ]
    rows = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]
    lines = frame(spark, rows, UPLOADED_LINE_SCHEMA)
    parsed = parsing.parse_strict(lines, "line_text", schema).drop(
        *UPLOADED_LINE_SCHEMA.names
    )
    assert collect_tuples(parsed) == [(1, None), (3_000_000_000, True)]
    assert collect_tuples(
        profiling.profile_schema_conformance(lines.union(lines), schema)
    ) == [
        (1, "it's on", 1, 1, 0, 1, 1),
        (1, "odd.name`s", 1, 0, 1, 0, 2),
    ]


def test_nested_schemas_are_rejected(spark):
    nested_schema = StructType().add("a", ArrayType(StringType()))
    with pytest.raises(TypeError, match="flat"):
        parsing.parse_strict(
            frame(spark, [], UPLOADED_LINE_SCHEMA), "line_text", nested_schema
        )
