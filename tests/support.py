"""Test helpers for building synthetic rows and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from curbflow.schemas import (
    STORED_REPORT_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    UPLOADED_LINE_SCHEMA,
)
from curbflow.streaming.control import AVAILABLE_NOW, await_all

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000

_id_counter = count(1)


def at(seconds):
    """Return the timestamp `seconds` after `START`, or None if `seconds` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def report(ride_id="a", event=0, arrival=None, **values):
    """Build a stored report row. Times are seconds after `START`; arrival time defaults to event time."""
    defaults = {
        "report_id": next(_id_counter),
        "point_idx": 0,
        "latitude": 40.7512,
        "longitude": -73.9871,
    }
    defaults |= {"meter_increment": 1.0, "ride_status": "enroute"}
    timestamps = {
        "event_ts": at(event),
        "arrival_ts": at(event if arrival is None else arrival),
    }
    return {**defaults, "ride_id": ride_id, **timestamps, **values}


def message(ride_id="a", event=0, **values):
    """Build the JSON payload of a valid report."""
    defaults = {
        "point_idx": 0,
        "latitude": 40.7512,
        "longitude": -73.9871,
        "meter_increment": 1.0,
    }
    payload = {
        "ride_id": ride_id,
        **defaults,
        "timestamp": at(event).isoformat(),
        "ride_status": "enroute",
        **values,
    }
    return json.dumps(payload, separators=(",", ":"))


def record(payload, arrival=0, **values):
    """Build a topic record from a string or bytes payload."""
    payload_bytes = payload.encode() if isinstance(payload, str) else payload
    defaults = {
        "msg_offset": next(_id_counter),
        "partition_id": 0,
        "topic": "rides",
        "timestamp_type": 1,
    }
    return {**defaults, "payload": payload_bytes, "arrival_ts": at(arrival), **values}


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, rows, schema=STORED_REPORT_SCHEMA):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(folder, reports=(), records=(), lines=()):
    """Write the input tables to `folder` as Parquet and return its path."""
    Path(folder).mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(reports, STORED_REPORT_SCHEMA), f"{folder}/ride_reports.parquet"
    )
    pq.write_table(
        to_arrow_table(records, TOPIC_RECORD_SCHEMA), f"{folder}/ride_topic.parquet"
    )
    pq.write_table(
        to_arrow_table(lines, UPLOADED_LINE_SCHEMA), f"{folder}/report_lines.parquet"
    )
    return str(folder)


class FileSource:
    """A file-based streaming source, with checkpoint and output paths for the job under test."""

    def __init__(self, spark, folder, schema=TOPIC_RECORD_SCHEMA):
        self.path, self.checkpoint, self.output = (
            f"{folder}/{name}" for name in ("feed", "checkpoint", "output")
        )
        Path(self.path).mkdir(parents=True)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def add(self, rows):
        filename = f"{next(_id_counter)}.parquet"
        pq.write_table(to_arrow_table(rows, self.schema), f"{self.path}/.{filename}")
        Path(f"{self.path}/.{filename}").rename(f"{self.path}/{filename}")

    def run(self, rows, start_job, *sinks, **options):
        """Append rows, run the job from its checkpoint over all available data, and return its query or queries."""
        self.add(rows)
        queries = start_job(
            self.stream, *sinks, self.checkpoint, trigger=AVAILABLE_NOW, **options
        )
        await_all(queries if isinstance(queries, list) else [queries])
        return queries


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return _cast_to_utc(df.toArrow()).to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns or SQL expressions as sorted tuples. Defaults to all columns."""
    return _sorted(collect_dicts(df.selectExpr(*columns) if columns else df))


def fetch_sql_table(statement, data_dir):
    with duckdb.connect() as connection:
        for name in ("ride_topic", "ride_reports", "report_lines"):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return _cast_to_utc(connection.sql(statement).to_arrow_table())


def fetch_sql_rows(statement, data_dir):
    return fetch_sql_table(statement, data_dir).to_pylist()


def assert_equals_sql(df, statement, data_dir):
    """Assert that `df` has the same columns, types and rows as the DuckDB result, within floating-point tolerance."""
    actual = _cast_to_utc(df.toArrow())
    expected = fetch_sql_table(statement, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted(actual.to_pylist()), _sorted(expected.to_pylist())
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-11, abs=1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _cast_to_utc(table):
    types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sorted(rows):
    """Return rows as sorted tuples. NaNs are normalized to one object so tuples containing them can compare equal."""

    def sort_key(value):
        return (0, 0) if value is None else (2, 0) if value is math.nan else (1, value)

    def normalize_nan(value):
        return math.nan if isinstance(value, float) and math.isnan(value) else value

    return sorted(
        (tuple(map(normalize_nan, row.values())) for row in rows),
        key=lambda row: tuple(map(sort_key, row)),
    )
