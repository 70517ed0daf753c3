"""Tests that the ingestion and cleaning jobs neither lose nor duplicate records across restarts."""

import pytest
from curbflow.schemas import STORED_REPORT_SCHEMA
from curbflow.sinks import Changelog, KeyedTable
from curbflow.streaming.trips import start_completed_trips
from tests.support import FileSource, at, frame, record, report, collect_tuples

DEFAULT_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def test_trip_is_inserted_when_complete_and_updated_by_later_reports(spark, tmp_path):
    source = FileSource(spark, tmp_path, STORED_REPORT_SCHEMA)
    table = KeyedTable(source.output, ["ride_id"])

    def run_batch(*events):
        source.run(
            [report(event=event, ride_status=status) for status, event in events],
            start_completed_trips,
            table,
        )
        return collect_tuples(table.read(spark), "pickup_ts", "dropoff_ts")

    assert run_batch(("dropoff", 50), ("pickup", 50)) == []
    assert run_batch(("pickup", 20)) == [(at(20), at(50))]
    assert run_batch(("pickup", 10), ("dropoff", 90), ("dropoff", 70)) == [
        (at(10), at(90))
    ]


class CapturingAggregator(Changelog):
    """Changelog sink that captures a job's rows before aggregation."""

    def batch_writer(self, stream, finalize):
        return self.writer(stream)
