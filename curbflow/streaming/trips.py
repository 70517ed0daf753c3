"""Streaming job that matches pickups with dropoffs to build completed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbflow.operators.trips import build_trips
from curbflow.sinks import Sink
from curbflow.streaming.control import Trigger, default_to_rocksdb, start


def start_completed_trips(
    reports: DataFrame, sink: Sink, checkpoint: str, *, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert each trip by `ride_id` once both its pickup and dropoff have arrived, regardless of order or lateness.

    An earlier pickup or a later dropoff replaces the existing row.
    """
    with default_to_rocksdb(reports.sparkSession):
        return start(
            sink.writer(build_trips(reports).drop("pickup_id", "completed_at")),
            checkpoint,
            trigger,
            "update",
        )
