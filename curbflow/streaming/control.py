"""Helpers for starting, monitoring and stopping streaming queries."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbflow.session import session_settings

Trigger = Mapping[str, object] | None

AVAILABLE_NOW = {"availableNow": True}

_POLL_SECONDS = 0.05
# Name prefix for queries that are expected to drop late rows.
_EVENT_TIME_PREFIX = "on event time: "
_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class OutOfOrderRecordsError(RuntimeError):
    """Raised when an arrival-time job receives records for windows that have already closed."""


def every(seconds: int) -> Trigger:
    """Return a processing-time trigger with the given interval in seconds."""
    return {"processingTime": f"{seconds} seconds"}


def with_arrival_watermark(stream_df: DataFrame, grace: int) -> DataFrame:
    """Add a watermark on `arrival_ts`, so a window closes once any record arrives `grace` seconds after its end."""
    return stream_df.withWatermark("arrival_ts", f"{grace} seconds")


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint. In `update` mode, a row is re-emitted whenever it changes."""
    writer = writer.outputMode(output_mode).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_event_time_query(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start an update-mode query that is allowed to drop late rows."""
    return start(
        writer.queryName(_EVENT_TIME_PREFIX + checkpoint), checkpoint, trigger, "update"
    )


def default_to_rocksdb(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for queries started in the block unless a state store is configured. Meant for unbounded state."""
    return session_settings(
        spark,
        {} if spark.conf.get(_STATE_PROVIDER_SETTING, None) else _ROCKSDB_STATE_CONF,
    )


@contextmanager
def running(
    started: StreamingQuery | Sequence[StreamingQuery],
) -> Iterator[list[StreamingQuery]]:
    """Yield a job's queries as a list, and stop them all on exit."""
    queries = [started] if isinstance(started, StreamingQuery) else list(started)
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_all(started: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or unexpectedly drops records, stop the others and raise."""
    with running(started) as queries:
        all_terminated = False
        while not all_terminated:
            all_terminated = all([query.awaitTermination(1) for query in queries])
            _raise_on_dropped_records(queries)


def catch_up(queries: Sequence[StreamingQuery]) -> None:
    """Wait until the queries have processed all available input."""
    for query in queries:
        query.processAllAvailable()
        if not query.isActive:
            raise InterruptedError("a query was stopped before it had caught up")
    _raise_on_dropped_records(queries)


def await_idle(queries: Sequence[StreamingQuery]) -> None:
    """Wait until processing-time queries have consumed all available topic records."""
    for _ in _iter_idle_queries(queries, 0, batches=0):
        pass


def stop_when_idle(queries: Sequence[StreamingQuery], seconds: float) -> None:
    """Stop processing-time queries once the topic has been idle for `seconds` and all results due are published.

    This takes two extra batches, since a watermark takes effect one batch later. Each query is stopped as soon as
    its own last batch completes, which minimizes the chance of interrupting the next one.
    """
    with running(queries):
        for query in _iter_idle_queries(queries, seconds, batches=2):
            query.stop()


def _iter_idle_queries(
    queries: Sequence[StreamingQuery], seconds: float, batches: int
) -> Iterator[StreamingQuery]:
    monitors = [_IdleMonitor(query, seconds) for query in queries]
    while monitors:
        time.sleep(_POLL_SECONDS)
        for monitor in [monitor for monitor in monitors if monitor.has_run(batches)]:
            monitors.remove(monitor)
            yield monitor.query


def _raise_on_dropped_records(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        if (query.name or "").startswith(_EVENT_TIME_PREFIX):
            continue
        # Fetching progress as JSON takes one JVM call per batch instead of one per field.
        for batch in (
            json.loads(progress.json()) for progress in query._jsq.recentProgress()
        ):
            if any(
                operator["numRowsDroppedByWatermark"]
                for operator in batch["stateOperators"]
            ):
                raise OutOfOrderRecordsError(
                    f"batch {batch['batchId']} held records whose windows had closed, and they were not counted; "
                    "give the job more grace, or feed it in arrival order"
                )


class _IdleMonitor:
    """Tracks a query's completed batches to detect an idle topic. The topic must be the query's first source."""

    def __init__(self, query: StreamingQuery, seconds: float):
        self.query = query
        self._limit = timedelta(seconds=seconds)
        # Skip the in-flight batch, which may have polled the topic before the latest records arrived.
        self._seen = query.lastProgress.batchId + 1 if query.lastProgress else None
        self._idle_since: datetime | None = None
        self._batches_past_limit = 0

    def has_run(self, batches: int) -> bool:
        """Return whether the topic is idle and at least `batches` batches have completed past the idle timeout."""
        if not self.query.isActive:
            self.query.awaitTermination(1)
            raise InterruptedError("a query was stopped before the topic had gone idle")
        last_progress = self.query.lastProgress
        if last_progress and self._seen is None:
            self._seen = last_progress.batchId
        if last_progress and last_progress.batchId > self._seen:
            for batch in (
                self.query.recentProgress
                if last_progress.batchId > self._seen + 1
                else [last_progress]
            ):
                if batch.batchId > self._seen and "addBatch" in batch.durationMs:
                    self._note(
                        batch.batchId,
                        datetime.fromisoformat(batch.timestamp),
                        batch.sources[0].numInputRows,
                    )
        return self._idle_since is not None and self._batches_past_limit >= batches

    def _note(self, batch_id: int, started: datetime, num_input_rows: int) -> None:
        self._seen = batch_id
        if num_input_rows:
            self._idle_since, self._batches_past_limit = None, 0
        elif self._idle_since is None:
            self._idle_since = started
        elif started - self._idle_since > self._limit:
            self._batches_past_limit += 1
