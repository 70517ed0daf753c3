"""Executor-side logic for maintaining ride sessions in Spark's keyed state.

Before the shuffle, reports are pre-aggregated into *spans*, one per ride and arrival second, which limits skew from
ride IDs shared by many meters. Rides are hashed into buckets, and each bucket stores its open sessions in one state
entry with one timer. Python is therefore called once per bucket with new reports or expiring sessions, regardless of
the number of rides, and no other bucket is read or written.

A task holds one chunk of reports, or one bucket's spans for the micro-batch, as Arrow columns. Only the bucket's open
sessions and small chunks of input and output rows are materialized as Python objects.
"""

from __future__ import annotations

import pickle
import sys
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import merge
from itertools import batched, groupby, repeat
from operator import add, itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Emit modes for a batch: every intermediate session state, each changed ride's latest state, or all open sessions.
HISTORY = "history"
CHANGES = "changes"
OPEN = "open"

STATE_SCHEMA = "sessions binary"

# Rows aggregated per chunk. Sorting makes several copies, and the Python worker retains that memory.
_MERGE_CHUNK_ROWS = 30_000

# Chunk size for converting spans to Python objects and for emitting sessions.
_CONVERSION_CHUNK_ROWS = 2_000

# Tuple layout shared by spans and sessions: first and last arrival in microseconds, the first arrival second with
# its minimum event time, the maximum event time, the top-ranked report and the sums.
Span = tuple[int, int, tuple[int, int], int, tuple, tuple]

# (ride_id, expired, session)
Change = tuple[str, bool, Span]


@dataclass(frozen=True)
class SessionState:
    """Aggregates sessions, keeping the `carried` columns of the first report by `ranked` and totaling `summed`."""

    ranked: Sequence[str]
    carried: Sequence[str]
    summed: Sequence[str]
    emits: str
    timeout_micros: int
    grace_micros: int

    @property
    def published(self) -> list[str]:
        """The span columns included in the session output, preceding `expired` and `now`."""
        time_cols = "first_arrival", "last_arrival", "start_ms", "end_ms"
        return ["ride_id", *time_cols, self.ranked[0], *self.carried, *self.summed]

    def fold(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate a task's reports into spans. A final span with a null ride ID holds the latest arrival."""
        max_arrivals = []
        for reports in _coalesce_batches(batches):
            max_arrivals.append(pc.max(reports["last_arrival"]).as_py())
            yield from self._folded(reports).to_batches()
        if max_arrivals:
            heartbeat_rows = [
                {"last_arrival": pc.max(pa.array(max_arrivals, pa.int64())).as_py()}
            ]
            yield pa.RecordBatch.from_pylist(heartbeat_rows, reports.schema)

    def advance(
        self, pdfs: Iterable[pd.DataFrame], state: GroupState, schema: pa.Schema
    ) -> Iterator[pd.DataFrame]:
        """Merge a batch's spans, which match `schema`, into a bucket's sessions, and expire inactive sessions."""
        sessions: dict[str, Span] = pickle.loads(state.get[0]) if state.exists else {}
        spans, max_arrival = self._gathered(() if state.hasTimedOut else pdfs, schema)
        now = max(
            state.getCurrentWatermarkMs() * 1_000, max_arrival - self.grace_micros
        )

        initial_session_count = len(sessions)
        changes = self._changes(spans, sessions, now)
        if self.emits == OPEN:
            deque(changes, maxlen=0)
            changes = (
                (ride_id, False, session) for ride_id, session in sessions.items()
            )
        for chunk in batched(changes, _CONVERSION_CHUNK_ROWS):
            rows = [
                (
                    ride_id,
                    first,
                    last,
                    start[1],
                    end_ms,
                    report[0],
                    *report[len(self.ranked) :],
                    *sums,
                    expired,
                    now,
                )
                for ride_id, expired, (
                    first,
                    last,
                    start,
                    end_ms,
                    report,
                    sums,
                ) in chunk
            ]
            yield pd.DataFrame(
                rows, columns=[*self.published, "expired", "now"], dtype=object
            )

        if not sessions:
            state.remove()
        elif spans or len(sessions) < initial_session_count:
            state.update((pickle.dumps(sessions, protocol=5),))
        if sessions and self.emits != OPEN:
            next_expiry_micros = (
                min(session[1] for session in sessions.values()) + self.timeout_micros
            )
            state.setTimeoutTimestamp(max(next_expiry_micros // 1_000, 1))

    def _folded(self, reports: pa.Table) -> pa.Table:
        """Aggregate reports or partial spans into one span per ride and second, grouped by ride in time order."""
        reports = reports.filter(pc.is_valid(reports["ride_id"])).combine_chunks()
        ride_codes = reports["ride_id"].combine_chunks().dictionary_encode().indices
        sort_keys = [
            (name, "ascending")
            for name in ("ride", "second", *self.ranked, *self.carried)
        ]
        sorted_table = reports.append_column("ride", ride_codes).sort_by(sort_keys)
        rides = sorted_table["ride"].to_numpy()
        seconds = sorted_table["second"].to_numpy()
        group_starts = np.flatnonzero(
            np.diff(rides, prepend=-1) | np.diff(seconds, prepend=0)
        )
        reducers = dict.fromkeys(("first_arrival", "start_ms"), np.minimum)
        reducers |= dict.fromkeys(
            ("last_arrival", "end_ms"), np.maximum
        ) | dict.fromkeys(self.summed, np.add)
        reduced = {
            name: reducer.reduceat(sorted_table[name].to_numpy(), group_starts)
            for name, reducer in reducers.items()
        }
        first_rows = sorted_table.take(group_starts)
        return pa.table(
            [reduced.get(name, first_rows[name]) for name in reports.column_names],
            schema=reports.schema,
        )

    def _gathered(
        self, pdfs: Iterable[pd.DataFrame], schema: pa.Schema
    ) -> tuple[list[pa.RecordBatch], int]:
        """Merge all tasks' partial spans into one per ride and second, and return them with the latest arrival time.

        A shared ride ID produces many spans for the same seconds, so the buffer is compacted whenever it doubles.
        """
        buffer = []
        pending_rows = 0
        merged_rows = 0
        max_arrival = 0
        for pdf in pdfs:
            if pending_rows >= max(merged_rows, _MERGE_CHUNK_ROWS):
                buffer = [self._folded(pa.concat_tables(buffer))]
                pending_rows, merged_rows = 0, buffer[0].num_rows
            buffer.append(
                pa.table([pdf[name].to_numpy() for name in schema.names], schema=schema)
            )
            pending_rows += len(pdf)
            max_arrival = max(max_arrival, int(pdf["last_arrival"].max()))
        return (
            self._folded(pa.concat_tables(buffer)).to_batches(_CONVERSION_CHUNK_ROWS)
            if buffer
            else []
        ), max_arrival

    def _spans(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Span]]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in batch.column_names
            }

            def zip_cols(*names: str) -> Iterator[tuple]:
                return zip(*(columns[name] for name in names)) if names else repeat(())

            times = (
                columns["first_arrival"],
                columns["last_arrival"],
                zip_cols("second", "start_ms"),
                columns["end_ms"],
            )
            yield from zip(
                columns["ride_id"],
                zip(
                    *times,
                    zip_cols(*self.ranked, *self.carried),
                    zip_cols(*self.summed),
                ),
            )

    def _changes(
        self, spans: Iterable[pa.RecordBatch], sessions: dict[str, Span], now: int
    ) -> Iterator[Change]:
        """Advance `sessions` to `now` one ride at a time, so that expired sessions are evicted immediately."""
        for ride_id, ride_spans in groupby(self._spans(spans), itemgetter(0)):
            history = self._followed(
                ride_id, map(itemgetter(1), ride_spans), sessions, now
            )
            yield from deque(history, maxlen=1) if self.emits == CHANGES else history
        for ride_id in [
            ride_id
            for ride_id, session in sessions.items()
            if now - session[1] > self.timeout_micros
        ]:
            yield ride_id, True, sessions.pop(ride_id)

    def _followed(
        self, ride_id: str, spans: Iterable[Span], sessions: dict[str, Span], now: int
    ) -> Iterator[Change]:
        """Yield the ride's session after each new span, and again as expired whenever a gap exceeds the timeout."""
        stored_session = sessions.pop(ride_id, None)
        session = None
        for span in (
            merge([stored_session], spans, key=itemgetter(0))
            if stored_session
            else spans
        ):
            if session and span[0] - session[1] > self.timeout_micros:
                yield ride_id, True, session
                session = None
            session = _merged(session, span) if session else span
            if span is not stored_session:
                yield ride_id, False, session
        if now - session[1] > self.timeout_micros:
            yield ride_id, True, session
        else:
            sessions[ride_id] = session


def _merged(left: Span, right: Span) -> Span:
    return (
        min(left[0], right[0]),
        max(left[1], right[1]),
        min(left[2], right[2]),
        max(left[3], right[3]),
        min(left[4], right[4]),
        tuple(map(add, left[5], right[5])),
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _MERGE_CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
