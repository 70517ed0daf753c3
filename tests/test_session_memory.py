"""Tests for per-task memory usage during session tracking. All ride data is synthetic."""

import tracemalloc
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa

from curbflow.functions.clock import MICROS_PER_SECOND
from curbflow.streaming.session_state import CHANGES, HISTORY, SessionState

MEGABYTE = 1 << 20
TRACKER = SessionState(["rank"], [], [], HISTORY, 45 * MICROS_PER_SECOND, 0)


class FakeGroupState:
    """In-memory test double for Spark's `GroupState`."""

    hasTimedOut, get = False, None

    @property
    def exists(self):
        return self.get is not None

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, timestamp_ms):
        self.due = timestamp_ms


def reports(ride_ids, seconds):
    """Build an Arrow table with one report per ride per second."""
    ride_id, second = (axis.ravel() for axis in np.meshgrid(ride_ids, seconds))
    time_cols = dict.fromkeys(
        ("first_arrival", "last_arrival"), second * MICROS_PER_SECOND
    )
    time_cols |= dict.fromkeys(("start_ms", "end_ms"), second * 1_000)
    return pa.table(
        {
            "ride_id": pa.array(ride_id).cast(pa.string()),
            "second": second,
            **time_cols,
            "rank": -second,
        }
    )


def advance_tracker(tracker, spans, group_state):
    pdf_iter = (batch.to_pandas() for batch in spans.to_batches(5_000))
    return tracker.advance(pdf_iter, group_state, spans.schema)


def measure_counts_and_peak_memory(pdf_iter, *columns):
    """Consume `pdf_iter` and return row counts grouped by `columns` and peak Python memory usage in bytes."""
    tracemalloc.start()
    try:
        counts = Counter(
            row for pdf in pdf_iter for row in zip(*(pdf[name] for name in columns))
        )
        return counts, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_preaggregation_memory_does_not_grow_with_input_size():
    def measure_peak_bytes(seconds):
        batches = (
            reports(range(1_000), [second]).to_batches()[0] for second in range(seconds)
        )
        baseline = pa.total_allocated_bytes()
        row_counts, allocated_bytes = zip(
            *(
                (spans.num_rows, pa.total_allocated_bytes() - baseline)
                for spans in TRACKER.fold(batches)
            )
        )
        assert sum(row_counts) == 1_000 * seconds + 1
        return max(allocated_bytes)

    assert measure_peak_bytes(600) < 1.5 * measure_peak_bytes(60)


def test_large_batch_is_emitted_without_buffering_history():
    counts, peak_bytes = measure_counts_and_peak_memory(
        advance_tracker(TRACKER, reports(range(400), range(100)), FakeGroupState()),
        "end_ms",
        "expired",
    )
    assert counts == {(second * 1_000, False): 400 for second in range(100)}
    assert peak_bytes < 12 * MEGABYTE


def test_skewed_key_spans_from_multiple_tasks_are_emitted_once_per_second():
    spans = pa.concat_tables([reports([0], range(1_000))] * 100)
    counts, _ = measure_counts_and_peak_memory(
        advance_tracker(TRACKER, spans, FakeGroupState()), "start_ms", "end_ms"
    )
    assert counts == {(0, second * 1_000): 1 for second in range(1_000)}


def test_backlog_after_restart_resumes_and_expires_sessions_with_bounded_memory():
    saved_state = FakeGroupState()
    restored_state = FakeGroupState()
    list(advance_tracker(TRACKER, reports(range(500), [0]), saved_state))
    restored_state.update(saved_state.get)
    counts, peak_bytes = measure_counts_and_peak_memory(
        advance_tracker(TRACKER, reports(range(400), range(1, 101)), restored_state),
        "start_ms",
        "expired",
    )
    assert counts == {(0, False): 40_000, (0, True): 100}
    assert restored_state.due == 145_000
    assert peak_bytes < 12 * MEGABYTE


def test_running_fare_totals_are_exact_with_bounded_memory():
    tracker = SessionState(["rank"], [], ["total"], CHANGES, 45 * MICROS_PER_SECOND, 0)
    fare_increments = pa.repeat(pa.scalar(Decimal("0.1"), pa.decimal128(38, 9)), 40_000)
    spans = reports(range(400), range(100)).append_column("total", fare_increments)
    counts, peak_bytes = measure_counts_and_peak_memory(
        advance_tracker(tracker, spans, FakeGroupState()), "end_ms", "total", "expired"
    )
    assert counts == {(99_000, Decimal(10), False): 400}
    assert peak_bytes < 12 * MEGABYTE
