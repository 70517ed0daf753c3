"""Micro-batch tests for the session jobs. Each `FileSource.run` call restarts from the checkpoint."""

import pickle
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from curbflow.plans import sessions as plans
from curbflow.plans import sessions_sql
from curbflow.schemas import STORED_REPORT_SCHEMA
from curbflow.session import session_settings
from curbflow.sinks import Changelog, Folder, KeyedTable
from curbflow.sources.tables import replay_topic
from curbflow.sources.topic import with_processing_time
from curbflow.streaming.control import await_idle, every, running, stop_when_idle
from curbflow.streaming.session_state import HISTORY, SessionState
from curbflow.streaming.sessions import (
    get_final_sessions,
    start_active_rides,
    start_pickup_map,
    start_ride_sessions,
)
from tests.support import (
    START_MS,
    FileSource,
    assert_equals_sql,
    at,
    message,
    record,
    report,
    collect_dicts,
    fetch_sql_rows,
    collect_tuples,
)


def sent(arrival_sec, status, event_sec, latitude, ride_id="a"):
    return record(
        message(ride_id, event_sec, ride_status=status, latitude=latitude), arrival_sec
    )


def history(spark, changelog, ride_id="a"):
    """Return a ride's changelog rows in order, as (latitude, start, duration, expired) with times in seconds."""
    rows = collect_dicts(
        changelog.read(spark)
        .filter(f"sessionId = '{ride_id}'")
        .orderBy("batch_id", "emittedAt")
    )
    return [
        (
            row["latitude"],
            (row["startTimestamp"] - START_MS) / 1000,
            row["durationMs"] / 1000,
            row["expired"],
        )
        for row in rows
    ]


RIDE_LIFECYCLE_BATCHES = [
    [sent(0, "enroute", 20, 2), sent(0.5, "enroute", 10, 1)],
    [sent(5, "pickup", 0, 0), sent(10, "dropoff", 50, 3)],
    [sent(15, "pickup", 61, 5), sent(15, "pickup", 60, 4)],
    [record("not json", 61)],
    [sent(70, "enroute", 70, 6), record(message(timestamp="soon"), 71)],
]


@pytest.mark.parametrize(
    "batches",
    [RIDE_LIFECYCLE_BATCHES, [sum(RIDE_LIFECYCLE_BATCHES, [])]],
    ids=["restarted", "at once"],
)
def test_ride_session_lifecycle(spark, tmp_path, batches):
    source = FileSource(spark, tmp_path)
    changelog = Changelog(source.output)
    for batch in batches:
        source.run(batch, start_ride_sessions, changelog)
    assert history(spark, changelog) == [
        (
            1,
            10,
            10,
            False,
        ),  # Without a pickup, the position comes from the earliest report.
        (
            0,
            10,
            10,
            False,
        ),  # A late pickup updates the position but not the start time.
        (0, 10, 40, False),  # A dropoff does not end the session.
        (
            4,
            10,
            51,
            False,
        ),  # The earliest pickup in the latest arrival second takes precedence.
        (4, 10, 51, True),  # Even a malformed record advances the watermark.
        (6, 70, 0, False),  # The same ride ID opens a new session.
    ]


def test_splitting_a_second_across_batches_preserves_final_state(spark, tmp_path):
    source = FileSource(spark, tmp_path)
    changelog = Changelog(source.output)
    source.run([sent(0.1, "pickup", 20, 2)], start_ride_sessions, changelog)
    source.run(
        [sent(0.2, "pickup", 10, 1), sent(0.3, "pickup", 30, 3)],
        start_ride_sessions,
        changelog,
    )
    assert history(spark, changelog) == [(2, 20, 0, False), (1, 10, 20, False)]


def test_session_expires_and_state_is_evicted_only_after_timeout_is_exceeded(
    spark, tmp_path
):
    source = FileSource(spark, tmp_path)
    changelog = Changelog(source.output)
    source.run(
        [sent(0, "pickup", 0, 1), sent(10, "pickup", 0, 1, "b")],
        start_ride_sessions,
        changelog,
        timeout=10,
    )
    assert history(spark, changelog) == [(1, 0, 0, False)]
    query = source.run(
        [record(None, 10.001)], start_ride_sessions, changelog, timeout=10
    )
    assert history(spark, changelog) == [(1, 0, 0, False), (1, 0, 0, True)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_grace_period_delays_expiry_for_lagging_partition(spark, tmp_path):
    source = FileSource(spark, tmp_path)
    changelog = Changelog(source.output)
    source.run(
        [sent(0, "pickup", 0, 1), record(None, 60)],
        start_ride_sessions,
        changelog,
        grace=30,
    )
    source.run(
        [sent(40, "enroute", 40, 2), record(None, 116)],
        start_ride_sessions,
        changelog,
        grace=30,
    )
    assert history(spark, changelog) == [
        (1, 0, 0, False),
        (1, 0, 40, False),
        (1, 0, 40, True),
    ]


class FailingChangelog(Changelog):
    """Changelog that raises after writing a batch to simulate a crash before the commit."""

    def write(self, df, batch_id):
        super().write(df, batch_id)
        raise RuntimeError("lost")


def test_failed_batch_is_retried_without_data_loss_or_duplicates(spark, tmp_path):
    source = FileSource(spark, tmp_path)
    changelog = Changelog(source.output)
    source.run([sent(0, "pickup", 0, 1)], start_ride_sessions, changelog)
    failing_batch = [sent(5, "enroute", 5, 2), sent(60, "enroute", 60, 3)]
    with pytest.raises(StreamingQueryException, match="lost"):
        source.run(failing_batch, start_ride_sessions, FailingChangelog(source.output))
    source.run([sent(70, "enroute", 70, 4)], start_ride_sessions, changelog)
    assert history(spark, changelog) == [
        (1, 0, 0, False),
        (1, 0, 5, False),
        (1, 0, 5, True),
        (3, 60, 0, False),
        (3, 60, 10, False),
    ]


def test_multi_batch_replay_matches_sql_and_retains_only_open_sessions(
    spark, odd_dir, tmp_path
):
    changelog = Changelog(f"{tmp_path}/output")
    checkpoint = f"{tmp_path}/checkpoint"
    replay = replay_topic(spark, odd_dir, str(tmp_path))
    replay.run_in_slots(
        lambda records_df: start_ride_sessions(records_df, changelog, checkpoint), 333
    )
    sessions_df = get_final_sessions(changelog.read(spark)).drop(
        "first_batch", "last_batch"
    )
    assert_equals_sql(sessions_df, sessions_sql.RIDE_SESSIONS_JOB, odd_dir)
    state_rows = (
        spark.read.format("statestore")
        .load(checkpoint)
        .select("value.groupState.sessions")
        .collect()
    )
    open_ride_ids = [
        (ride_id,) for row in state_rows for ride_id in pickle.loads(row.sessions)
    ]
    assert sorted(open_ride_ids) == collect_tuples(
        sessions_df.filter("NOT expired"), "session_id"
    )


def test_batch_updates_state_only_for_changed_rides(spark, tmp_path):
    source = FileSource(spark, tmp_path)
    sink = Folder(source.output)
    source.run(
        [sent(0, "pickup", 0, 1, str(ride_id)) for ride_id in range(300)],
        start_ride_sessions,
        sink,
    )
    recent_progress = source.run(
        [sent(1, "enroute", 1, 2, "7")], start_ride_sessions, sink
    ).recentProgress
    assert recent_progress[-1].stateOperators[0].numRowsTotal > 100
    assert (
        sum(progress.stateOperators[0].numRowsUpdated for progress in recent_progress)
        == 1
    )
    assert sink.read(spark).count() == 301


def test_sessions_recover_after_restart_with_different_shuffle_partitions(
    spark, tmp_path
):
    source = FileSource(spark, tmp_path)
    changelog = Changelog(source.output)
    for second, num_partitions in enumerate((3, 7)):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            reports = [
                sent(second, "enroute", second, 1, str(ride_id))
                for ride_id in range(20)
            ]
            source.run(reports, start_ride_sessions, changelog)
    assert (
        collect_tuples(get_final_sessions(changelog.read(spark)), "duration_ms")
        == [(1_000,)] * 20
    )


def test_skewed_key_is_preaggregated_before_shuffle():
    arrivals = np.arange(30_000) * 100
    time_cols = {
        "first_arrival": arrivals,
        "last_arrival": arrivals,
        "start_ms": arrivals,
        "end_ms": arrivals,
    }
    reports = pa.table(
        {
            "ride_id": ["shared"] * 30_000,
            "second": arrivals // 10**6,
            **time_cols,
            "rank": -arrivals,
        }
    )
    span_batches = SessionState(["rank"], [], [], HISTORY, 0, 0).fold(
        reports.to_batches(1_000)
    )
    assert [
        tuple(span.values()) for batch in span_batches for span in batch.to_pylist()
    ] == [
        *(
            ("shared", second, *[second * 10**6, end] * 2, -end)
            for second, end in enumerate(arrivals[9_999::10_000])
        ),
        (None, None, None, 2_999_900, None, None, None),
    ]


def test_active_rides_are_upserted_and_deleted(spark, tmp_path):
    source = FileSource(spark, tmp_path, STORED_REPORT_SCHEMA)
    table = KeyedTable(source.output, ["ride_id"])

    def run_batch(*reports):
        source.run(reports, start_active_rides, table)
        return collect_tuples(
            table.read(spark),
            "ride_id",
            "opened_at",
            "latitude",
            "report_count",
            "dollars",
        )

    assert run_batch(report("a", 10, latitude=1.0), report("b", 10, latitude=2.0)) == [
        ("a", at(10), 1.0, 1, 1.0),
        ("b", at(10), 2.0, 1, 1.0),
    ]
    late_report_within_timeout = report("a", event=0, arrival=55, latitude=3.0)
    assert run_batch(late_report_within_timeout, report(None, 56)) == [
        ("a", at(10), 1.0, 2, 2.0)
    ]
    assert run_batch(
        report("a", 101, latitude=4.0), report("b", 101, latitude=5.0)
    ) == [
        ("a", at(101), 4.0, 1, 1.0),
        ("b", at(101), 5.0, 1, 1.0),
    ]


def test_pickup_map_reflects_late_pickups_and_expired_sessions(spark, tmp_path):
    source = FileSource(spark, tmp_path)
    changelog = Changelog(source.output)
    for batch in (
        [
            sent(0, "pickup", 0, 1),
            sent(0, "enroute", 0, 2, "b"),
            sent(0, "pickup", 0, 999, "off the map"),
        ],
        [sent(30, "pickup", -5, 1, "b")],
        [record(None, 46)],
    ):
        source.run(batch, start_pickup_map, changelog, cell_size=1_000_000)
    assert collect_tuples(
        changelog.read(spark),
        "snapshot_ts",
        "lat_idx",
        "active_count",
        "confirmed_count",
    ) == [
        (at(0), 1, 1, 1),
        (at(0), 2, 1, 0),
        (at(30), 1, 2, 2),
        (at(46), 1, 1, 1),
    ]


def test_sessions_expire_in_processing_time_while_topic_is_idle(spark, small_dir):
    sessions = collect_dicts(plans.wall_clock_sessions(spark, small_dir, timeout=2))
    expected_ids = {
        row["session_id"]
        for row in fetch_sql_rows(sessions_sql.SESSION_EVENTS, small_dir)
    }
    assert sorted(row["session_id"] for row in sessions) == sorted(expected_ids)
    assert all(
        row["expired"] and 2 < time.time() - row["opened_at"].timestamp() < 600
        for row in sessions
    )


def test_new_report_resets_processing_time_timeout(spark, tmp_path):
    source, timeout = FileSource(spark, tmp_path), 10
    changelog = Changelog(source.output)
    records_df = with_processing_time(source.stream)
    query = start_ride_sessions(
        records_df, changelog, source.checkpoint, timeout=timeout, trigger=every(1)
    )
    with running(query) as queries:
        await_idle(queries)
        source.add([sent(0, "pickup", 0, 1), sent(0, "pickup", 0, 1, "silent")])
        await_idle(queries)
        source.add([sent(0, "enroute", 5, 2)])
        stop_when_idle(queries, timeout)
    expiry_batch_ids = dict(
        changelog.read(spark)
        .filter("expired")
        .select("sessionId", "batch_id")
        .collect()
    )
    assert history(spark, changelog) == [
        (1, 0, 0, False),
        (1, 0, 5, False),
        (1, 0, 5, True),
    ]
    assert expiry_batch_ids["a"] > expiry_batch_ids["silent"]
