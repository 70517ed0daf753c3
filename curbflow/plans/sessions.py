"""Streaming and batch plans for ride sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.functions.clock import MINUTE
from curbflow.operators import parsing, rides, sessions
from curbflow.operators.sessions import TIMEOUT_SECONDS
from curbflow.schemas import RECORD_ID_COLUMNS, RIDE_EVENT_COLUMNS
from curbflow.sinks import Changelog, KeyedTable
from curbflow.sources.tables import (
    read_reports,
    read_topic,
    replay_reports,
    replay_topic,
    streamed_topic,
)
from curbflow.sources.topic import with_processing_time
from curbflow.storage import new_scratch_path
from curbflow.streaming import sessions as jobs
from curbflow.streaming.control import every, stop_when_idle

# Trigger interval for processing-time runs. An expiry is emitted up to this many seconds after it is due.
_LIVE_BATCH_SECONDS = 3


def session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fields the session job uses from each topic record: id, event time, status and position."""
    events = rides.filter_ride_events(
        parsing.lenient_reports(read_topic(spark, data_dir))
    )
    return events.selectExpr(
        *RECORD_ID_COLUMNS,
        "ride_id AS session_id",
        "event_ts",
        "ride_status",
        "latitude",
        "longitude",
    )


def topic_session_changelog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic through the session job and return every emitted update and expiry."""
    return _replay_topic_sessions(spark, data_dir, output).drop("batch_id")


def topic_session_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the updates that the session job emits for active rides."""
    return topic_session_changelog(spark, data_dir, output).filter("NOT expired")


def topic_session_expiries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the final rows that the session job emits for rides that timed out."""
    return topic_session_changelog(spark, data_dir, output).filter("expired")


def ride_sessions_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic through the session job and return each session's final state."""
    return jobs.get_final_sessions(
        _replay_topic_sessions(spark, data_dir, output)
    ).drop("first_batch", "last_batch")


def ride_sessions_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restart the session job halfway through and return each session with the runs in which it opened and expired."""
    output = output or new_scratch_path(spark)
    changelog = Changelog(f"{output}/sessions")
    last_batch_before_restart = replay_topic(spark, data_dir, output).run_with_restart(
        lambda records: jobs.start_ride_sessions(
            records, changelog, f"{output}/checkpoint"
        )
    )
    return jobs.get_final_sessions(changelog.read(spark)).selectExpr(
        "session_id",
        "opened_at",
        "start_ms",
        "duration_ms",
        f"if(first_batch <= {last_batch_before_restart}, 1, 2) AS opened_run",
        f"if(expired, if(last_batch <= {last_batch_before_restart}, 1, 2), NULL) AS expired_run",
    )


def wall_clock_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    timeout: int = TIMEOUT_SECONDS,
) -> DataFrame:
    """Run the session job on processing time until every ride times out, and return the sessions.

    This takes at least `timeout` seconds, during which the query receives no new input.
    """
    output = output or new_scratch_path(spark)
    changelog = Changelog(f"{output}/sessions")
    checkpoint = f"{output}/checkpoint"
    with streamed_topic(spark, data_dir) as records:
        live_records = with_processing_time(records)
        trigger = every(_LIVE_BATCH_SECONDS)
        query = jobs.start_ride_sessions(
            live_records, changelog, checkpoint, timeout=timeout, trigger=trigger
        )
    stop_when_idle([query], timeout)
    return jobs.get_final_sessions(changelog.read(spark)).drop(
        "first_batch", "last_batch"
    )


def session_changelog_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored reports and return the full changelog of session updates and expiries."""
    output = output or new_scratch_path(spark)
    changelog = Changelog(f"{output}/sessions")
    replay_reports(spark, data_dir, output, *RIDE_EVENT_COLUMNS, "point_idx").run(
        lambda reports: jobs.start_session_changelog(
            reports, changelog, f"{output}/checkpoint"
        )
    )
    return changelog.read(spark).selectExpr(
        "sessionId AS session_id",
        "emittedAt AS emitted_at",
        "expired",
        "latitude",
        "longitude",
        "startTimestamp AS start_ms",
        "durationMs AS duration_ms",
    )


def live_pickup_map_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic in 15-minute batches and return the active ride counts per pickup cell after each batch."""
    output = output or new_scratch_path(spark)
    changelog = Changelog(f"{output}/pickup_maps")
    replay_topic(spark, data_dir, output).run_in_slots(
        lambda records: jobs.start_pickup_map(
            records, changelog, f"{output}/checkpoint"
        ),
        15 * MINUTE,
    )
    return changelog.read(spark).drop("batch_id")


def active_rides_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the active rides table with upserts and deletes, and return its final state."""
    output = output or new_scratch_path(spark)
    table = KeyedTable(f"{output}/active_rides", ["ride_id"])
    replay_reports(spark, data_dir, output, *RIDE_EVENT_COLUMNS, "meter_increment").run(
        lambda reports: jobs.start_active_rides(reports, table, f"{output}/checkpoint")
    )
    return table.read(spark)


def ride_sessions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stored reports and return each session's pickup location, earliest event time and duration."""
    return sessions.ride_sessions(read_reports(spark, data_dir))


def session_timeout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of split rides and peak concurrent sessions for each candidate timeout."""
    return sessions.compute_timeout_curve(read_reports(spark, data_dir))


def active_sessions_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, ended and active sessions per second across the fleet."""
    return sessions.build_sessions_timeline(read_reports(spark, data_dir))


def active_pickup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute snapshots of active ride counts by pickup cell."""
    return sessions.build_active_pickup_map(read_reports(spark, data_dir))


def _replay_topic_sessions(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    output = output or new_scratch_path(spark)
    changelog = Changelog(f"{output}/sessions")
    replay_topic(spark, data_dir, output).run(
        lambda records: jobs.start_ride_sessions(
            records, changelog, f"{output}/checkpoint"
        )
    )
    return changelog.read(spark)
