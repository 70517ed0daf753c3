"""Plans for the fleet's revenue in dollars per minute, by arrival time and by event time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import MINUTE
from curbflow.functions.messages import encode_dollar_message, encode_window_message
from curbflow.operators import delivery, dollars, parsing
from curbflow.operators.picking import keep_last
from curbflow.sinks import Changelog, Folder
from curbflow.sources.published import parse_dollar_rate_messages
from curbflow.sources.replay import Replay
from curbflow.sources.tables import (
    read_reports,
    read_topic,
    replay_reports,
    replay_topic,
)
from curbflow.storage import new_scratch_path
from curbflow.streaming import dollars as jobs

_WINDOW = ["window_start", "window_end"]
_TOTALS = [*_WINDOW, "report_count", "dollar_per_minute"]

# Micro-batch boundaries determine which reports are late, so event-time jobs replay in fixed arrival-time intervals.
_BATCH_SECONDS = 10 * MINUTE


def arrival_dollar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue from the stored topic's valid reports per sliding arrival-time window, including open windows."""
    return dollars.arrival_dollars(
        parsing.validate_reports(read_topic(spark, data_dir))
    )


def arrival_dollar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize `arrival_dollar_windows` as dollar-rate messages."""
    return arrival_dollar_windows(spark, data_dir).select(
        "window_start", encode_dollar_message().alias("value")
    )


def event_dollar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue from the stored topic per sliding event-time window, including all late reports."""
    return dollars.event_dollars(parsing.lenient_reports(read_topic(spark, data_dir)))


def event_dollar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize `event_dollar_windows` as JSON messages with a nested window."""
    return event_dollar_windows(spark, data_dir).select(
        encode_window_message().alias("value")
    )


def dollar_windows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill revenue per sliding event-time window from the stored reports, without dropping late data."""
    return dollars.event_dollars(read_reports(spark, data_dir))


def dollar_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival-time and event-time revenue for each minute."""
    return dollars.compare_arrival_and_event_totals(read_reports(spark, data_dir))


def lateness_allowance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report count and revenue that event-time windows would drop at each allowed lateness."""
    return delivery.compute_lateness_curve(read_reports(spark, data_dir))


def dollar_rate_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the trailing minute's revenue every three seconds of arrival time, and read the messages back."""
    output = output or new_scratch_path(spark)
    topic = Folder(f"{output}/{jobs.DOLLAR_TOPIC}")
    replay_topic(spark, data_dir, output).run(
        lambda records: jobs.start_dollar_rate(records, topic, f"{output}/checkpoint")
    )
    return parse_dollar_rate_messages(topic.read(spark)).select(
        *_WINDOW, "dollar_per_minute", "message"
    )


def dollar_rate_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop the dollar-rate job halfway, restart it from its checkpoint, and return each window with its run number."""
    output = output or new_scratch_path(spark)
    topic = Changelog(f"{output}/{jobs.DOLLAR_TOPIC}")
    stop_batch_id = replay_topic(spark, data_dir, output).run_with_restart(
        lambda records: jobs.start_dollar_rate(records, topic, f"{output}/checkpoint")
    )
    return parse_dollar_rate_messages(topic.read(spark)).selectExpr(
        *_TOTALS, f"if(batch_id <= {stop_batch_id}, 1, 2) AS run_no"
    )


def event_time_dollar_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_seconds: int = _BATCH_SECONDS,
) -> DataFrame:
    """Stream the topic's event-time revenue updates to a changelog, and return each window's latest revision."""
    output = output or new_scratch_path(spark)
    changelog = Changelog(f"{output}/revisions")
    replay_topic(spark, data_dir, output).run_in_slots(
        lambda records: jobs.start_event_time_dollars(
            records, changelog, f"{output}/checkpoint"
        ),
        batch_seconds,
    )
    return keep_last(changelog.read(spark), _WINDOW, ["batch_id"]).selectExpr(
        *_TOTALS, "value AS message"
    )


def event_time_dollar_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_seconds: int = _BATCH_SECONDS,
) -> DataFrame:
    """Stop the event-time job halfway and restart it, restoring open windows and the watermark from the checkpoint."""
    output = output or new_scratch_path(spark)
    changelog = Changelog(f"{output}/revisions")
    stop_batch_id = replay_topic(spark, data_dir, output).run_with_restart(
        lambda records: jobs.start_event_time_dollars(
            records, changelog, f"{output}/checkpoint"
        ),
        batch_seconds,
    )
    latest_revisions = keep_last(changelog.read(spark), _WINDOW, ["batch_id"])
    return latest_revisions.selectExpr(
        *_TOTALS, f"if(batch_id <= {stop_batch_id}, 1, 2) AS last_revised_in_run"
    )


def late_data_changelog_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored reports in ten-minute batches, and record how late reports update open windows."""
    output = output or new_scratch_path(spark)
    replay = replay_reports(spark, data_dir, output, "event_ts", "meter_increment")
    return _replay_revisions_by_batch(
        spark, replay, jobs.start_window_revisions, output
    )


def late_data_topic_changelog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic in ten-minute batches, and record how late messages update open windows."""
    output = output or new_scratch_path(spark)
    return _replay_revisions_by_batch(
        spark,
        replay_topic(spark, data_dir, output),
        jobs.start_event_time_dollars,
        output,
    )


def approx_active_rides_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the dollar rate and an approximate distinct ride count for each window."""
    output = output or new_scratch_path(spark)
    sink = Folder(f"{output}/active_rides")
    replay_reports(spark, data_dir, output, "ride_id", "meter_increment").run(
        lambda reports: jobs.start_active_ride_estimates(
            reports, sink, f"{output}/checkpoint"
        )
    )
    return sink.read(spark)


def _replay_revisions_by_batch(
    spark: SparkSession,
    replay: Replay,
    start_job: Callable[..., StreamingQuery],
    output: str,
) -> DataFrame:
    changelog = Changelog(f"{output}/revisions")
    batch_starts = replay.run_in_slots(
        lambda stream: start_job(stream, changelog, f"{output}/checkpoint"),
        _BATCH_SECONDS,
    )
    batch_starts_sql = (
        f"cast(array({', '.join(map(str, batch_starts))}) AS array<bigint>)"
    )
    return changelog.read(spark).selectExpr(
        f"timestamp_seconds({batch_starts_sql}[batch_id]) AS batch_start", *_TOTALS
    )
