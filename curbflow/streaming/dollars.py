"""Streaming jobs that publish fleet revenue per minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.messages import encode_dollar_message, encode_window_message
from curbflow.operators import dollars, parsing, sketches
from curbflow.operators.dollars import (
    ARRIVAL_SLIDE_SECONDS,
    EVENT_SLIDE_SECONDS,
    WINDOW_SECONDS,
)
from curbflow.sinks import Sink
from curbflow.streaming.control import (
    Trigger,
    with_arrival_watermark,
    start,
    start_event_time_query,
)

# Output topic for dollar rate consumers.
DOLLAR_TOPIC = "taxi-dollar"

LATENESS_SECONDS = 60


def build_dollar_messages(
    validated_df: DataFrame,
    window: int = WINDOW_SECONDS,
    slide: int = ARRIVAL_SLIDE_SECONDS,
    grace: int = 0,
) -> DataFrame:
    """Encode arrival-time totals of `validate_reports` output as messages, with window bounds and report counts."""
    totals_df = dollars.arrival_dollars(
        with_arrival_watermark(validated_df, grace), window, slide
    )
    return totals_df.select(
        "window_start",
        "window_end",
        "report_count",
        encode_dollar_message().alias("value"),
    )


def start_dollar_rate(
    records: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    window: int = WINDOW_SECONDS,
    slide: int = ARRIVAL_SLIDE_SECONDS,
    grace: int = 0,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish the dollar total of valid reports over a sliding arrival-time window, once per slide."""
    messages_df = build_dollar_messages(
        parsing.validate_reports(records), window, slide, grace
    )
    return start(sink.writer(messages_df), checkpoint, trigger)


def start_window_revisions(
    reports: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    window: int = WINDOW_SECONDS,
    slide: int = EVENT_SLIDE_SECONDS,
    lateness: int = LATENESS_SECONDS,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Aggregate parsed reports by event-time window, emitting an update whenever a batch changes a dollar total.

    A window is closed and its state evicted once event time is `lateness` seconds past its end. Lateness is
    evaluated per window, so a late report can be counted in some of its windows and dropped from the others.
    """
    watermarked_df = reports.withWatermark("event_ts", f"{lateness} seconds")
    revisions_df = dollars.event_dollars(watermarked_df, window, slide).withColumn(
        "value", encode_window_message()
    )
    return start_event_time_query(sink.writer(revisions_df), checkpoint, trigger)


def start_event_time_dollars(
    records: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    window: int = WINDOW_SECONDS,
    slide: int = EVENT_SLIDE_SECONDS,
    lateness: int = LATENESS_SECONDS,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish dollar totals per event-time window from topic records, updating windows as late reports arrive."""
    reports = parsing.lenient_reports(records)
    return start_window_revisions(
        reports,
        sink,
        checkpoint,
        window=window,
        slide=slide,
        lateness=lateness,
        trigger=trigger,
    )


def start_active_ride_estimates(
    reports: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    window: int = WINDOW_SECONDS,
    slide: int = ARRIVAL_SLIDE_SECONDS,
    grace: int = 0,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish each closed window's dollar total and approximate distinct ride count, using a fixed-size sketch."""
    estimates_df = sketches.estimate_active_rides(
        with_arrival_watermark(reports, grace), window, slide
    )
    return start(sink.writer(estimates_df), checkpoint, trigger)
