"""Streaming jobs that aggregate map cells by arrival time. Each result is published once, when its window closes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import MINUTE
from curbflow.functions.grid import CELL_SIZE
from curbflow.functions.messages import encode_cell_message
from curbflow.operators import heatmap, parsing
from curbflow.sinks import Sink
from curbflow.streaming.control import Trigger, with_arrival_watermark, start

# Output topic for heatmap consumers.
HEATMAP_TOPIC = "taxi-data"


def build_heatmap_messages(
    validated_df: DataFrame, cell_size: int = CELL_SIZE, grace: int = 0
) -> DataFrame:
    """Count `validate_reports` output per cell and second, returning encoded messages with their window bounds."""
    counts_df = heatmap.count_reports_by_cell(
        with_arrival_watermark(validated_df, grace), cell_size
    )
    return counts_df.select(
        "window_start", "window_end", encode_cell_message().alias("value")
    )


def start_cell_heatmap(
    records: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    cell_size: int = CELL_SIZE,
    grace: int = 0,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish the number of valid reports per map cell and arrival second, for a live heatmap."""
    return start(
        sink.writer(
            build_heatmap_messages(parsing.validate_reports(records), cell_size, grace)
        ),
        checkpoint,
        trigger,
    )


def start_top_earning_cells(
    reports: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    places: int = 10,
    cell_size: int = CELL_SIZE,
    grace: int = 0,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish the top-earning cells for each minute.

    All cells for a minute are finalized in the same micro-batch, so ranking within the batch covers the full minute.
    """
    earnings_df = heatmap.compute_cell_earnings(
        with_arrival_watermark(reports, grace), cell_size
    )
    return start(
        sink.batch_writer(
            earnings_df,
            lambda batch_df: heatmap.get_top_earning_cells(batch_df, places),
        ),
        checkpoint,
        trigger,
    )


def start_cell_surges(
    reports: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    feed_start: datetime,
    history_minutes: int = 5,
    factor: int = 3,
    min_reports: int = 10,
    cell_size: int = CELL_SIZE,
    grace: int = 0,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish an alert when a cell's per-minute report count spikes relative to the preceding minutes.

    `feed_start` is the arrival time of the feed's first report. Minutes without a full lookback window are
    skipped, since every cell would appear to surge in them.
    """
    alerts_df = heatmap.surges(
        with_arrival_watermark(reports, grace),
        cell_size=cell_size,
        history_minutes=history_minutes,
        factor=factor,
        min_reports=min_reports,
    )
    warmup_end = (feed_start.timestamp() // MINUTE + history_minutes) * MINUTE
    return start(
        sink.writer(alerts_df.filter(unix_seconds("minute_start") >= warmup_end)),
        checkpoint,
        trigger,
    )
