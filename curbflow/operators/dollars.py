"""Aggregate fleet revenue over sliding windows.

A sliding window duplicates each row into every window that contains it. To reduce this fan-out, rows are
pre-aggregated into *panes*, the non-overlapping intervals that windows share, and only the panes are duplicated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from curbflow.functions.clock import MINUTE, floor_time, time_window, window_bounds
from curbflow.functions.money import dollars_or_zero, to_decimal, decimal_sum

WINDOW_SECONDS = 60
ARRIVAL_SLIDE_SECONDS = 3
EVENT_SLIDE_SECONDS = 10


def pane(time_col: str, window: int, slide: int) -> Column:
    """Return the `pane` grouping column: the largest tumbling window aligned with all sliding window boundaries."""
    return time_window(time_col, math.gcd(window, slide)).alias("pane")


def arrival_dollars(
    records: DataFrame, window: int = WINDOW_SECONDS, slide: int = ARRIVAL_SLIDE_SECONDS
) -> DataFrame:
    """Count valid reports and sum their revenue per sliding arrival-time window, in batch or append-mode streaming.

    Invalid records are excluded inside the aggregates rather than filtered out, so they still advance the watermark.
    """
    panes = records.groupBy(pane("arrival_ts", window, slide)).agg(
        count_if("valid").alias("reports"), decimal_sum(where="valid").alias("amount")
    )
    totals = _aggregate_panes_to_windows(panes, window, slide).filter(
        "report_count > 0"
    )
    return totals.withColumn("dollar_per_minute", dollars_or_zero(col("total"))).drop(
        "total"
    )


def compute_event_time_totals(
    reports: DataFrame, window: int = WINDOW_SECONDS, slide: int = EVENT_SLIDE_SECONDS
) -> DataFrame:
    """Compute the report count and decimal `total` per sliding event-time window, ignoring null event times."""
    panes = reports.groupBy(pane("event_ts", window, slide)).agg(
        count("*").alias("reports"), decimal_sum().alias("amount")
    )
    return _aggregate_panes_to_windows(panes, window, slide)


def event_dollars(
    reports: DataFrame, window: int = WINDOW_SECONDS, slide: int = EVENT_SLIDE_SECONDS
) -> DataFrame:
    """Return `compute_event_time_totals` with the total as `dollar_per_minute`, null if a window has no finite amount.

    Update-mode streams support only one aggregation, so streaming input skips the pane pre-aggregation.
    """
    if reports.isStreaming:
        totals = (
            reports.select("event_ts", to_decimal("meter_increment").alias("amount"))
            .groupBy(time_window("event_ts", window, slide))
            .agg(count("*").alias("report_count"), F.sum("amount").alias("total"))
            .select(*window_bounds(), "report_count", "total")
        )
    else:
        totals = compute_event_time_totals(reports, window, slide)
    return totals.withColumn("dollar_per_minute", col("total").cast("double")).drop(
        "total"
    )


def compare_arrival_and_event_totals(reports: DataFrame) -> DataFrame:
    """Return per-minute revenue by arrival time and event time, with the event-time amounts received late or early."""
    amounts = (
        reports.filter("event_ts IS NOT NULL")
        .groupBy(
            floor_time("event_ts", MINUTE).alias("earned"),
            floor_time("arrival_ts", MINUTE).alias("arrived"),
        )
        .agg(decimal_sum().alias("amount"))
        .filter("amount IS NOT NULL")
    )
    metric_filters = {
        "arrival_dollars": "minute_start = arrived",
        "event_dollars": "minute_start = earned",
        "late_dollars": "minute_start = earned AND arrived > earned",
        "early_dollars": "minute_start = earned AND arrived < earned",
    }
    totals = [
        dollars_or_zero(expr(f"sum(amount) FILTER (WHERE {condition})")).alias(name)
        for name, condition in metric_filters.items()
    ]
    exploded = amounts.withColumn(
        "minute_start", expr("explode(array_distinct(array(earned, arrived)))")
    )
    return exploded.groupBy("minute_start").agg(*totals)


def _aggregate_panes_to_windows(panes: DataFrame, window: int, slide: int) -> DataFrame:
    return (
        panes.groupBy(time_window("pane", window, slide))
        .agg(F.sum("reports").alias("report_count"), F.sum("amount").alias("total"))
        .select(*window_bounds(), "report_count", "total")
    )
