"""Delivery metrics for late, out-of-order, duplicate and missing reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    struct,
    unix_millis,
    unix_seconds,
)

from curbflow.functions.clock import DAY, HOUR, MINUTE, floor_time, millis_between
from curbflow.functions.money import dollars_or_zero, decimal_sum
from curbflow.operators.dollars import EVENT_SLIDE_SECONDS, WINDOW_SECONDS
from curbflow.operators.ordering import PartitionedOrdering
from curbflow.operators.rides import filter_ride_events
from curbflow.schemas import RECORD_ID_COLUMNS, REPORT_KEY_COLUMNS
from curbflow.storage import checkpointed

CANDIDATE_ALLOWANCES = (0, 10, 30, 60, 120, 300, 900)


def compute_out_of_order_stats(reports: DataFrame) -> DataFrame:
    """Count each ride's out-of-order and duplicate reports, with its maximum event-time lag and arrival delay."""
    events = filter_ride_events(reports).select(
        *REPORT_KEY_COLUMNS, "report_id", "arrival_ts"
    )
    events = events.withColumn("event_ms", unix_millis("event_ts"))
    by_arrival = PartitionedOrdering.balanced(
        events, ["ride_id"], ["arrival_ts", "report_id"]
    )
    return (
        by_arrival.with_max_before(events, "event_ms", "newest_ms")
        .groupBy("ride_id")
        .agg(
            expr("count(*) AS report_count"),
            expr("count_if(newest_ms > event_ms) AS overtaken_count"),
            expr("max(greatest(newest_ms - event_ms, 0)) AS max_setback_ms"),
            expr(
                "count(point_idx) - count(DISTINCT point_idx, event_ms) AS resent_count"
            ),
            F.max(millis_between("event_ts", "arrival_ts")).alias("max_delay_ms"),
        )
    )


def find_missing_point_ranges(reports: DataFrame) -> DataFrame:
    """Find ranges of missing point indexes between 0 and each ride's maximum index."""
    points = reports.filter("ride_id IS NOT NULL AND point_idx >= 0").select(
        "ride_id", "point_idx", "report_id"
    )
    by_index = PartitionedOrdering.balanced(
        points, ["ride_id"], ["point_idx", "report_id"]
    )
    return (
        by_index.with_neighbours(points, "point_idx")
        .selectExpr("ride_id", "coalesce(previous + 1L, 0) AS expected", "point_idx")
        .filter("expected < point_idx")
        .selectExpr(
            "ride_id",
            "int(expected) AS first_missing",
            "point_idx - 1 AS last_missing",
            "point_idx - expected AS missing_count",
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find ranges of missing offsets in each partition, with the arrival times before and after each gap."""
    offsets = records.select(
        *RECORD_ID_COLUMNS, struct("msg_offset", "arrival_ts").alias("record")
    )
    by_offset = PartitionedOrdering.balanced(offsets, ["partition_id"], ["msg_offset"])
    return (
        by_offset.with_neighbours(offsets, "record")
        .filter("previous.msg_offset < msg_offset - 1")
        .selectExpr(
            "partition_id",
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous.msg_offset - 1 AS missing_count",
            "previous.arrival_ts AS previous_arrival_ts",
            "record.arrival_ts AS next_arrival_ts",
        )
    )


def estimate_clock_offsets(
    reports: DataFrame, max_ahead_seconds: int = 1, max_behind_seconds: int = MINUTE
) -> DataFrame:
    """Estimate each ride's meter clock skew as `offset_ms` (positive if ahead), and classify it in `verdict`.

    A report cannot arrive before it is sent, so the lowest apparent latency gives a lower bound on the offset
    that is robust to delivery stalls. A fast clock closes event-time windows early for the whole fleet.
    A slow clock, or a reset one (over a day behind), makes that ride's own revenue appear late.
    """
    verdict_sql = f"""CASE WHEN offset_ms > {max_ahead_seconds * 1000} THEN 'fast'
                       WHEN offset_ms < {-DAY * 1000} THEN 'reset'
                       WHEN offset_ms < {-max_behind_seconds * 1000} THEN 'slow'
                       ELSE 'on_time' END"""
    return (
        filter_ride_events(reports)
        .groupBy("ride_id")
        .agg(
            count("*").alias("report_count"),
            dollars_or_zero(decimal_sum()).alias("dollars"),
            F.max(millis_between("arrival_ts", "event_ts")).alias("offset_ms"),
        )
        .withColumn("verdict", expr(verdict_sql))
    )


def compute_lateness_curve(
    reports: DataFrame,
    watermark_delays: Sequence[int] = CANDIDATE_ALLOWANCES,
    window: int = WINDOW_SECONDS,
    slide: int = EVENT_SLIDE_SECONDS,
) -> DataFrame:
    """Count the reports included in all, some or none of their event-time windows, per watermark delay in seconds.

    A report is dropped from windows that end at or before the watermark, which is the maximum event time
    received in any earlier second (`frontier`) minus the delay. Reports with the same arrival second and
    event-time pane have the same outcome, so they are pre-aggregated.
    """
    if window % slide:
        raise ValueError(f"the slide of {slide} s must divide the window of {window} s")
    pane = unix_seconds(floor_time("event_ts", slide)).alias("pane")
    pane_totals = checkpointed(
        reports.filter("event_ts IS NOT NULL")
        .groupBy(floor_time("arrival_ts", 1).alias("second"), pane)
        .agg(
            count("*").alias("reports"),
            decimal_sum().alias("amount"),
            F.max("event_ts").alias("newest"),
        )
    )
    max_event_times = pane_totals.groupBy("second").agg(
        expr("unix_seconds(max(newest)) AS newest")
    )
    by_hour = PartitionedOrdering.by_stretch([], "second", floor_time("second", HOUR))
    frontiers = by_hour.with_max_before(max_event_times, "newest", "frontier")
    lags = pane_totals.join(frontiers, "second").selectExpr(
        "frontier - pane AS behind", "reports", "amount"
    )
    # A zero-count placeholder gives every delay an output row even when the input is empty.
    placeholder = reports.sparkSession.range(1, numPartitions=1).toDF("reports")
    misses_any, misses_all = (
        f"(behind - allowance_s >= {end_offset}) IS TRUE"
        for end_offset in (slide, window)
    )
    return (
        lags.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("allowance_s", explode(lit(list(watermark_delays))))
        .groupBy("allowance_s")
        .agg(
            expr(f"sum(if({misses_any}, 0, reports)) AS complete_count"),
            expr(
                f"sum(if({misses_any} AND NOT {misses_all}, reports, 0)) AS partial_count"
            ),
            expr(f"sum(if({misses_all}, reports, 0)) AS lost_count"),
            dollars_or_zero(expr(f"sum(if({misses_all}, amount, NULL))")).alias(
                "lost_dollars"
            ),
        )
    )
