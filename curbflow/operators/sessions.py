"""Sessionize stored reports by ride. A session ends when the ride is inactive for longer than the timeout.

Reports are first pre-aggregated into *spans*, one per ride and arrival-time bucket no longer than the timeout.
No session can end inside a span, so a session is a sequence of consecutive spans. A ride has at most one span per
bucket regardless of its report count, so windows partitioned by ride are safe from skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    timestamp_micros,
    unix_micros,
    when,
)

from curbflow.functions import grid
from curbflow.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    floor_time,
    micros_between,
    millis_between,
)
from curbflow.functions.grid import CELL_SIZE
from curbflow.operators.ordering import PartitionedOrdering
from curbflow.operators.rides import filter_ride_events, starting_report

TIMEOUT_SECONDS = 45
CANDIDATE_TIMEOUTS = (15, 30, 45, 60, 120, 300)


def spans(reports: DataFrame, period: Column, *aggregates: Column) -> DataFrame:
    """Return one row per ride and `period`, with its `first_arrival`, `last_arrival` and the given aggregates."""
    bounds = F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias(
        "last_arrival"
    )
    return (
        reports.groupBy("ride_id", period.alias("period"))
        .agg(*bounds, *aggregates)
        .drop("period")
    )


def with_sessions(ride_spans: DataFrame, timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """Add `opened_at` (the session's first arrival) and `next_arrival` (the first arrival of the ride's next span)."""
    ride_window = _ride_arrival_window()
    previous_arrival = F.max("last_arrival").over(
        ride_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        is_expired_at("heard_at", "first_arrival", timeout) | isnull("heard_at"),
        col("first_arrival"),
    )
    return (
        ride_spans.withColumns(
            {
                "heard_at": previous_arrival,
                "next_arrival": lead("first_arrival").over(ride_window),
            }
        )
        .withColumn(
            "opened_at",
            F.max(session_start).over(
                ride_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .drop("heard_at")
    )


def is_expired_at(last_arrival_col: str, as_of_col: str, timeout: int) -> Column:
    """Return whether a session has expired: `as_of_col` is strictly more than `timeout` seconds after its last arrival."""
    return micros_between(last_arrival_col, as_of_col) > timeout * MICROS_PER_SECOND


def running_session_window() -> WindowSpec:
    """Return a window over a session's spans, up to and including the current one."""
    session_window = Window.partitionBy("ride_id", "opened_at").orderBy(
        "first_arrival", "last_arrival"
    )
    return session_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def latest_arrival(reports: DataFrame) -> Column:
    """Return the maximum `arrival_ts` as a scalar subquery, for use as the current time."""
    return reports.select(F.max("arrival_ts")).scalar()


def ride_sessions(reports: DataFrame, timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """Return one row per session, with its pickup point and its start and duration in event time."""
    ride_spans = spans(
        filter_ride_events(reports),
        floor_time("arrival_ts", timeout),
        starting_report(),
        count("*").alias("reports"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return (
        with_sessions(ride_spans, timeout)
        .groupBy("ride_id", "opened_at")
        .agg(
            expr("max(last_arrival) AS last_arrival_ts"),
            expr("sum(reports) AS report_count"),
            expr("min(start).latitude AS latitude"),
            expr("min(start).longitude AS longitude"),
            expr("unix_millis(min(first_ts)) AS start_ms"),
            millis_between("min(first_ts)", "max(last_ts)").alias("duration_ms"),
        )
        .withColumnRenamed("ride_id", "session_id")
    )


def build_sessions_timeline(
    reports: DataFrame, timeout: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Count the opened, ended and still active sessions for each second in which a session opens or ends."""
    session_bounds = array(col("opened_at"), add_seconds("last_arrival_ts", timeout))
    per_second = (
        ride_sessions(reports, timeout)
        .select(posexplode(session_bounds).alias("ends", "moment"))
        .groupBy(floor_time("moment", 1).alias("second_start"))
        .agg(
            expr("count_if(ends = 0) AS opened_count"),
            expr("count_if(ends = 1) AS ended_count"),
        )
        .withColumn("change", expr("opened_count - ended_count"))
    )
    hourly_ordering = PartitionedOrdering.by_stretch(
        [], "second_start", floor_time("second_start", HOUR)
    )
    running_totals = hourly_ordering.with_running_sum(
        per_second, "change", "active_count"
    )
    return running_totals.select(
        "second_start", "opened_count", "ended_count", "active_count"
    )


def compute_timeout_curve(
    reports: DataFrame, timeouts: Sequence[int] = CANDIDATE_TIMEOUTS
) -> DataFrame:
    """Compute the session count, split ride count and peak concurrent sessions for each timeout.

    Gaps between spans are computed once. For each timeout, only the spans that open or end
    a session are then kept.
    """
    ride_window = _ride_arrival_window()
    gaps = (
        spans(filter_ride_events(reports), floor_time("arrival_ts", min(timeouts)))
        .withColumns(
            {
                "gap_before": unix_micros("first_arrival")
                - unix_micros(lag("last_arrival").over(ride_window)),
                "gap_after": unix_micros(lead("first_arrival").over(ride_window))
                - unix_micros("last_arrival"),
            }
        )
        .withColumn(
            "longest_yet",
            F.max("gap_before").over(
                ride_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    timeout_micros = f"timeout_s * {MICROS_PER_SECOND}L"
    start_event_sql = f"""struct(unix_micros(first_arrival) AS moment, if(gap_before <= {timeout_micros}, 0, 1) AS change,
                         gap_before IS NULL AS new_ride,
                         gap_before > {timeout_micros} AND coalesce(longest_yet, 0) <= {timeout_micros} AS first_split)"""
    end_event_sql = f"""struct(unix_micros(last_arrival) + {timeout_micros} AS moment, if(gap_after <= {timeout_micros}, 0, -1) AS change,
                        false AS new_ride, false AS first_split)"""
    deltas = (
        gaps.withColumn("timeout_s", explode(lit(list(timeouts))))
        .selectExpr("timeout_s", f"inline(array({start_event_sql}, {end_event_sql}))")
        .filter("change != 0")
        .groupBy("timeout_s", "moment")
        .agg(
            expr("sum(change) AS change"),
            expr("count_if(new_ride) AS ride_count"),
            expr("count_if(change = 1) AS session_count"),
            expr("count_if(first_split) AS split_ride_count"),
        )
        .withColumn("peak_open", col("change"))
    )
    # Add a placeholder row per timeout so that it appears in the result even when there are no sessions.
    placeholders = reports.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(timeouts))).alias("timeout_s"), col("id").alias("moment")
    )
    curve = deltas.unionByName(placeholders, allowMissingColumns=True).fillna(0)
    for bucket_sql in (f"moment div {MICROS_PER_SECOND}", f"moment div {HOUR}", "0"):
        curve = _roll_up_session_deltas(curve, bucket_sql)
    return curve.select(
        "timeout_s", "ride_count", "session_count", "split_ride_count", "peak_open"
    )


def build_active_pickup_map(
    reports: DataFrame,
    *,
    timeout: int = TIMEOUT_SECONDS,
    interval: int = MINUTE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return point-in-time snapshots of the active session count per pickup cell, every `interval` seconds."""
    step = interval * MICROS_PER_SECOND
    bucket_micros = math.gcd(interval, timeout) * MICROS_PER_SECOND
    # Buckets are end-inclusive because a snapshot includes reports that arrive exactly at its timestamp.
    period = expr(
        f"unix_micros(arrival_ts) + pmod(-unix_micros(arrival_ts), {bucket_micros})"
    )
    valid_until = least(
        expr(f"unix_micros(last_arrival) + {timeout * MICROS_PER_SECOND}"),
        expr("unix_micros(next_arrival) - 1"),
        unix_micros(latest_arrival(reports)),
    )
    return (
        with_sessions(
            spans(filter_ride_events(reports), period, starting_report()), timeout
        )
        .withColumn("start", F.min("start").over(running_session_window()))
        .select(
            "start.latitude",
            "start.longitude",
            expr(
                f"unix_micros(last_arrival) + pmod(-unix_micros(last_arrival), {step}) AS shown_from"
            ),
            valid_until.alias("shown_until"),
        )
        .filter(grid.is_valid_position() & expr("shown_from <= shown_until"))
        .withColumn(
            "snapshot", expr(f"explode(sequence(shown_from, shown_until, {step}))")
        )
        .groupBy(
            timestamp_micros("snapshot").alias("snapshot_ts"), *grid.cell_of(cell_size)
        )
        .agg(count("*").alias("active_count"))
    )


def _ride_arrival_window() -> WindowSpec:
    return Window.partitionBy("ride_id").orderBy("first_arrival", "last_arrival")


def _roll_up_session_deltas(deltas: DataFrame, bucket_sql: str) -> DataFrame:
    """Roll up session deltas into coarser time buckets, keeping the net `change` and the peak of its running sum.

    Rolling up in stages (microseconds to seconds, hours, then all time) bounds the rows sorted per window partition.
    """
    running_sum = F.sum("change").over(
        Window.partitionBy("timeout_s", "period").orderBy("moment")
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("change", "ride_count", "session_count", "split_ride_count")
    ]
    return (
        deltas.withColumn("period", expr(bucket_sql))
        .withColumn("peak_open", running_sum + expr("peak_open - change"))
        .groupBy("timeout_s", "period")
        .agg(*sums, F.max("peak_open").alias("peak_open"))
        .withColumnRenamed("period", "moment")
    )
