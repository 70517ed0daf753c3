"""Per-ride aggregations. Partial aggregation reduces rides of any size before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, unix_millis

from curbflow.functions import grid
from curbflow.functions.clock import MINUTE, floor_time, millis_between
from curbflow.functions.grid import CELL_SIZE
from curbflow.functions.money import dollars_or_zero, to_decimal, decimal_sum
from curbflow.operators.picking import top_n_per_key
from curbflow.schemas import REPORT_KEY_COLUMNS


def filter_ride_events(reports: DataFrame) -> DataFrame:
    """Keep the reports that have both a ride id and an event time."""
    return reports.filter("ride_id IS NOT NULL AND event_ts IS NOT NULL")


def starting_report(tiebreak: Sequence[str] = ("report_id",)) -> Column:
    """Build the `start` aggregate: a group's first pickup, falling back to its first report.

    Reports are ordered by event time, point index (nulls last) and `tiebreak`. The struct sorts in that
    order, so partial results can be merged by taking the minimum `start`.
    """
    return expr(
        f"""min(struct(NOT ride_status <=> 'pickup' AS unconfirmed, event_ts, point_idx IS NULL AS unnumbered,
                       point_idx, {", ".join(tiebreak)}, latitude, longitude)) AS start"""
    )


def ride_summaries(reports: DataFrame) -> DataFrame:
    """Summarise each ride: pickup location, first and last event time, duration, report count and total dollars."""
    return (
        filter_ride_events(reports)
        .groupBy("ride_id")
        .agg(
            starting_report(),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("report_count"),
            dollars_or_zero(decimal_sum()).alias("dollars"),
        )
        .select(
            "ride_id",
            expr("NOT start.unconfirmed AS has_pickup"),
            "start.latitude",
            "start.longitude",
            unix_millis("first_ts").alias("start_ms"),
            unix_millis("last_ts").alias("end_ms"),
            millis_between("first_ts", "last_ts").alias("duration_ms"),
            "report_count",
            "dollars",
        )
    )


def busiest_pickup_cells(
    reports: DataFrame,
    *,
    cell_size: int = CELL_SIZE,
    slot_seconds: int = 10 * MINUTE,
    places: int = 20,
) -> DataFrame:
    """Return the top `places` cells by ride starts per event-time window. Starts from pickup reports are confirmed."""
    counts = (
        filter_ride_events(reports)
        .groupBy("ride_id")
        .agg(starting_report())
        .select("start.*")
        .filter(grid.is_valid_position())
        .groupBy(
            floor_time("event_ts", slot_seconds).alias("slot_start"),
            *grid.cell_of(cell_size),
        )
        .agg(
            expr("count(*) AS ride_count"),
            expr("count_if(NOT unconfirmed) AS confirmed_count"),
        )
    )
    ranked = top_n_per_key(
        counts, ["slot_start"], [desc("ride_count"), "lat_idx", "lon_idx"], places
    )
    return ranked.select(
        "slot_start", "place", "lat_idx", "lon_idx", "ride_count", "confirmed_count"
    )


def audit_ride_lifecycles(reports: DataFrame) -> DataFrame:
    """Check that each ride starts with one pickup and ends with one dropoff. Duplicate reports count once.

    En-route reports are never counted, so the first aggregation collapses them into one row per ride.
    """
    dedup_key = expr("if(ride_status <=> 'enroute', NULL, struct(event_ts, point_idx))")
    verdict = """CASE WHEN pickup_count = 0 AND dropoff_count = 0 THEN 'no_ends'
                      WHEN pickup_count = 0 THEN 'no_pickup'
                      WHEN dropoff_count = 0 THEN 'no_dropoff'
                      WHEN pickup_count > 1 OR dropoff_count > 1 THEN 'repeated_ends'
                      WHEN first_ts < pickup_ts OR last_ts > dropoff_ts THEN 'misordered'
                      ELSE 'complete' END AS verdict"""
    return (
        filter_ride_events(reports)
        .groupBy("ride_id", "ride_status", dedup_key)
        .agg(F.min("event_ts").alias("earliest"), F.max("event_ts").alias("latest"))
        .groupBy("ride_id")
        .agg(
            expr("count_if(ride_status = 'pickup') AS pickup_count"),
            expr("count_if(ride_status = 'dropoff') AS dropoff_count"),
            expr(
                "count_if((ride_status IN ('pickup', 'enroute', 'dropoff')) IS NOT TRUE) AS unknown_count"
            ),
            expr("min(if(ride_status = 'pickup', earliest, NULL)) AS pickup_ts"),
            expr("max(if(ride_status = 'dropoff', latest, NULL)) AS dropoff_ts"),
            expr("min(earliest) AS first_ts"),
            expr("max(latest) AS last_ts"),
        )
        .selectExpr(
            "ride_id", "pickup_count", "dropoff_count", "unknown_count", verdict
        )
    )


def reconcile_meter_readings(reports: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Check that each ride's deduplicated increments sum to its last meter reading within `tolerance` dollars."""
    first_arrival_expr = "min_by(struct(meter_increment, meter_reading), struct(arrival_ts, report_id)) AS original"
    per_report = (
        reports.dropna(subset=REPORT_KEY_COLUMNS)
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(expr(first_arrival_expr), decimal_sum().alias("all_copies"))
        .withColumns(
            {
                "amount": to_decimal("original.meter_increment"),
                "reading": to_decimal("original.meter_reading"),
            }
        )
    )
    # Leave one digit of headroom: subtracting at full precision would make Spark drop the ninth decimal place.
    per_ride = per_report.groupBy("ride_id").agg(
        expr("cast(coalesce(sum(amount), 0) AS decimal(37, 9)) AS summed"),
        expr("cast(coalesce(sum(all_copies), 0) AS decimal(37, 9)) AS received"),
        expr(
            "max_by(reading, if(reading IS NULL, NULL, struct(event_ts, point_idx))) AS shown"
        ),
    )
    return per_ride.selectExpr(
        "ride_id",
        "double(summed) AS summed_dollars",
        "double(received - summed) AS resent_dollars",
        "double(shown) AS final_reading",
        "double(shown - summed) AS difference",
        f"""CASE WHEN shown IS NULL THEN 'no_reading'
                 WHEN abs(shown - summed) <= {tolerance} THEN 'balanced'
                 WHEN shown > summed THEN 'undercounted'
                 ELSE 'overcounted' END AS verdict""",
    )


def sample_rides(reports: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Sample about `fraction` of the rides, keeping all their reports. Works in batch and streaming.

    Sampling uses a hash of the ride id, so it is deterministic and a larger sample is a superset of a smaller one.
    """
    normalised_hash = expr(f"shiftrightunsigned(xxhash64(ride_id), 11) / {2**53}")
    return reports.filter(col("ride_id").isNotNull() & (normalised_hash < fraction))
