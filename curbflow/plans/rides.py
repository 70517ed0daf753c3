"""Plans that summarise rides and trips, and audit report delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from curbflow.functions.clock import millis_between
from curbflow.operators import delivery, pairing, rides, sketches, trips
from curbflow.schemas import REPORT_KEY_COLUMNS, REPORT_VALUE_COLUMNS
from curbflow.sinks import Changelog, KeyedTable
from curbflow.sources.tables import read_reports, replay_reports, streamed_reports
from curbflow.storage import new_scratch_path
from curbflow.streaming.control import AVAILABLE_NOW
from curbflow.streaming.ingest import start_report_dedup
from curbflow.streaming.trips import start_completed_trips


def ride_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ride's pickup location, first and last event time, duration and revenue."""
    return rides.ride_summaries(read_reports(spark, data_dir))


def ride_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ride's first and last event time, and its duration."""
    return ride_summaries(spark, data_dir).select(
        "ride_id", "start_ms", "end_ms", "duration_ms"
    )


def ride_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ride's pickup location, falling back to its first reported position."""
    return ride_summaries(spark, data_dir).select(
        "ride_id", "has_pickup", "latitude", "longitude"
    )


def busiest_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pickup cells by ride count for each 10-minute event-time window."""
    return rides.busiest_pickup_cells(read_reports(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, median duration and mean fare by pickup and dropoff cell."""
    return trips.aggregate_origin_destination_flows(
        trips.build_trips(read_reports(spark, data_dir))
    )


def ride_pooling_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to the closest trip that could have shared its taxi, to measure poolable demand."""
    return pairing.find_pooling_partners(
        trips.build_trips(read_reports(spark, data_dir))
    )


def completed_trips_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match streaming pickups with their dropoffs and return the completed trips table."""
    output = output or new_scratch_path(spark)
    table = KeyedTable(f"{output}/trips", ["ride_id"])
    with streamed_reports(spark, data_dir) as reports:
        start_completed_trips(
            reports, table, f"{output}/checkpoint", trigger=AVAILABLE_NOW
        ).awaitTermination()
    return table.read(spark)


def report_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored reports through the streaming deduplication job and return its output."""
    output = output or new_scratch_path(spark)
    changelog = Changelog(f"{output}/reports")
    replay = replay_reports(
        spark, data_dir, output, "report_id", *REPORT_KEY_COLUMNS, *REPORT_VALUE_COLUMNS
    )
    replay.run(
        lambda reports: start_report_dedup(reports, changelog, f"{output}/checkpoint")
    )
    return changelog.read(spark).select(
        "report_id", *REPORT_KEY_COLUMNS, "arrival_ts", *REPORT_VALUE_COLUMNS
    )


def ride_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ride has a valid event sequence from pickup to dropoff."""
    return rides.audit_ride_lifecycles(read_reports(spark, data_dir))


def meter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of each ride's meter increments with its final meter reading."""
    return rides.reconcile_meter_readings(read_reports(spark, data_dir))


def missing_point_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point index ranges of missing reports, for backfilling from the meter logs."""
    return delivery.find_missing_point_ranges(read_reports(spark, data_dir))


def ride_delivery_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-ride statistics on delayed, out-of-order and duplicate reports."""
    return delivery.compute_out_of_order_stats(read_reports(spark, data_dir))


def meter_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rides with fast, slow or reset meter clocks, and report the revenue assigned to the wrong windows."""
    return delivery.estimate_clock_offsets(read_reports(spark, data_dir))


def report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored report's event and arrival times in epoch milliseconds, and the delay between them."""
    return read_reports(spark, data_dir).select(
        "report_id",
        unix_millis("event_ts").alias("event_ms"),
        unix_millis("arrival_ts").alias("arrival_ms"),
        millis_between("event_ts", "arrival_ts").alias("delay_ms"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail report delay per minute, to show when the allowed lateness is too low."""
    return sketches.estimate_delay_quantiles(read_reports(spark, data_dir))


def approx_heavy_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter ride ids, such as a placeholder shared by many meters."""
    return sketches.find_frequent_ride_ids(read_reports(spark, data_dir))


def ride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 10% of rides, keeping all of their reports, for map displays and trial runs."""
    sampled = rides.sample_rides(read_reports(spark, data_dir))
    return sampled.select("report_id", "ride_id", "event_ts", "latitude", "longitude")
