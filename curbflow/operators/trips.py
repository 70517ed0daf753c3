"""Build trips by pairing each ride's first pickup with its last dropoff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from curbflow.functions import grid
from curbflow.functions.clock import MICROS_PER_SECOND, micros_between
from curbflow.functions.grid import CELL_SIZE
from curbflow.functions.money import finite_or_null
from curbflow.operators.medians import compute_median_bounds
from curbflow.operators.picking import keep_first
from curbflow.operators.rides import filter_ride_events


def build_trips(reports: DataFrame) -> DataFrame:
    """Return one row per ride whose last dropoff is later than its first pickup, ignoring invalid positions.

    Uses an aggregation instead of a join to avoid row explosion for rides with many pickups and dropoffs.
    On a stream a trip can only get longer, so an updated row always replaces the earlier one.
    """
    pickup = "struct(event_ts, report_id, latitude, longitude, passenger_count)"
    dropoff = (
        "struct(event_ts, report_id, latitude, longitude, meter_reading, arrival_ts)"
    )
    return (
        filter_ride_events(reports)
        .filter(grid.is_valid_position() & expr("ride_status IN ('pickup', 'dropoff')"))
        .groupBy("ride_id")
        .agg(
            expr(f"min(if(ride_status = 'pickup', {pickup}, NULL)) AS pickup"),
            expr(f"max(if(ride_status = 'dropoff', {dropoff}, NULL)) AS dropoff"),
        )
        .filter("dropoff.event_ts > pickup.event_ts")
        .selectExpr(
            "ride_id",
            "pickup.report_id AS pickup_id",
            "pickup.event_ts AS pickup_ts",
            "pickup.latitude AS pickup_lat",
            "pickup.longitude AS pickup_lon",
            "pickup.passenger_count",
            "dropoff.event_ts AS dropoff_ts",
            "dropoff.latitude AS dropoff_lat",
            "dropoff.longitude AS dropoff_lon",
            "dropoff.meter_reading AS fare",
            "dropoff.arrival_ts AS completed_at",
        )
    )


def get_pickup_points(reports: DataFrame) -> DataFrame:
    """Return each ride's first pickup report with a valid position."""
    pickups = filter_ride_events(reports).filter(
        grid.is_valid_position() & expr("ride_status = 'pickup'")
    )
    return keep_first(
        pickups.select("ride_id", "report_id", "event_ts", "latitude", "longitude"),
        ["ride_id"],
        ["event_ts", "report_id"],
    )


def aggregate_origin_destination_flows(
    trips: DataFrame, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Compute the trip count, exact median duration and mean fare per origin-destination cell pair."""
    coordinate_cols = {
        "from_lat_idx": "pickup_lat",
        "from_lon_idx": "pickup_lon",
        "to_lat_idx": "dropoff_lat",
        "to_lon_idx": "dropoff_lon",
    }
    group_keys = list(coordinate_cols)
    trip_cells = trips.select(
        *(
            grid.cell_index(coord_col, cell_size).alias(index_col)
            for index_col, coord_col in coordinate_cols.items()
        ),
        micros_between("pickup_ts", "dropoff_ts").alias("micros"),
        finite_or_null("fare").alias("fare"),
    )
    totals = trip_cells.groupBy(*group_keys).agg(
        count("*").alias("trip_count"), avg("fare").alias("mean_fare")
    )
    median_bounds = compute_median_bounds(
        trip_cells.groupBy(*group_keys, "micros").count(), group_keys, "micros"
    )
    return totals.join(median_bounds, group_keys).selectExpr(
        *group_keys,
        "trip_count",
        f"(lower_middle + upper_middle) / {2 * MICROS_PER_SECOND} AS median_seconds",
        "mean_fare",
    )
