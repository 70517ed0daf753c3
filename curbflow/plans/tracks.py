"""Plans that analyse ride GPS tracks and find common locations and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators import network, pairing, regions, tracks, trips
from curbflow.operators.tracks import Tracks
from curbflow.sources.tables import read_reports


def fleet_playback_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every ride at aligned 10-second intervals, for playback of the fleet's movement."""
    return tracks.interpolate_playback_frames(Tracks.of(read_reports(spark, data_dir)))


def cell_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic speed per cell and 10-minute window from each ride's consecutive positions."""
    return tracks.compute_cell_speeds(Tracks.of(read_reports(spark, data_dir)))


def cell_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's sequence of grid cell visits."""
    return tracks.cell_visits(Tracks.of(read_reports(spark, data_dir)))


def ride_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of stops lasting at least 30 seconds, which indicate queues and congestion."""
    return tracks.ride_stops(Tracks.of(read_reports(spark, data_dir)))


def ride_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ride's driven distance with the straight-line distance from its first to its last position."""
    return tracks.ride_distances(Tracks.of(read_reports(spark, data_dir)))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-point GPS outliers that a ride could not have reached and left again, which distort the heatmap."""
    return tracks.position_jumps(Tracks.of(read_reports(spark, data_dir)))


def shared_id_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the track of the taxi that sent it, even when several meters share a ride id."""
    return pairing.assign_meter_tracks(read_reports(spark, data_dir))


def route_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points needed to draw it."""
    return tracks.simplify_routes(Tracks.of(read_reports(spark, data_dir)))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by PageRank over the fleet's cell-to-cell transitions."""
    return network.compute_pagerank(
        network.count_cell_transitions(Tracks.of(read_reports(spark, data_dir)))
    )


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest observed travel time from the busiest cell to every reachable cell."""
    return network.compute_travel_times_from_hub(
        Tracks.of(read_reports(spark, data_dir))
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent busy cells of a fine-grained heatmap into hotspot regions of any shape."""
    return regions.find_hotspot_regions(read_reports(spark, data_dir))


def pickup_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest pickup locations by density-based clustering, independent of cell boundaries."""
    return regions.find_density_clusters(
        trips.get_pickup_points(read_reports(spark, data_dir))
    )
