"""Choose taxi stand locations by clustering pickup points."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from curbflow.functions.geo import no_signal_sql
from curbflow.storage import checkpointed

# A centre has converged once it is within this many degrees of the mean of its assigned pickups.
TOLERANCE_DEGREES = 0.001

Position = tuple[float, float]


def find_stand_centres(
    points: DataFrame, num_stands: int = 12, seed: int = 1
) -> DataFrame:
    """Return the k-means centres of the pickup points, numbered south to north, with ride count and squared error.

    Spark's k-means can stop with empty or unconverged clusters, so each centre is checked against its assigned
    points. Until all converge, centres move to their cluster means and missing ones are reseeded at the farthest
    points of the other clusters.
    """
    locations = checkpointed(
        points.filter(f"NOT {no_signal_sql('latitude', 'longitude')}")
        .groupBy("latitude", "longitude")
        .count()
    )
    num_clusters = min(num_stands, locations.count())
    centres = (
        _fit_kmeans(locations, num_stands, seed) if num_clusters > 1 else [(0.0, 0.0)]
    )
    while True:
        cluster_stats = _aggregate_by_nearest_centre(locations, sorted(set(centres)))
        clusters = cluster_stats.collect()
        if len(clusters) == num_clusters and all(
            math.dist(row.centre, row.mean) <= TOLERANCE_DEGREES for row in clusters
        ):
            return cluster_stats.select(
                "centre_no", "centre.*", "ride_count", "squared_error"
            )
        farthest_points = sorted((row.farthest for row in clusters), reverse=True)[
            : num_clusters - len(clusters)
        ]
        centres = [tuple(row.mean) for row in clusters] + [
            (point.latitude, point.longitude) for point in farthest_points
        ]


def _fit_kmeans(locations: DataFrame, num_clusters: int, seed: int) -> list[Position]:
    training = locations.select(
        array_to_vector(array("latitude", "longitude")).alias("features"), "count"
    )
    model = KMeans(
        k=num_clusters,
        weightCol="count",
        seed=seed,
        tol=TOLERANCE_DEGREES / 2,
        maxIter=100,
    ).fit(training)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _aggregate_by_nearest_centre(
    locations: DataFrame, centres: list[Position]
) -> DataFrame:
    """Assign each location to its nearest centre and return statistics for each non-empty cluster."""
    candidates_sql = ", ".join(
        f"""struct(pow(latitude - {lat!r}D, 2) + pow(longitude - {lon!r}D, 2) AS error, {centre_no} AS centre_no,
                   struct({lat!r}D AS latitude, {lon!r}D AS longitude) AS centre)"""
        for centre_no, (lat, lon) in enumerate(centres, start=1)
    )
    return (
        locations.selectExpr("*", f"array_min(array({candidates_sql})) AS nearest")
        .groupBy("nearest.centre_no", "nearest.centre")
        .agg(
            expr("sum(count) AS ride_count"),
            expr("sum(count * nearest.error) AS squared_error"),
            expr(
                "array(sum(count * latitude) / sum(count), sum(count * longitude) / sum(count)) AS mean"
            ),
            expr("max(struct(nearest.error, latitude, longitude)) AS farthest"),
        )
    )
