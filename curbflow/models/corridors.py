"""Cluster rides by route shape to find the fleet's most travelled corridors.

Each track is parameterised from 0 to 1 by distance driven, making it independent of speed and reporting rate.
Its *shape* is the vector of its first few Legendre coefficients. These are sums over legs, so no task has to
collect a whole track. The Euclidean distance between two shapes is the RMS distance between the smoothed tracks.
"""

from __future__ import annotations

import json
import math

from numpy.polynomial import Legendre, Polynomial
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, desc, expr, from_json, lit

from curbflow.functions import grid
from curbflow.functions.geo import EARTH_RADIUS_METRES, UNIT_AXES, no_signal_sql
from curbflow.operators.rides import filter_ride_events
from curbflow.operators.tracks import MAX_PLAUSIBLE_SPEED, Tracks
from curbflow.storage import checkpointed

# Degrees 0 to 3 capture position, direction, bend and S-bend.
NUM_BASIS_TERMS = 4

NUM_CLUSTERS = 50

# k-means has converged once no centroid moves further than this.
_TOLERANCE_METRES = 25.0

_NO_SHAPE_REASON_SQL = """CASE WHEN path_metres IS NULL THEN 'no_signal' WHEN impossible >= 0.5 THEN 'impossible_legs'
                    WHEN path_metres < 1 THEN 'never_moved' END"""

# Orthonormal polynomials on [0, 1].
_BASIS = [
    Legendre.basis(degree, domain=[0, 1]).convert(kind=Polynomial)
    * math.sqrt(2 * degree + 1)
    for degree in range(NUM_BASIS_TERMS)
]


def compute_route_shapes(reports: DataFrame) -> DataFrame:
    """Compute `path_metres` and `shape` for each ride with a GPS fix. `reason` explains a null shape."""
    no_signal = expr(no_signal_sql("latitude", "longitude"))
    no_signal_rides = (
        filter_ride_events(reports)
        .filter(grid.is_valid_position() & no_signal)
        .select("ride_id")
        .distinct()
    )
    tracks = Tracks.of(reports.filter(~no_signal))
    legs = tracks.legs().withColumn(
        "driven", expr(f"if(metres / seconds <= {MAX_PLAUSIBLE_SPEED}, metres, 0)")
    )
    midpoints = {
        axis: expr(
            f"{EARTH_RADIUS_METRES / 2}D * ({template.format('previous')} + {template.format('fix')})"
        )
        for axis, template in UNIT_AXES.items()
    }
    # Integrate position * distance**(power - 1), approximating each leg's position by its midpoint.
    moments = [
        expr(
            f"sum({axis} * (pow(reached, {power}) - pow(reached - driven, {power}))) / {power} AS {axis}{power}"
        )
        for axis in UNIT_AXES
        for power in range(1, NUM_BASIS_TERMS + 1)
    ]
    coefficients = [
        " + ".join(
            f"{factor!r}D * {axis}{power} / pow(path_metres, {power})"
            for power, factor in enumerate(term.coef.tolist(), start=1)
        )
        for axis in UNIT_AXES
        for term in _BASIS
    ]
    return (
        tracks.ordering.with_running_sum(legs, "driven", "reached")
        .withColumns(midpoints)
        .groupBy("ride_id")
        .agg(
            F.max("reached").alias("path_metres"),
            expr("avg(double(driven < metres)) AS impossible"),
            *moments,
        )
        .join(no_signal_rides, "ride_id", "full")
        .withColumn("reason", expr(_NO_SHAPE_REASON_SQL))
        .withColumn(
            "shape", expr(f"if(reason IS NULL, array({', '.join(coefficients)}), NULL)")
        )
        .select("ride_id", "path_metres", "shape", "reason")
    )


def cluster_routes(
    shapes: DataFrame, groups: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Return each ride's cluster, the cluster's corridor and the ride's distance from that corridor.

    A corridor is described by its start, midpoint and end. There are `groups` clusters, numbered by descending
    size, unless there are fewer distinct shapes. The corridors are collected to the driver and sent to every task.
    Rides without a shape keep their `reason` and get null cluster columns.
    """
    shapes = checkpointed(shapes)
    rides = shapes.filter("reason IS NULL").withColumn(
        "features", array_to_vector(col("shape"))
    )
    assignments, centres = _fit_kmeans(rides, groups, seed)
    cluster_sizes = (
        assignments.groupBy("cluster")
        .count()
        .orderBy(desc("count"), "cluster")
        .collect()
    )
    corridors = {
        cluster: {"group_no": rank, "group_rides": size, "centre": centres[cluster]}
        for rank, (cluster, size) in enumerate(cluster_sizes, start=1)
    }
    schema = (
        "map<string, struct<group_no int, group_rides bigint, centre array<double>>>"
    )
    corridor = from_json(lit(json.dumps(corridors)), schema)[
        col("cluster").cast("string")
    ]
    squared_distance = " + ".join(
        f"pow(shape[{i}] - centre[{i}], 2)"
        for i in range(len(UNIT_AXES) * NUM_BASIS_TERMS)
    )
    with_corridor = assignments.withColumn("corridor", corridor).select(
        "*", "corridor.*"
    )
    return with_corridor.selectExpr(
        "ride_id",
        "group_no",
        "group_rides",
        "path_metres",
        f"sqrt({squared_distance}) AS metres_off_corridor",
        *_corridor_point_sql("from", 0.0),
        *_corridor_point_sql("via", 0.5),
        *_corridor_point_sql("to", 1.0),
    ).unionByName(
        shapes.filter("reason IS NOT NULL").drop("shape"), allowMissingColumns=True
    )


def _fit_kmeans(
    rides: DataFrame, num_clusters: int, seed: int
) -> tuple[DataFrame, list[list[float]]]:
    """Return the rides with a `cluster` column, and the cluster centres.

    Spark's k-means needs at least two distinct shapes, so a single cluster is handled separately.
    """
    count, min_shape, max_shape = rides.selectExpr(
        "count(*)", "min(shape)", "max(shape)"
    ).first()
    if min_shape == max_shape or num_clusters == 1:
        mean = rides.select(
            array(
                *(avg(col("shape")[i]) for i in range(len(UNIT_AXES) * NUM_BASIS_TERMS))
            )
        ).first()
        return rides.withColumn("cluster", lit(0)), list(mean) if count else []
    model = KMeans(
        k=num_clusters, seed=seed, tol=_TOLERANCE_METRES, predictionCol="cluster"
    ).fit(rides)
    return model.transform(rides), [
        centre.tolist() for centre in model.clusterCenters()
    ]


def _corridor_point_sql(prefix: str, fraction: float) -> list[str]:
    """Build SQL for the latitude and longitude at `fraction` of the way along the `centre` shape."""
    x, y, z = (
        " + ".join(
            f"centre[{axis * NUM_BASIS_TERMS + degree}] * {float(term(fraction))!r}D"
            for degree, term in enumerate(_BASIS)
        )
        for axis in range(len(UNIT_AXES))
    )
    return [
        f"degrees(atan2({z}, hypot({x}, {y}))) AS {prefix}_lat",
        f"degrees(atan2({y}, {x})) AS {prefix}_lon",
    ]
