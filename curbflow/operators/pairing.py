"""Spatiotemporal matching: find trips that could be pooled, and separate the tracks of meters that share an id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    unix_micros,
)

from curbflow.functions import grid
from curbflow.functions.clock import MICROS_PER_SECOND
from curbflow.functions.geo import SURFACE_AXES, distance_metres_sql
from curbflow.operators import kernels
from curbflow.operators.linking import TRACKLET_SCHEMA, PointLinker
from curbflow.operators.nearest import NearestSearchSpec, TargetIndex
from curbflow.operators.ordering import MAX_KEY_ROWS, MAX_KEY_ROWS_SETTING
from curbflow.operators.rides import filter_ride_events
from curbflow.operators.tracks import MAX_GAP_SECONDS
from curbflow.storage import checkpointed, stored

# Maximum index gap and distance (in microdegrees) between consecutive points from one meter.
_MAX_STEP = 3
_MAX_UNITS = 5_000
_REACH = {
    "idx": _MAX_STEP,
    "micros": MAX_GAP_SECONDS * MICROS_PER_SECOND,
    "north": _MAX_UNITS,
    "east": _MAX_UNITS,
}
_RADII = sorted(_MAX_UNITS >> shift for shift in range(0, _MAX_UNITS.bit_length(), 2))

# Tile width as a multiple of the search range. Larger tiles replicate fewer border points but put more rows in a task.
_TILE_REACHES = 5

# Largest tile linked in a single task, as a multiple of the per-key row limit.
_KEYS_PER_TILE = 5

# Expected number of rows in the skew detection sample for a ride at the row limit.
_HITS_PER_RIDE = 50

_SQUARED_UNITS = "(pow(place.north - other.north, 2) + pow(place.east - other.east, 2))"


def find_pooling_partners(
    trips: DataFrame, *, max_seconds: int = 120, max_metres: int = 300
) -> DataFrame:
    """Find each trip's best pooling partner: another trip with a similar start time and a nearby pickup and dropoff.

    Candidates are ranked by the sum of the two distances in whole metres, then by `pickup_id`.
    """
    endpoints = ("pickup", "dropoff")
    distance_exprs = [
        _rounded_distance_sql(f"place.{end}", f"other.{end}") for end in endpoints
    ]
    search_spec = NearestSearchSpec(
        earliest=-max_seconds * MICROS_PER_SECOND,
        latest=max_seconds * MICROS_PER_SECOND,
        distance=f"if(greatest({', '.join(distance_exprs)}) <= {max_metres}, {' + '.join(distance_exprs)}, NULL)",
        axes=[axis.format("{0}." + end) for end in endpoints for axis in SURFACE_AXES],
        radii=sorted(max_metres >> shift for shift in range(max_metres.bit_length())),
    )
    location_fields = ", ".join(
        f"struct({end}_lat AS latitude, {end}_lon AS longitude) AS {end}"
        for end in endpoints
    )
    point_exprs = (
        "0 AS key",
        "pickup_id AS id",
        f"struct({location_fields}) AS place",
        "unix_micros(pickup_ts) AS micros",
    )
    trips = checkpointed(trips.selectExpr(*point_exprs, "ride_id"))
    candidates = trips.selectExpr(
        "id AS target", "ride_id AS partner_id", "place AS other"
    )
    paired = trips.join(
        TargetIndex(trips, search_spec).nearest(trips).join(candidates, "target"),
        "id",
        "left",
    )
    distance_cols = (
        f"if(other IS NULL, NULL, {distance}) AS {end}_metres"
        for end, distance in zip(endpoints, distance_exprs)
    )
    return paired.selectExpr("ride_id", "partner_id", *distance_cols)


def assign_meter_tracks(reports: DataFrame) -> DataFrame:
    """Assign each distinct point of a ride to its meter's track, identified by the track's first report id.

    A point can follow another with the same ride id and passenger count if it is within the index, time and distance
    limits. Candidates are ranked by index gap, then distance, then `report_id`. Only mutual best matches are linked,
    so tracks never branch.

    Points are shuffled once, by tile, and linked into tracklets (partial tracks) within each tile. Only tracklets
    that may continue in another tile are merged afterwards.
    """
    points = (
        filter_ride_events(reports)
        .filter(grid.is_valid_position() & isnotnull("point_idx"))
        .select(
            "ride_id",
            col("report_id").alias("id"),
            coalesce("passenger_count", lit(1 << 32)).alias("passengers"),
            col("point_idx").cast("long").alias("idx"),
            unix_micros("event_ts").alias("micros"),
            grid.cell_index("latitude", 1).alias("north"),
            grid.cell_index("longitude", 1).alias("east"),
        )
    )
    points = stored(_build_tracklets(points))
    partial_points = points.filter("NOT whole")
    tails = partial_points.filter("after IS NOT NULL").selectExpr(
        "after AS id", "id AS before", "piece AS start"
    )
    tracklets = stored(
        _resolve_track_starts(
            partial_points.filter("id = piece").join(tails, ["id", "before"], "left")
        )
    )
    track_lengths = tracklets.groupBy("start").agg(expr("sum(size) AS length"))
    tracks = stored(
        tracklets.join(track_lengths, "start").selectExpr(
            "id AS piece", "start", "length"
        )
    )
    complete_points = points.filter("whole").selectExpr(
        "id report_id", "ride_id", "piece track_id", "size track_points"
    )
    return complete_points.union(
        partial_points.join(tracks, "piece").select("id", "ride_id", "start", "length")
    )


def _rounded_distance_sql(a: str, b: str) -> str:
    return f"floor({distance_metres_sql(f'{a}.latitude', f'{a}.longitude', f'{b}.latitude', f'{b}.longitude')} + 0.5)"


def _build_tracklets(points: DataFrame) -> DataFrame:
    """Assign each distinct point to a tracklet, returning rows in `TRACKLET_SCHEMA`.

    Each ride is a single tile unless sampling shows it is skewed; the tracks are the same either way. Tiles too
    large for one task fall back to a join-based search.
    """
    max_rows = int(
        points.sparkSession.conf.get(MAX_KEY_ROWS_SETTING, str(MAX_KEY_ROWS))
    )
    fraction = min(1.0, _HITS_PER_RIDE / max_rows)
    skewed_rides = _find_skewed_keys(
        points.sample(fraction, seed=1), "ride_id", max_rows * fraction
    )
    unskewed = points.join(skewed_rides, "ride_id", "left_anti").selectExpr(
        "*", "xxhash64(ride_id) AS tile", "true AS home"
    )
    tiled = _replicate_to_tiles(points.join(skewed_rides, "ride_id", "left_semi"))
    skewed_tiles = _find_skewed_keys(tiled, "tile", _KEYS_PER_TILE * max_rows)
    tracklets = (
        unskewed.unionByName(tiled.join(skewed_tiles, "tile", "left_anti"))
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            PointLinker(_MAX_STEP, MAX_GAP_SECONDS * MICROS_PER_SECOND, _RADII).pieces,
            TRACKLET_SCHEMA,
        )
    )
    return (
        tracklets
        if skewed_tiles.isEmpty()
        else tracklets.unionByName(
            _build_singleton_tracklets(tiled.join(skewed_tiles, "tile", "left_semi"))
        )
    )


def _find_skewed_keys(df: DataFrame, key: str, limit: float) -> DataFrame:
    """Return the values of `key` with more than `limit` rows. The threshold keeps them few enough to broadcast."""
    return broadcast(
        stored(df.groupBy(key).count().filter(col("count") > limit).select(key))
    )


def _replicate_to_tiles(points: DataFrame) -> DataFrame:
    """Assign each point a `home` tile by index, time and location, and replicate it to all other tiles in range."""
    replicated, home_conditions = points, []
    for axis, max_gap in _REACH.items():
        low, home, high = (
            f"({axis} + {shift}) div {_TILE_REACHES * max_gap}"
            for shift in (-max_gap, 0, max_gap)
        )
        replicated = replicated.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS {axis}_block"
        )
        home_conditions.append(f"{axis}_block = {home}")
    block_cols = ", ".join(f"{axis}_block" for axis in _REACH)
    return replicated.selectExpr(
        *points.columns,
        f"xxhash64(ride_id, {block_cols}) AS tile",
        f"{' AND '.join(home_conditions)} AS home",
    )


def _build_singleton_tracklets(tiled: DataFrame) -> DataFrame:
    """Build a single-point tracklet for each distinct home point, with its best predecessor and successor."""
    dedup_exprs = (
        "min(id) AS id",
        "min_by(passengers, id) AS passengers",
        "max(home) AS home",
    )
    points = stored(tiled.groupBy("ride_id", *_REACH).agg(*map(expr, dedup_exprs)))
    neighbour_exprs = (
        "min(if(step < 0, target, NULL)) AS before",
        "min(if(step > 0, target, NULL)) AS after",
    )
    neighbours = (
        _find_nearest_candidates(points).groupBy("id").agg(*map(expr, neighbour_exprs))
    )
    columns = (
        "ride_id",
        "idx",
        "id",
        "id AS piece",
        "1L AS size",
        "before",
        "after",
        "false AS whole",
    )
    return points.filter("home").join(neighbours, "id", "left").selectExpr(*columns)


def _find_nearest_candidates(points: DataFrame) -> DataFrame:
    """Find each home point's nearest `target` at the smallest `step` with a match. Backward searches negate time."""
    search_spec = NearestSearchSpec(
        earliest=0,
        latest=MAX_GAP_SECONDS * MICROS_PER_SECOND,
        distance=f"if({_SQUARED_UNITS} <= {_MAX_UNITS**2}, sqrt({_SQUARED_UNITS}), NULL)",
        axes=["{0}.north", "{0}.east"],
        radii=_RADII,
    )
    columns = (
        "struct(side, ride_id, passengers, idx + step AS idx) AS key",
        "id",
        "place",
        "side * micros AS micros",
    )
    points = points.selectExpr(
        "*", "struct(north, east) AS place", "explode(array(-1, 1)) AS side"
    )
    unmatched = points.filter("home")
    find_nearest = TargetIndex(
        points.selectExpr("*", "0 AS step").selectExpr(*columns), search_spec
    ).nearest
    results = []
    for step in range(1, _MAX_STEP + 1):
        matches = find_nearest(
            unmatched.selectExpr("*", f"side * {step} AS step").selectExpr(*columns)
        )
        results.append(matches.selectExpr("id", f"key.side * {step} AS step", "target"))
        unmatched = unmatched.join(
            matches.select("id", "key.side"), ["id", "side"], "left_anti"
        )
    return reduce(DataFrame.union, results)


def _resolve_track_starts(tracklets: DataFrame) -> DataFrame:
    """Update each tracklet's `start` from its predecessor, if any, to the first tracklet of its track.

    After sorting by ride and index, tracks contained in one batch are resolved locally. The rest use pointer
    jumping, which doubles the distance covered in each iteration.
    """
    sort_cols = ["ride_id", "idx", "id"]
    passthrough_cols = ["id", "size"]
    tracklets = stored(
        tracklets.selectExpr(
            *sort_cols,
            "size",
            "coalesce(start, id) AS start",
            "start IS NULL AS settled",
        )
    )
    ordered = (
        tracklets.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*passthrough_cols, "start", "settled")
    )
    tracklets = stored(
        ordered.mapInArrow(kernels.earliest_linked_points, ordered.schema)
    )
    while not (unresolved := tracklets.filter("NOT settled")).isEmpty():
        parents = tracklets.selectExpr(
            "id AS start", "struct(start, settled) AS onward"
        )
        tracklets = stored(
            tracklets.filter("settled").union(
                unresolved.join(parents, "start").select(*passthrough_cols, "onward.*")
            )
        )
    return tracklets
