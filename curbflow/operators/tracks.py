"""GPS track analysis for rides.

A *fix* is a report with a ride id, an event time and a valid position. Fixes are deduplicated by ride and
event time, keeping the first received. A *leg* connects two consecutive fixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hypot,
    least,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    unix_micros,
)

from curbflow.functions import grid
from curbflow.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
)
from curbflow.functions.geo import metres_between
from curbflow.functions.grid import CELL_SIZE
from curbflow.operators import kernels
from curbflow.operators.ordering import PartitionedOrdering
from curbflow.operators.rides import filter_ride_events
from curbflow.storage import checkpointed

# In metres per second. Higher speeds are treated as position errors.
MAX_PLAUSIBLE_SPEED = 60

# The path between two fixes is treated as unknown if the gap is longer than this.
MAX_GAP_SECONDS = 45

# In metres per second. The GPS drift of a stationary taxi stays below this.
STATIONARY_SPEED_THRESHOLD = 1

SIMPLIFY_TOLERANCE_DEGREES = 0.0002

# Simplification is quadratic in the worst case, so tracks are processed in chunks of at most this many fixes.
FIXES_PER_CHUNK = 4_096

# Cross-chunk segments are split at their farthest fix for this many passes, then bisected to bound the pass count.
_MAX_FARTHEST_POINT_PASSES = 16

_FIX_COLUMNS = ["report_id", "ride_id", "event_ts", "latitude", "longitude"]
_WITHIN_SEGMENT_SQL = "(a.event_ts < fix.event_ts AND fix.event_ts < b.event_ts)"


@dataclass(frozen=True)
class Tracks:
    """The valid positions of all rides and their event-time ordering. Operations along a track share one shuffle."""

    positions: DataFrame
    ordering: PartitionedOrdering

    @classmethod
    def of(cls, reports: DataFrame, carrying: Sequence[str] = ()) -> Tracks:
        """Build tracks from stored reports, passing through the extra columns named in `carrying`."""
        valid_positions = filter_ride_events(reports).filter(grid.is_valid_position())
        ordering = PartitionedOrdering.balanced(
            valid_positions, ["ride_id"], ["event_ts"]
        )
        return cls(valid_positions.select(*_FIX_COLUMNS, *carrying), ordering)

    def fixes(self) -> DataFrame:
        """Deduplicate positions by ride and event time, keeping the first received."""
        return self.ordering.without_ties(self.positions, "report_id")

    def legs(self) -> DataFrame:
        """Return each fix as the struct `fix`, with the `previous` and `next` fixes and its incoming leg.

        The leg's `metres` and `seconds` are null for a ride's first fix.
        """
        positions = self.positions.withColumn(
            "fix", struct("event_ts", "latitude", "longitude")
        )
        return self.ordering.with_neighbours(
            positions, "fix", tiebreak="report_id"
        ).withColumns(
            {
                "metres": metres_between("previous", "fix"),
                "seconds": micros_between("previous.event_ts", "event_ts")
                / MICROS_PER_SECOND,
            }
        )

    def cell_legs(self, cell_size: int = CELL_SIZE) -> DataFrame:
        """Return `legs` with the cells of the current and previous fix, and an `enters` flag set when they differ."""
        cell_columns = {
            "lat_idx": grid.cell_index("latitude", cell_size),
            "lon_idx": grid.cell_index("longitude", cell_size),
            "from_lat_idx": grid.cell_index("previous.latitude", cell_size),
            "from_lon_idx": grid.cell_index("previous.longitude", cell_size),
        }
        enters_cell = expr(
            "NOT (lat_idx <=> from_lat_idx AND lon_idx <=> from_lon_idx)"
        )
        return self.legs().withColumns(cell_columns).withColumn("enters", enters_cell)


def track_endpoint_sql(agg_func: str) -> str:
    """Return a SQL aggregate expression for the position of a ride's first (`min_by`) or last (`max_by`) fix."""
    return f"struct({agg_func}(latitude, event_ts) AS latitude, {agg_func}(longitude, event_ts) AS longitude)"


def ride_distances(tracks: Tracks, max_speed: float = MAX_PLAUSIBLE_SPEED) -> DataFrame:
    """Compute each ride's path length, excluding legs above `max_speed`, and the direct distance between its endpoints."""
    return (
        tracks.legs()
        .withColumn("speed", expr("metres / seconds"))
        .groupBy("ride_id")
        .agg(
            expr("count(*) AS fix_count"),
            expr(f"count_if(speed > {max_speed}) AS skipped_legs"),
            expr(f"sum(if(speed <= {max_speed}, metres, 0)) AS path_metres"),
            metres_between(
                track_endpoint_sql("min_by"), track_endpoint_sql("max_by")
            ).alias("direct_metres"),
        )
    )


def position_jumps(tracks: Tracks, max_speed: float = MAX_PLAUSIBLE_SPEED) -> DataFrame:
    """Find outlier fixes: both adjacent legs exceed `max_speed`, but going directly between the neighbours does not."""
    metrics = {
        "metres_out": metres_between("fix", "next"),
        "seconds_out": micros_between("event_ts", "next.event_ts") / MICROS_PER_SECOND,
        "metres_past": metres_between("previous", "next"),
        "seconds_past": micros_between("previous.event_ts", "next.event_ts")
        / MICROS_PER_SECOND,
    }
    return (
        tracks.legs()
        .filter(f"metres / seconds > {max_speed}")
        .withColumns(metrics)
        .filter(
            f"metres_out / seconds_out > {max_speed} AND metres_past / seconds_past <= {max_speed}"
        )
        .selectExpr(
            "report_id",
            "ride_id",
            "event_ts",
            "latitude",
            "longitude",
            "metres AS metres_in",
            "metres_out",
        )
    )


def compute_cell_speeds(
    tracks: Tracks,
    *,
    cell_size: int = CELL_SIZE,
    slot_seconds: int = 10 * MINUTE,
    max_gap: int = MAX_GAP_SECONDS,
    max_speed: float = MAX_PLAUSIBLE_SPEED,
) -> DataFrame:
    """Compute traffic speed per cell and event-time slot from the plausible legs that start there."""
    return (
        tracks.legs()
        .filter(f"seconds <= {max_gap} AND metres / seconds <= {max_speed}")
        .groupBy(
            floor_time("previous.event_ts", slot_seconds).alias("slot_start"),
            *grid.cell_of(cell_size, "previous.latitude", "previous.longitude"),
        )
        .agg(
            count("*").alias("leg_count"),
            F.sum("metres").alias("total_metres"),
            (
                F.sum(micros_between("previous.event_ts", "event_ts"))
                / MICROS_PER_SECOND
            ).alias("total_seconds"),
        )
        .withColumn("speed_kmh", expr("3.6D * total_metres / total_seconds"))
    )


def cell_visits(
    tracks: Tracks, cell_size: int = CELL_SIZE, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return each ride's numbered cell visits. A cell change or a gap longer than `max_gap` starts a new visit."""
    flagged_legs = tracks.cell_legs(cell_size).withColumn(
        "starts", expr(f"int(enters OR seconds > {max_gap})")
    )
    return (
        tracks.ordering.with_running_sum(flagged_legs, "starts", "visit_no")
        .groupBy("ride_id", "visit_no", "lat_idx", "lon_idx")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("fix_count"),
        )
    )


def ride_stops(
    tracks: Tracks,
    *,
    min_seconds: int = 30,
    speed_threshold: float = STATIONARY_SPEED_THRESHOLD,
    max_gap: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Find where and when each ride was stationary for at least `min_seconds`. A gap longer than `max_gap` ends a stop."""
    moving_flag = expr(
        f"int((seconds <= {max_gap} AND metres / seconds <= {speed_threshold}) IS NOT TRUE)"
    )
    return (
        tracks.ordering.with_running_sum(
            tracks.legs().withColumn("moves", moving_flag), "moves", "moves_so_far"
        )
        .filter("moves = 0")
        .groupBy("ride_id", "moves_so_far")
        .agg(
            F.min("previous.event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            min_by("previous.latitude", "event_ts").alias("latitude"),
            min_by("previous.longitude", "event_ts").alias("longitude"),
        )
        .withColumn(
            "seconds", micros_between("first_ts", "last_ts") / MICROS_PER_SECOND
        )
        .filter(f"seconds >= {min_seconds}")
        .drop("moves_so_far")
    )


def interpolate_playback_frames(
    tracks: Tracks, frame_seconds: int = 10, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Resample each track at multiples of `frame_seconds`, interpolating along legs of at most `max_gap` seconds."""
    step = frame_seconds * MICROS_PER_SECOND
    fraction = "(frame - unix_micros(previous.event_ts)) / (until - unix_micros(previous.event_ts))"
    position_exprs = [
        f"if(frame = until, {axis}, previous.{axis} + ({axis} - previous.{axis}) * ({fraction})) AS {axis}"
        for axis in ("latitude", "longitude")
    ]
    return (
        tracks.legs()
        .withColumn("until", unix_micros("event_ts"))
        .withColumn(
            "since",
            expr(
                f"if(seconds <= {max_gap}, unix_micros(previous.event_ts) + 1, until)"
            ),
        )
        .withColumn("first_frame", expr(f"since + pmod(-since, {step})"))
        .filter("first_frame <= until")
        .withColumn("frame", expr(f"explode(sequence(first_frame, until, {step}))"))
        .selectExpr(
            "ride_id",
            "timestamp_micros(frame) AS frame_ts",
            *position_exprs,
            "frame != until AS interpolated",
        )
    )


def simplify_routes(
    tracks: Tracks,
    tolerance: float = SIMPLIFY_TOLERANCE_DEGREES,
    piece_fixes: int = FIXES_PER_CHUNK,
) -> DataFrame:
    """Simplify each track to within `tolerance` degrees using the Douglas-Peucker algorithm (1973).

    Very long tracks are simplified in chunks. Chunk boundaries are not true vertices of the track, so the fixes from the
    last vertex of one chunk to the first of a later one are then simplified together, however many chunks they span.
    """
    window = tracks.ordering.window()
    is_long = (
        count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        > piece_fixes
    )
    chunks = (
        tracks.fixes()
        .withColumn("starts_piece", (row_number().over(window) - 1) % piece_fixes == 0)
        .withColumn(
            "in_pieces",
            (
                is_long
                if tracks.ordering.is_cut is None
                else is_long | tracks.ordering.is_cut
            ),
        )
        .sortWithinPartitions(*tracks.ordering.group, "event_ts")
        .select(*_FIX_COLUMNS, "starts_piece", "in_pieces", lit(True).alias("corner"))
    )
    simplified = checkpointed(
        chunks.mapInArrow(
            lambda batches: kernels.simplify_track_batches(batches, tolerance),
            chunks.schema,
        )
    )
    unchunked = simplified.filter("NOT in_pieces").select(_FIX_COLUMNS)
    chunked = simplified.filter("in_pieces")
    return (
        unchunked
        if chunked.isEmpty()
        else unchunked.unionByName(
            _simplify_across_chunks(chunked, tracks.ordering, tolerance)
        )
    )


def _simplify_across_chunks(
    fixes: DataFrame, ordering: PartitionedOrdering, tolerance: float
) -> DataFrame:
    """Keep each ride's endpoints, vertices and any fixes needed to meet `tolerance`. No task holds a whole segment."""
    fixes = fixes.selectExpr(
        "ride_id",
        "event_ts",
        "struct(event_ts, report_id, latitude, longitude) AS fix",
        "corner",
    )
    fixes = ordering.with_max_before(
        fixes.withColumn("corner", expr("if(corner, fix, NULL)")), "corner", "before"
    )
    fixes = checkpointed(fixes.selectExpr("struct(ride_id, before) AS segment", "fix"))
    endpoints = fixes.groupBy("segment").agg(
        expr("coalesce(segment.before, min(fix)) AS a"), expr("max(fix) AS b")
    )
    fixes = checkpointed(
        fixes.join(endpoints, "segment").select("segment.ride_id", "a", "b", "fix")
    )
    vertex_dfs = [fixes.filter(f"NOT {_WITHIN_SEGMENT_SQL}").select("ride_id", "fix")]
    while not (interior_fixes := fixes.filter(_WITHIN_SEGMENT_SQL)).isEmpty():
        midpoint_offset = "abs(2 * unix_micros(fix.event_ts) - unix_micros(a.event_ts) - unix_micros(b.event_ts))"
        sort_key = (
            "-distance"
            if len(vertex_dfs) <= _MAX_FARTHEST_POINT_PASSES
            else midpoint_offset
        )
        splits = checkpointed(
            interior_fixes.withColumn("distance", _distance_to_segment())
            .groupBy("ride_id", "a")
            .agg(
                expr("max(distance) AS distance"),
                expr(f"min(struct({sort_key}, fix)).fix AS split"),
            )
            .filter(col("distance") > tolerance)
        )
        vertex_dfs.append(splits.selectExpr("ride_id", "split AS fix"))
        new_endpoints = (
            "if(fix > split, split, a) AS a",
            "if(fix > split, b, split) AS b",
        )
        fixes = checkpointed(
            interior_fixes.join(splits, ["ride_id", "a"]).selectExpr(
                "ride_id", *new_endpoints, "fix"
            )
        )
    return reduce(DataFrame.union, vertex_dfs).select("ride_id", "fix.*")


def _distance_to_segment() -> Column:
    """Return the planar distance, in degrees, from `fix` to the segment between `a` and `b`."""
    x, y, dx, dy = (
        expr(f"{point}.{axis} - a.{axis}")
        for point in ("fix", "b")
        for axis in ("longitude", "latitude")
    )
    projection = least(
        greatest(try_divide(x * dx + y * dy, dx * dx + dy * dy), lit(0)), lit(1)
    )
    return hypot(x - projection * dx, y - projection * dy)
