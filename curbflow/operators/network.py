"""Graph algorithms over the fleet's transitions between adjacent cells.

A cell has at most eight neighbours regardless of how many rides cross it, so the graph has no key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, desc, expr, lit, struct, when

from curbflow.functions import grid
from curbflow.functions.grid import CELL_SIZE
from curbflow.operators import kernels
from curbflow.operators.medians import compute_median_bounds
from curbflow.operators.tracks import MAX_GAP_SECONDS, Tracks
from curbflow.storage import checkpointed

# Shortest paths are computed in map tiles of 2**4 cells per side.
TILE_BITS = 4

# Checkpoint after this many iterations to truncate the lineage.
_STEPS_PER_CHECKPOINT = 5

_ADJACENT_CELLS_SQL = (
    "greatest(abs(lat_idx - from_lat_idx), abs(lon_idx - from_lon_idx)) = 1"
)


def count_cell_transitions(
    tracks: Tracks, cell_size: int = CELL_SIZE, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Count the legs from each `source` cell to each adjacent `target` cell, keyed by packed cell ids."""
    return (
        tracks.cell_legs(cell_size)
        .filter(f"seconds <= {max_gap_seconds} AND {_ADJACENT_CELLS_SQL}")
        .groupBy(
            grid.pack_cell("from_lat_idx", "from_lon_idx").alias("source"),
            grid.pack_cell().alias("target"),
        )
        .count()
    )


def compute_pagerank(
    transitions_df: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Run exactly `iterations` PageRank steps over the output of `count_cell_transitions`.

    Returns each cell's score and its outgoing and incoming transition counts.

    Every step adds the same teleport and dangling-node mass to all cells, and computing that mass would take
    an extra job per step. Instead, a score is computed as a weighted sum of the cell's *inflows*: the mass that
    reaches it after k steps if every cell starts with 1. The weights are derived from the inflow totals, because
    scores sum to 1 after every step.
    """
    edges_df = checkpointed(_transition_probabilities(transitions_df))
    cells_df = edges_df.filter("source = target").selectExpr(
        "source AS cell", "moves_out", "moves_in"
    )
    inflows_df = cells_df.selectExpr("cell", "array(1D) AS inflow")
    for step in range(1, iterations + 1):
        inflow_history = expr("max(if(source = target, inflow, NULL))")
        next_inflow = damping * expr("sum(element_at(inflow, -1) * share)")
        inflows_df = (
            edges_df.join(
                inflows_df.withColumnRenamed("cell", "source").hint("shuffle_hash"),
                "source",
            )
            .groupBy(col("target").alias("cell"))
            .agg(array_append(inflow_history, next_inflow).alias("inflow"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
            inflows_df = checkpointed(inflows_df)
    totals = inflows_df.selectExpr(
        *(f"coalesce(sum(inflow[{step}]), 1)" for step in range(iterations + 1))
    ).first()
    score = sum(
        col("inflow")[step] * weight
        for step, weight in enumerate(_teleport_weights(totals))
    )
    joined_df = cells_df.join(inflows_df, "cell")
    return joined_df.select(
        *grid.unpack_cell("cell"), "moves_out", "moves_in", score.alias("score")
    )


def compute_travel_times_from_hub(
    tracks: Tracks, cell_size: int = CELL_SIZE, tile_bits: int = TILE_BITS
) -> DataFrame:
    """Compute the shortest travel time from the hub, the cell with the most fixes, to every reachable cell.

    An edge's weight is the median time, over its transitions, from entering the source to entering the target.
    """
    legs_df = tracks.cell_legs(cell_size).withColumn(
        "entry_ms", expr("if(enters, unix_millis(event_ts), NULL)")
    )
    is_transition = expr(_ADJACENT_CELLS_SQL)
    # Keep fixes that do not end a transition, with a null source, so that the same pass also finds the hub.
    counts_df = checkpointed(
        tracks.ordering.with_max_before(legs_df, "entry_ms", "previous_entry_ms")
        .groupBy(
            when(is_transition, grid.pack_cell("from_lat_idx", "from_lon_idx")).alias(
                "source"
            ),
            grid.pack_cell().alias("target"),
            when(is_transition, expr("entry_ms - previous_entry_ms")).alias("move_ms"),
        )
        .count()
    )
    fix_counts_df = counts_df.groupBy(col("target").alias("cell")).agg(
        F.sum("count").alias("fixes")
    )
    hub_df = fix_counts_df.orderBy(desc("fixes"), "cell").limit(1).select("cell")
    medians_df = compute_median_bounds(
        counts_df.filter("source IS NOT NULL"), ["source", "target"], "move_ms"
    )
    edges_df = medians_df.selectExpr("source", "target", "lower_middle AS link_ms")
    return compute_shortest_times(edges_df, hub_df, tile_bits).select(
        *grid.unpack_cell("cell"), "travel_ms"
    )


def compute_shortest_times(
    edges_df: DataFrame, origins_df: DataFrame, tile_bits: int = TILE_BITS
) -> DataFrame:
    """Compute `travel_ms`, the minimum total `link_ms` from any packed `cell` in `origins_df` to each reachable cell.

    Each iteration solves all paths within the tiles that contain frontier cells. Cells whose time improves from another
    tile form the next frontier, so the iteration count depends on a path's tile crossings rather than its edge count.
    """
    edges_df = checkpointed(
        edges_df.withColumn("tile", grid.cell_to_tile("source", tile_bits))
    )
    times_df = checkpointed(
        origins_df.selectExpr("cell", "0L AS travel_ms", "true AS is_news")
    )
    while True:
        frontier_df = times_df.filter("is_news").select(
            "cell", "travel_ms", grid.cell_to_tile("cell", tile_bits).alias("tile")
        )
        if frontier_df.isEmpty():
            return times_df.drop("is_news")
        candidates_df = (
            edges_df.groupBy("tile")
            .cogroup(frontier_df.groupBy("tile"))
            .applyInArrow(
                kernels.fastest_arrivals, "tile long, cell long, travel_ms long"
            )
            .select(
                "cell",
                "travel_ms",
                (grid.cell_to_tile("cell", tile_bits) != col("tile")).alias("is_news"),
            )
        )
        # False sorts first on ties, so only a strictly shorter time from another tile puts a cell on the frontier.
        times_df = checkpointed(
            candidates_df.unionByName(times_df.withColumn("is_news", lit(False)))
            .groupBy("cell")
            .agg(F.min(struct("travel_ms", "is_news")).alias("best"))
            .select("cell", "best.*")
        )


def _transition_probabilities(transitions_df: DataFrame) -> DataFrame:
    """Compute each edge's `share` of the outgoing transitions from its source.

    Every cell also gets a zero-probability self-loop, which carries its totals and keeps it in every iteration.
    """
    edges_sql = """inline(array(struct(source, target, count AS leaving, 0L AS entering),
                           struct(source, source AS target, 0L AS leaving, 0L AS entering),
                           struct(target AS source, target, 0L AS leaving, count AS entering)))"""
    return (
        transitions_df.selectExpr(edges_sql)
        .groupBy("source", "target")
        .agg(F.sum("leaving").alias("leaving"), F.sum("entering").alias("moves_in"))
        .withColumn("moves_out", F.sum("leaving").over(Window.partitionBy("source")))
        .withColumn("share", expr("leaving / greatest(moves_out, 1)"))
    )


def _teleport_weights(totals: Sequence[float]) -> list[float]:
    """Return the uniform mass added to every cell at each step, from the last step back to initialization."""
    weights: list[float] = []
    for _ in totals:
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, totals[1:])
        )
        weights.insert(0, (1 - propagated_mass) / totals[0])
    return weights
