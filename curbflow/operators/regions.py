"""Spatial clustering: connected regions of hotspot cells, and density-based clusters of pickup points."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr

from curbflow.functions import grid
from curbflow.operators import kernels
from curbflow.storage import checkpointed

# Initial tiles are 2**5 cells wide, so even a single city is spread across many tasks.
TILE_BITS = 5

# With at most this many cross-tile edges left, resolve them in one pass instead of in progressively larger tiles.
EDGES_PER_TASK = 100_000

_WHOLE_MAP_BITS = 31


def find_connected_components(
    edges: DataFrame, tile_bits: int = TILE_BITS, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `cell` in the undirected `source`-`target` edges to `root`, the smallest cell in its component.

    Edges connect nearby packed cells, so nearly all lie within one tile and are resolved locally. The rest
    then connect those tiles' roots and are resolved in tiles sixteen times as wide, and so on. The number
    of iterations is bounded by the size of the map, not by the graph's diameter.
    """
    edges, roots = checkpointed(edges), None
    while True:
        tile = grid.cell_to_tile("source", tile_bits)
        same_tile = tile == grid.cell_to_tile("target", tile_bits)
        tile_roots = (
            edges.filter(same_tile)
            .groupBy(tile)
            .applyInArrow(kernels.least_linked_cells, "cell long, root long")
        )
        if tile_bits == _WHOLE_MAP_BITS:
            return _compose_root_mappings(roots, tile_roots)
        tile_roots = checkpointed(tile_roots)
        roots = _compose_root_mappings(roots, tile_roots)
        edges = checkpointed(
            _replace_with_roots(
                _replace_with_roots(edges.filter(~same_tile), "source", tile_roots),
                "target",
                tile_roots,
            ).distinct()
        )
        edge_count = edges.count()
        if edge_count == 0:
            return roots
        tile_bits = (
            _WHOLE_MAP_BITS
            if edge_count <= edges_per_task
            else min(tile_bits + 4, _WHOLE_MAP_BITS)
        )


def find_hotspot_regions(
    reports: DataFrame, cell_size: int = 1_000, factor: int = 2
) -> DataFrame:
    """Group the cells with at least `factor` times the mean report count into contiguous regions."""
    counts = checkpointed(
        reports.filter(grid.is_valid_position())
        .select(grid.cell_of(cell_size))
        .groupBy(grid.pack_cell().alias("cell"))
        .agg(count("*").alias("report_count"))
    )
    cell_count, total_reports = counts.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(report_count), 0)"
    ).first()
    hotspots = counts.filter(
        col("report_count") >= -(-factor * total_reports // cell_count)
    )
    members = hotspots.join(
        find_connected_components(_build_neighbour_edges(hotspots, radius=1.5)), "cell"
    )
    regions = members.groupBy("root").agg(
        count("*").alias("region_cells"), F.sum("report_count").alias("region_reports")
    )
    return members.join(regions, "root").select(
        *grid.unpack_cell("cell"),
        "report_count",
        *grid.unpack_cell("root", prefix="region_"),
        "region_cells",
        "region_reports",
    )


def find_density_clusters(
    points: DataFrame,
    *,
    unit: int = 100,
    radius: int = 5,
    min_points: int = 4,
    one_in: int = 500,
) -> DataFrame:
    """Run DBSCAN (Ester et al., 1996) on points snapped to a grid of `unit` microdegrees.

    A core point has at least `min_points`, and at least 1 / `one_in` of all points, within `radius` units.
    Points in the same cell are aggregated into one weighted row, and neighbours are found through a fixed
    list of offsets, so even a dense taxi rank needs no pairwise join of points.
    """
    snapped = points.select("ride_id", "report_id", *grid.cell_of(unit))
    point_cells = checkpointed(
        snapped.select("ride_id", "report_id", grid.pack_cell().alias("cell"))
    )
    min_neighbours = max(min_points, math.ceil(point_cells.count() / one_in))
    offsets = explode(_neighbour_offsets(radius)).alias("offset")
    core_cells = checkpointed(
        point_cells.groupBy("cell")
        .agg(count("*").alias("points"), F.min("report_id").alias("least_id"))
        .select("*", offsets)
        .groupBy(expr("cell + offset AS cell"))
        .agg(
            expr("sum(points) AS neighbours"),
            expr("min(if(offset = 0, least_id, NULL)) AS least_id"),
        )
        .filter(f"least_id IS NOT NULL AND neighbours >= {min_neighbours}")
    )
    members = core_cells.join(
        find_connected_components(_build_neighbour_edges(core_cells, radius)), "cell"
    )
    cell_labels = (
        members.join(
            members.groupBy("root").agg(F.min("least_id").alias("cluster_id")), "root"
        )
        .select("cell", "cluster_id", offsets)
        .groupBy(expr("cell + offset AS cell"))
        .agg(
            expr("min(cluster_id) AS cluster_id"),
            expr("if(bool_or(offset = 0), 'core', 'border') AS role"),
        )
    )
    return point_cells.join(cell_labels, "cell", "left").selectExpr(
        "ride_id", "report_id", "coalesce(role, 'noise') AS role", "cluster_id"
    )


def _neighbour_offsets(radius: float) -> Column:
    """Return an array column of packed offsets to all cells within `radius`, including the cell itself."""
    deltas = range(-int(radius), int(radius) + 1)
    offsets = [
        grid.packed_cell_offset(north, east)
        for north in deltas
        for east in deltas
        if north**2 + east**2 <= radius**2
    ]
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")


def _build_neighbour_edges(cells: DataFrame, radius: float) -> DataFrame:
    """Build an edge from each cell to itself and to every cell in `cells` with a larger id within `radius`."""
    return (
        cells.select("cell", explode(_neighbour_offsets(radius)).alias("offset"))
        .filter("offset >= 0")
        .selectExpr("cell AS source", "cell + offset AS target")
        .join(cells.selectExpr("cell AS target"), "target", "left_semi")
    )


def _compose_root_mappings(roots: DataFrame | None, new_roots: DataFrame) -> DataFrame:
    """Remap the existing `roots` through `new_roots`, and add the cells that first appear in `new_roots`."""
    if roots is None:
        return new_roots
    joined = roots.join(
        new_roots.selectExpr("cell AS root", "root AS new_root"), "root", "full"
    )
    return joined.selectExpr(
        "coalesce(cell, root) AS cell", "coalesce(new_root, root) AS root"
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each cell in `column` with its root from `roots`, leaving unmatched cells unchanged."""
    lookup = roots.selectExpr(f"cell AS {column}", "root AS new_root")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("new_root", column))
        .drop("new_root")
    )
