"""NumPy kernels that tasks run on a single map tile, or on a batch of points or track chunks.

Each kernel iterates until convergence, which would cost a shuffle per iteration with DataFrame operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNREACHED = np.iinfo(np.int64).max


def least_linked_cells(links: pa.Table) -> pa.Table:
    """Label each `cell` of the undirected `links` with `root`, the smallest cell in its connected component."""
    cells, source, target = _encode_edges(links)
    root = np.arange(len(cells))
    while (root[source] != root[target]).any():
        edge_roots = root[source], root[target]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"cell": cells, "root": cells[root]})


def fastest_arrivals(links: pa.Table, seeds: pa.Table) -> pa.Table:
    """Compute the shortest `travel_ms` to each `cell` reachable over a tile's `links` from the seed cells and times."""
    if not links.num_rows or not seeds.num_rows:
        return pa.table(
            dict.fromkeys(("tile", "cell", "travel_ms"), np.empty(0, np.int64))
        )
    cells, source, target = _encode_edges(links)
    link_ms = links["link_ms"].to_numpy()
    travel_ms = np.full(len(cells), _UNREACHED)
    _, seed_nodes, seed_rows = np.intersect1d(
        cells, seeds["cell"].to_numpy(), return_indices=True
    )
    travel_ms[seed_nodes] = seeds["travel_ms"].to_numpy()[seed_rows]
    frontier = travel_ms < _UNREACHED
    while frontier.any():
        active_edges = frontier[source]
        previous_ms = travel_ms.copy()
        np.minimum.at(
            travel_ms,
            target[active_edges],
            previous_ms[source[active_edges]] + link_ms[active_edges],
        )
        frontier = travel_ms < previous_ms
    tile = np.full(len(cells), links["tile"][0].as_py())
    return pa.table({"tile": tile, "cell": cells, "travel_ms": travel_ms}).filter(
        travel_ms < _UNREACHED
    )


def earliest_linked_points(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each point's `start` by pointer jumping over the `id`s in its batch, propagating `settled` with it."""
    for batch in batches:
        parent = pc.index_in(batch["start"], batch["id"]).fill_null(-1).to_numpy()
        root = np.where(parent < 0, np.arange(len(parent)), parent)
        while (root[root] != root).any():
            root = root[root]
        resolved = {name: batch[name].take(root) for name in ("start", "settled")}
        yield pa.record_batch(
            [resolved.get(name, batch[name]) for name in batch.column_names],
            schema=batch.schema,
        )


def simplify_track_batches(
    batches: Iterable[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify consecutive track chunks. Each batch's last chunk is buffered, as it may continue in the next batch."""
    pending = None
    for batch in batches:
        fixes = batch if pending is None else pa.concat_batches([pending, batch])
        last_start = _chunk_start_indices(fixes)[-1]
        complete = fixes.slice(0, last_start)
        pending = fixes.slice(last_start)
        if complete.num_rows:
            yield _simplify_batch(complete, tolerance)
    if pending is not None:
        yield _simplify_batch(pending, tolerance)


def _simplify_batch(fixes: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    """Keep the fixes selected by Douglas-Peucker and flag each chunk's interior vertices as `corner`.

    Chunks of a split track (`in_pieces`) also keep all fixes before their first and after their last interior vertex.
    """
    keep_mask = _douglas_peucker_mask(fixes, tolerance)
    starts = _chunk_start_indices(fixes)
    is_corner = keep_mask.copy()
    is_corner[starts] = is_corner[starts - 1] = False
    corner_count = np.cumsum(is_corner)
    sizes = np.diff(starts, append=len(is_corner))
    in_end_segment = (corner_count == np.repeat(corner_count[starts], sizes)) | (
        corner_count == np.repeat(corner_count[starts + sizes - 1], sizes)
    )
    flagged = fixes.drop_columns("corner").append_column("corner", pa.array(is_corner))
    return flagged.filter(keep_mask | in_end_segment & np.asarray(fixes["in_pieces"]))


def _douglas_peucker_mask(fixes: pa.RecordBatch, tolerance: float) -> np.ndarray:
    """Return a mask of the fixes kept by vectorized Douglas-Peucker simplification.

    Starting from the chunk endpoints, each pass splits every segment that exceeds `tolerance` at its farthest fix.
    """
    points = fixes["longitude"].to_numpy() + 1j * fixes["latitude"].to_numpy()
    keep_mask = np.zeros(len(points), dtype=bool)
    starts = _chunk_start_indices(fixes)
    keep_mask[starts] = keep_mask[starts - 1] = True
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        vertices = np.flatnonzero(keep_mask)
        segment = np.searchsorted(vertices, pending)
        distance = _distance_to_segment(
            points[pending], points[vertices[segment - 1]], points[vertices[segment]]
        )
        max_distance = np.zeros(len(vertices))
        np.maximum.at(max_distance, segment, distance)
        needs_split = max_distance[segment] > tolerance
        candidates = np.flatnonzero(needs_split & (distance == max_distance[segment]))
        _, first_per_segment = np.unique(segment[candidates], return_index=True)
        keep_mask[pending[candidates[first_per_segment]]] = True
        pending = pending[needs_split & ~keep_mask[pending]]
    return keep_mask


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    projection = np.divide(
        point - start, end - start, out=np.zeros_like(point), where=end != start
    ).real
    return np.abs(point - start - np.clip(projection, 0, 1) * (end - start))


def _chunk_start_indices(fixes: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(fixes["starts_piece"].to_numpy(zero_copy_only=False))


def _encode_edges(links: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct cells, and each edge's source and target as indices into them."""
    endpoints = np.concatenate([links["source"].to_numpy(), links["target"].to_numpy()])
    cells, indices = np.unique(endpoints, return_inverse=True)
    return cells, indices[: links.num_rows], indices[links.num_rows :]
