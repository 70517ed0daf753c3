"""NumPy kernel that links the points of complete tiles into tracklets.

A tile holds the points it owns (`home`) plus halo copies of all other points within linking range. With DataFrame
operations, every index step and search radius would require another shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# `piece` is the id of the tracklet's first point and `size` is its point count. `before` and `after` are a point's best
# predecessor and successor, set only if another tile owns them. A tracklet with neither is a complete track (`whole`).
TRACKLET_SCHEMA = "ride_id string, idx long, id long, piece long, size long, before long, after long, whole boolean"

# A point with at most this many candidate spots in its own and the next period is matched by brute force.
_BRUTE_FORCE_THRESHOLD = 32

# Approximate number of distances computed at a time.
_MAX_CANDIDATE_PAIRS = 100_000

_NO_MATCH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PointLinker:
    """Links points into tracklets.

    A successor is at most `max_step` indexes and `max_micros` later, and within the last of the ascending `radii`.
    """

    max_step: int
    max_micros: int
    radii: Sequence[int]

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the deduplicated home points with their tracklet assignments.

        Input must be sorted by `tile`. Each batch's last tile is buffered, as it may continue in the next batch.
        """
        pending = []
        for batch in batches:
            tile = batch["tile"].to_numpy()
            last_start = np.searchsorted(tile, tile[-1])
            if last_start or (pending and pending[0]["tile"][0].as_py() != tile[0]):
                yield self._linked(
                    _deduplicate_points(
                        pa.concat_batches([*pending, batch.slice(0, last_start)])
                    )
                )
                pending = []
            pending.append(batch.slice(last_start))
        if pending:
            yield self._linked(_deduplicate_points(pa.concat_batches(pending)))

    def _linked(self, points: pa.RecordBatch) -> pa.RecordBatch:
        ids, key, micros, north, east = (
            points[name].to_numpy() for name in ("id", "key", "micros", "north", "east")
        )
        is_home = np.asarray(points["home"])
        row_idx = np.arange(len(ids))
        predecessor, successor = (
            self._followers(
                _SuccessorSearch(
                    sign * key, sign * micros, north, east, self.max_micros
                ),
                is_home,
            )
            for sign in (-1, 1)
        )
        root = np.where(
            (predecessor >= 0) & (successor[predecessor] == row_idx),
            predecessor,
            row_idx,
        )
        while (root[root] != root).any():
            root = root[root]
        enters_tile, leaves_tile = (
            (neighbour >= 0) & ~is_home[neighbour]
            for neighbour in (predecessor, successor)
        )
        columns = {name: points[name] for name in ("ride_id", "idx", "id")} | {
            "piece": ids[root],
            "size": np.bincount(root)[root],
            "before": pa.array(ids[predecessor], mask=~enters_tile),
            "after": pa.array(ids[successor], mask=~leaves_tile),
            "whole": ~np.isin(root, root[enters_tile | leaves_tile]),
        }
        order = np.argsort(root, kind="stable")
        return pa.record_batch(columns).take(order[is_home[order]])

    def _followers(self, search: _SuccessorSearch, is_home: np.ndarray) -> np.ndarray:
        """Return the row index of each home point's best successor, or -1 if there is none."""
        for step in range(1, self.max_step + 1):
            unmatched = search.among_few(
                np.flatnonzero(is_home & (search.best == _NO_MATCH)),
                step,
                self.radii[-1],
            )
            for radius in self.radii:
                if len(unmatched):
                    unmatched = search.within(unmatched, step, radius)
        return np.where(search.best == _NO_MATCH, -1, search.best % len(is_home))


class _SuccessorSearch:
    """Finds each point's nearest successor, whose `key` is greater by a given step. The lowest row index breaks ties.

    Points with the same key, location and period are grouped into one *spot* to avoid pairwise comparisons. A period
    is a time bucket of `max_micros`, so a successor is either late enough in the same period or early enough in the next.
    """

    def __init__(
        self,
        key: np.ndarray,
        micros: np.ndarray,
        north: np.ndarray,
        east: np.ndarray,
        max_micros: int,
    ):
        self._key = key
        self._north = north
        self._east = east
        self._length = max_micros
        self._period, self._moment = np.divmod(micros, max_micros)
        self._firsts, self._spot = _factorize_rows(key, self._period, north, east)

        # Sort each spot's points by time in both directions and compute the running minimum row index.
        sort_keys = np.concatenate(
            [
                self._offer(self._spot, period_delta, self._moment)
                for period_delta in (0, 1)
            ]
        )
        order = np.argsort(sort_keys)
        self._offers = sort_keys[order]
        group_offset = self._offers // max_micros * len(key)
        self._least = (
            np.minimum.accumulate(order % len(key) - group_offset) + group_offset
        )

        # Squared distance and row index of the best successor so far, packed into one integer.
        self.best = np.full(len(key), _NO_MATCH)

    def among_few(self, probes: np.ndarray, step: int, radius: int) -> np.ndarray:
        """Match probes that have few candidate spots by brute force, and return those that need a grid search."""
        spots, cells = self._sorted(self._firsts, 0, 0)
        starts, sizes = _find_cell_ranges(cells, self._cell(probes, step, 0, 0))
        self._compare(
            probes,
            spots,
            starts,
            np.where(sizes > _BRUTE_FORCE_THRESHOLD, 0, sizes),
            step,
            radius,
        )
        return probes[sizes > _BRUTE_FORCE_THRESHOLD]

    def within(self, probes: np.ndarray, step: int, radius: int) -> np.ndarray:
        """Search the four grid cells that cover `radius` around each probe, and return the unmatched probes."""
        spots = self._firsts[np.isin(self._key[self._firsts], self._key[probes] + step)]
        cell_size = 2 * radius
        spots, cells = self._sorted(
            spots, self._north[spots] // cell_size, self._east[spots] // cell_size
        )
        for dy, dx in product((-radius, radius), repeat=2):
            query_cells = self._cell(
                probes,
                step,
                (self._north[probes] + dy) // cell_size,
                (self._east[probes] + dx) // cell_size,
            )
            self._compare(
                probes, spots, *_find_cell_ranges(cells, query_cells), step, radius
            )
        return probes[self.best[probes] == _NO_MATCH]

    def _cell(
        self,
        points: np.ndarray,
        step: int,
        row: np.ndarray | int,
        column: np.ndarray | int,
    ) -> np.ndarray:
        """Hash the key and grid cell so that the next period's hash is one greater. Collisions only add comparisons."""
        hashed = (
            (self._key[points] + step) * 0x2545F4914F6CDD1D
            + row * 0x5851F42D4C957F2D
            + column * 0x14057B7EF767814F
        )
        return (hashed >> 1) + self._period[points]

    def _sorted(
        self, spots: np.ndarray, row: np.ndarray | int, column: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        cells = self._cell(spots, 0, row, column)
        order = np.argsort(cells)
        return spots[order], cells[order]

    def _offer(
        self, spot: np.ndarray, period_delta: np.ndarray | int, time_offset: np.ndarray
    ) -> np.ndarray:
        """Build a sort key that, within a spot, puts points in the time window of a probe at `time_offset` first."""
        return (2 * spot + period_delta) * self._length + np.where(
            period_delta, time_offset, self._length - 1 - time_offset
        )

    def _compare(
        self,
        probes: np.ndarray,
        spots: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        step: int,
        radius: int,
    ) -> None:
        """Update each probe's best match from its range of `spots`, given by `starts` and `sizes`."""
        for chunk in np.split(
            np.arange(len(probes)),
            np.flatnonzero(np.diff(np.cumsum(sizes) // _MAX_CANDIDATE_PAIRS)) + 1,
        ):
            counts = sizes[chunk]
            probe = np.repeat(probes[chunk], counts)
            candidate = spots[
                np.arange(len(probe))
                + np.repeat(starts[chunk] + counts - np.cumsum(counts), counts)
            ]
            dist_sq = (self._north[probe] - self._north[candidate]) ** 2 + (
                self._east[probe] - self._east[candidate]
            ) ** 2
            in_radius = dist_sq <= radius**2
            probe = probe[in_radius]
            candidate = candidate[in_radius]
            dist_sq = dist_sq[in_radius]
            period_delta = self._period[candidate] - self._period[probe]
            query_keys = self._offer(
                self._spot[candidate], period_delta, self._moment[probe]
            )
            last_idx = np.searchsorted(self._offers, query_keys, "right") - 1
            is_match = (
                (self._key[candidate] == self._key[probe] + step)
                & (period_delta >= 0)
                & (period_delta <= 1)
            )
            is_match &= (
                self._offers[last_idx] // self._length == query_keys // self._length
            )
            np.minimum.at(
                self.best,
                probe[is_match],
                (dist_sq * len(self.best) + self._least[last_idx])[is_match],
            )


def _deduplicate_points(points: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first report of each point, sorted by id, and add a linking `key`.

    The key packs the link group (tile, ride and passenger count) above `idx`, so only points in one group can link.
    """
    points = points.sort_by([("id", "ascending"), ("home", "descending")])
    ride_codes = points["ride_id"].dictionary_encode().indices.to_numpy()
    _, ride_group = _factorize_rows(points["tile"].to_numpy(), ride_codes)
    _, link_group = _factorize_rows(ride_group, points["passengers"].to_numpy())
    first_rows, _ = _factorize_rows(
        ride_group,
        *(points[name].to_numpy() for name in ("idx", "micros", "north", "east")),
    )
    return points.append_column(
        "key", pa.array((link_group << 33) + points["idx"].to_numpy())
    ).take(np.sort(first_rows))


def _factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows and return each group's first row index and each row's group id."""
    order = np.lexsort(columns[::-1])
    is_first = np.concatenate(
        [[True], np.any([np.diff(column[order]) != 0 for column in columns], axis=0)]
    )
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_first) - 1
    return order[is_first], group_ids


def _find_cell_ranges(
    cells: np.ndarray, query_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the range in the sorted `cells` covering each query cell and its next period."""
    starts = np.searchsorted(cells, query_cells)
    return starts, np.searchsorted(cells, query_cells + 2) - starts
