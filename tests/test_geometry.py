"""Tests comparing graph algorithms and route simplification with brute-force reference implementations.

Tiles are kept small so that the test data crosses tile boundaries.
"""

import heapq
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from curbflow.functions import grid
from curbflow.operators import network, regions, tracks
from curbflow.operators.ordering import MAX_KEY_ROWS_SETTING
from curbflow.operators.tracks import Tracks
from curbflow.plans import tracks as plans
from curbflow.plans import tracks_sql
from curbflow.session import session_settings
from curbflow.sources.tables import read_reports
from tests.support import frame, report, collect_dicts, fetch_sql_rows, collect_tuples


def packed(lat_idx, lon_idx):
    return grid.packed_cell_offset(
        lat_idx + grid.INDEX_OFFSET, lon_idx + grid.INDEX_OFFSET
    )


def make_random_links(edge_probability, seed):
    """Generate random weighted edges between adjacent cells of a square spanning the equator and prime meridian."""
    rng = random.Random(seed)
    return [
        (
            packed(lat_idx, lon_idx),
            packed(lat_idx + lat_offset, lon_idx + lon_offset),
            rng.randint(0, 9),
        )
        for lat_idx in range(-9, 9)
        for lon_idx in range(-9, 9)
        for lat_offset in (-1, 0, 1)
        for lon_offset in (-1, 0, 1)
        if (lat_offset or lon_offset) and rng.random() < edge_probability
    ]


def dijkstra(edges, origin):
    adjacency = defaultdict(list)
    distances = {}
    queue = [(0, origin)]
    for source, target, weight in edges:
        adjacency[source].append((target, weight))
    while queue:
        cost, cell = heapq.heappop(queue)
        if cell not in distances:
            distances[cell] = cost
            for target, weight in adjacency[cell]:
                heapq.heappush(queue, (cost + weight, target))
    return distances


@pytest.mark.parametrize("links_per_task", [1_000, 40, 0])
def test_connected_components_cross_tile_boundaries(spark, links_per_task):
    chain = [
        (packed(20, lon_idx), packed(20, lon_idx + 1), 0)
        for lon_idx in range(-200, 200)
    ]
    edges = [
        *make_random_links(0.1, seed=1),
        *chain,
        (packed(50, 50), packed(50, 50), 0),
    ]
    undirected_edges = edges + [(target, source, 0) for source, target, _ in edges]
    components_df = regions.find_connected_components(
        spark.createDataFrame([edge[:2] for edge in edges], "source long, target long"),
        2,
        links_per_task,
    )
    expected = {
        (cell, min(dijkstra(undirected_edges, cell))) for cell, *_ in undirected_edges
    }
    assert collect_tuples(components_df, "cell", "root") == sorted(expected)


def test_shortest_times_match_dijkstra_across_tile_boundaries(spark):
    origin = packed(0, 0)
    edges = [
        *make_random_links(0.35, seed=2),
        (origin, packed(0, 1), 3),
        (origin, packed(-1, 0), 5),
    ]
    shortest_times_df = network.compute_shortest_times(
        spark.createDataFrame(edges, "source long, target long, link_ms long"),
        spark.createDataFrame([(origin,)], "cell long"),
        tile_bits=3,
    )
    expected = dijkstra(edges, origin)
    assert len(expected) > 200
    assert collect_tuples(shortest_times_df) == sorted(expected.items())


def test_pagerank_matches_power_iteration(spark):
    edges = [
        (source, target, weight + 1)
        for source, target, weight in make_random_links(0.2, seed=3)
    ]
    cells = {cell for edge in edges for cell in edge[:2]}
    out_weights = Counter()
    for source, _, count in edges:
        out_weights[source] += count
    scores = dict.fromkeys(cells, 1 / len(cells))
    for _ in range(7):
        dangling_mass = sum(scores[cell] for cell in cells if not out_weights[cell])
        next_scores = dict.fromkeys(cells, (0.15 + 0.85 * dangling_mass) / len(cells))
        for source, target, count in edges:
            next_scores[target] += 0.85 * scores[source] * count / out_weights[source]
        scores = next_scores
    edges_df = spark.createDataFrame(edges, "source long, target long, count long")
    actual = [
        score
        for *_, score in collect_tuples(
            network.compute_pagerank(edges_df, iterations=7)
        )
    ]
    assert actual == pytest.approx([scores[cell] for cell in sorted(cells)], rel=1e-12)


def distance_to_segment(fix, start, end):
    (x, y), (dx, dy) = (
        [point[axis] - start[axis] for axis in ("longitude", "latitude")]
        for point in (fix, end)
    )
    projection = (
        min(1, max(0, (x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    )
    return math.hypot(x - projection * dx, y - projection * dy)


def count_required_inner_fixes(track):
    distances = [distance_to_segment(fix, track[0], track[-1]) for fix in track[1:-1]]
    if max(distances, default=0) <= tracks.SIMPLIFY_TOLERANCE_DEGREES:
        return 0
    split_idx = distances.index(max(distances)) + 1
    return (
        1
        + count_required_inner_fixes(track[: split_idx + 1])
        + count_required_inner_fixes(track[split_idx:])
    )


def check_routes_and_get_fix_ratio(simplified_df, data_dir):
    """Assert that every simplified route keeps its endpoints and stays within tolerance of the original track.

    Return the ratio of retained GPS fixes to the number retained by recursive Douglas-Peucker.
    """
    retained_fixes = collect_dicts(simplified_df)
    tracks_by_ride = defaultdict(list)
    retained_by_id = {fix["report_id"]: fix for fix in retained_fixes}
    for fix in sorted(
        fetch_sql_rows(tracks_sql.FIXES, data_dir), key=lambda fix: fix["event_ts"]
    ):
        tracks_by_ride[fix["ride_id"]].append(fix)
    retained_count = reference_count = 0
    for track in tracks_by_ride.values():
        retained_indexes = [
            index
            for index, fix in enumerate(track)
            if retained_by_id.get(fix["report_id"]) == fix
        ]
        assert (retained_indexes[0], retained_indexes[-1]) == (0, len(track) - 1)
        for start, end in pairwise(retained_indexes):
            deviations = (
                distance_to_segment(fix, track[start], track[end])
                for fix in track[start:end]
            )
            assert max(deviations) <= tracks.SIMPLIFY_TOLERANCE_DEGREES + 1e-9
        retained_count += len(retained_indexes)
        reference_count += min(2, len(track)) + count_required_inner_fixes(track)
    assert retained_count == len(retained_fixes)
    return retained_count / reference_count


def test_simplified_routes_are_within_tolerance_and_near_reference_size(
    spark, medium_dir
):
    simplified_df = plans.route_simplification(spark, medium_dir)
    assert check_routes_and_get_fix_ratio(simplified_df, medium_dir) == pytest.approx(
        1, abs=0.01
    )


def test_simplified_routes_are_within_tolerance_across_key_splits_chunks_and_batches(
    spark, odd_dir, cutting_keys
):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        simplified_df = tracks.simplify_routes(
            Tracks.of(read_reports(spark, odd_dir)), piece_fixes=16
        )
        assert check_routes_and_get_fix_ratio(simplified_df, odd_dir) < 1.5


def test_simplification_keeps_turning_point_and_drops_stationary_fixes(spark):
    offsets = [0, 1, 2, 3, 3, 3, 2, 1, 0]
    reports_df = frame(
        spark,
        [
            report(report_id=n, event=n, latitude=40 + offset / 100)
            for n, offset in enumerate(offsets)
        ],
    )
    assert collect_tuples(
        tracks.simplify_routes(Tracks.of(reports_df)), "report_id"
    ) == [(0,), (3,), (8,)]


@pytest.mark.parametrize("max_rows_per_key", [100_000, 1_000])
def test_chunking_retains_no_extra_fixes_on_long_simple_tracks(spark, max_rows_per_key):
    reports_df = spark.range(40_000).selectExpr(
        "id AS report_id",
        "if(id < 20000, 'parked', 'one turn') AS ride_id",
        "timestamp_seconds(id) AS event_ts",
        "40 + greatest(least(id, 31000), 20000) / 1e5 AS latitude",
        "-74 + greatest(id, 31000) / 1e5 AS longitude",
    )
    with session_settings(spark, {MAX_KEY_ROWS_SETTING: max_rows_per_key}):
        retained_ids = collect_tuples(
            tracks.simplify_routes(Tracks.of(reports_df)), "report_id"
        )
    assert retained_ids == [(0,), (19_999,), (20_000,), (31_000,), (39_999,)]
