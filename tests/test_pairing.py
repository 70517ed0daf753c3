"""Tests for ride pooling and track assignment, on dense data that forces search pruning and on handwritten cases."""

import random

import pytest

from curbflow.operators import nearest, pairing, trips
from curbflow.operators.ordering import MAX_KEY_ROWS_SETTING
from curbflow.plans import rides, rides_sql, tracks, tracks_sql
from curbflow.session import session_settings
from tests.support import assert_equals_sql, frame, report, collect_tuples, write_tables


@pytest.fixture
def crowding(spark, cutting_keys, monkeypatch):
    monkeypatch.setattr(nearest, "SPOTS_PER_CELL", 8)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        yield


def random_position(rng, max_offset):
    """Return a fixed centre a third of the time, otherwise a point on a coarse grid around it, so ties are common."""
    lat_step, lon_step = (
        (0, 0) if rng.random() < 1 / 3 else (rng.randint(-6, 6), rng.randint(-6, 6))
    )
    return {
        "latitude": 40.75 + lat_step * max_offset / 6,
        "longitude": -73.98 + lon_step * max_offset / 6,
    }


def test_partners_match_sql_for_dense_and_colocated_trips(spark, crowding, tmp_path):
    rng, reports = random.Random(1), []
    for ride_idx, report_id in enumerate(rng.sample(range(500), 500)):
        second = 40 * rng.randint(0, 30)
        for offset, status in enumerate(("pickup", "dropoff")):
            ids = {"ride_id": str(ride_idx), "report_id": 2 * report_id + offset}
            reports.append(
                report(
                    event=second + offset,
                    ride_status=status,
                    **ids,
                    **random_position(rng, 0.004),
                )
            )
    data_dir = write_tables(tmp_path, reports)
    assert_equals_sql(
        rides.ride_pooling_partners(spark, data_dir),
        rides_sql.RIDE_POOLING_PARTNERS,
        data_dir,
    )


def test_distance_is_not_evaluated_beyond_search_radius(spark):
    delta_expr = "abs(place.x - other.x)"
    distance = f"if({delta_expr} > 101, raise_error('too far to be measured'), if({delta_expr} <= 100, {delta_expr}, NULL))"
    spec = nearest.NearestSearchSpec(
        earliest=-10, latest=10, distance=distance, axes=["{0}.x"], radii=[100]
    )
    points = spark.createDataFrame([(1, 0), (2, 100), (3, 290)], "id long, x long")
    points = points.selectExpr("0 AS key", "id", "struct(x) AS place", "0L AS micros")
    result = nearest.TargetIndex(points, spec).nearest(points)
    assert collect_tuples(result, "id", "target", "distance") == [
        (1, 2, 100),
        (2, 1, 100),
    ]


def test_partners_match_sql_at_global_grid_boundaries(spark, crowding, tmp_path):
    # Synthetic trips around the poles, the date line and the meridians where the search grid folds.
    centres = [
        (90, 0),
        (-90, 0),
        (0, 0),
        (51.5, 0),
        (0, 45),
        (60, -135),
        (-30, 90),
        (-17, 180),
    ]
    rng, reports = random.Random(4), []
    for ride_idx in range(480):
        centre_lat, centre_lon = centres[ride_idx % len(centres)]
        second = rng.randint(0, 600)
        lon_spread = 180 if abs(centre_lat) == 90 else 0.004
        for offset, status in enumerate(("pickup", "dropoff")):
            latitude = max(-90.0, min(90.0, centre_lat + rng.uniform(-0.004, 0.004)))
            longitude = (
                centre_lon + rng.uniform(-lon_spread, lon_spread) + 180
            ) % 360 - 180
            position = {"latitude": latitude, "longitude": longitude}
            reports.append(
                report(str(ride_idx), second + offset, ride_status=status, **position)
            )
    data_dir = write_tables(tmp_path, reports)
    assert_equals_sql(
        rides.ride_pooling_partners(spark, data_dir),
        rides_sql.RIDE_POOLING_PARTNERS,
        data_dir,
    )


def test_partners_at_distance_limit_with_duplicate_and_incomplete_reports(spark):
    # "b" is 300.4 metres from "a", and "too far" is 300.6 metres from "a".
    latitudes = {
        "a": 0.0,
        "b": 0.0027016,
        "too far": -0.0027034,
        None: 0.0,
        "nowhere": None,
        "no fix": float("nan"),
    }
    reports = [
        report(ride_id, offset, ride_status=status, latitude=lat)
        for ride_id, lat in latitudes.items()
        for offset, status in enumerate(("pickup", "dropoff"))
    ]
    assert collect_tuples(
        pairing.find_pooling_partners(trips.build_trips(frame(spark, reports * 2)))
    ) == [
        ("a", "b", 300, 300),
        ("b", "a", 300, 300),
        ("too far", None, None, None),
    ]
    assert pairing.find_pooling_partners(trips.build_trips(frame(spark, []))).isEmpty()


def test_tracks_match_sql_for_dense_and_colocated_points(spark, crowding, tmp_path):
    rng, reports = random.Random(2), []
    for report_id in rng.sample(range(1_200), 1_200):
        fields = {
            "point_idx": rng.randrange(8),
            "passenger_count": rng.choice([None, 1]),
        }
        second = 15 * rng.randint(0, 12)
        reports.append(
            report(
                event=second,
                report_id=report_id,
                **fields,
                **random_position(rng, 0.006),
            )
        )
    data_dir = write_tables(tmp_path, reports)
    assert_equals_sql(
        tracks.shared_id_tracks(spark, data_dir), tracks_sql.SHARED_ID_TRACKS, data_dir
    )


@pytest.mark.parametrize(
    "max_rows",
    [100_000, 1_000, 100],
    ids=["one tile", "many tiles", "some tiles crowded"],
)
def test_tracks_span_tile_boundaries(spark, tmp_path, max_rows):
    # Synthetic meters: random walks around a tile corner, plus a dense cluster of points on the corner itself.
    rng, points = random.Random(3), []
    for _ in range(15):
        lat_offset, lon_offset, second = 0, 0, rng.randint(-200, 0)
        for index in sorted(rng.sample(range(-10, 70), 60)):
            lat_offset, lon_offset = (
                offset + rng.randint(-4, 4) / 1_000
                for offset in (lat_offset, lon_offset)
            )
            second += rng.choice([0, 5, 10, 45])
            points.append((index, second, lat_offset, lon_offset))
    for _ in range(900):
        lat_offset, lon_offset = (
            rng.choice([0, 1e-6, 1e-4, 1e-3]) * rng.randint(-6, 6) for _ in range(2)
        )
        points.append(
            (rng.randint(28, 32), 15 * rng.randint(-4, 4), lat_offset, lon_offset)
        )
    points += rng.sample(points, 100)
    reports = [
        report(
            report_id=n,
            point_idx=index,
            event=second,
            latitude=40 + lat_offset,
            longitude=lon_offset - 74,
        )
        for n, (index, second, lat_offset, lon_offset) in zip(
            rng.sample(range(len(points)), len(points)), points
        )
    ]
    for duplicate in reports[-100:]:
        duplicate["passenger_count"] = 1
    data_dir = write_tables(tmp_path, reports)
    with session_settings(
        spark,
        {
            MAX_KEY_ROWS_SETTING: max_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 200,
        },
    ):
        assert_equals_sql(
            tracks.shared_id_tracks(spark, data_dir),
            tracks_sql.SHARED_ID_TRACKS,
            data_dir,
        )


def test_only_track_segments_are_materialized_more_than_once(spark, monkeypatch):
    row_counts = []

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    for module in (pairing, nearest):
        for name in ("stored", "checkpointed"):
            monkeypatch.setattr(
                module,
                name,
                lambda df, original=getattr(module, name): record_row_count(
                    original(df)
                ),
            )
    reports = [
        report(event=3 * index, point_idx=index, latitude=40 + meter / 1_000)
        for meter in range(20)
        for index in range(100)
    ]
    with session_settings(spark, {MAX_KEY_ROWS_SETTING: 500}):
        result = pairing.assign_meter_tracks(frame(spark, reports))
    assert collect_tuples(result, "track_points") == [(100,)] * 2_000
    assert [count for count in row_counts if count > 200] == [2_000]


def test_meters_sharing_a_ride_id_get_separate_tracks(spark):
    # (report id, point index, second, latitude). The northern meter skips two reports, then exceeds the max time gap.
    points = [
        (1, 0, 0, 40.0),
        (2, 0, 0, 41.0),
        (3, 1, 45, 40.005),
        (4, 3, 9, 41.0),
        (5, 4, 55, 41.0),
        (6, 1, 45, 40.005),
    ]
    reports = [
        report(report_id=n, point_idx=index, event=second, latitude=lat)
        for n, index, second, lat in points
    ]
    result = pairing.assign_meter_tracks(frame(spark, reports))
    assert collect_tuples(result, "report_id", "track_id", "track_points") == [
        (1, 1, 2),
        (2, 2, 2),
        (3, 1, 2),
        (4, 2, 2),
        (5, 5, 1),
    ]


def test_partner_matches_can_be_asymmetric_and_cross_the_date_line(spark):
    pickups = {
        "a": (0, 179.999),
        "b": (120, -179.999),
        "c": (240, -179.998),
        "too late": (361, -179.998),
    }
    reports = [
        report(
            ride_id,
            second + offset,
            ride_status=status,
            latitude=0.0,
            longitude=170.0 if offset else lon,
        )
        for ride_id, (second, lon) in pickups.items()
        for offset, status in enumerate(("pickup", "dropoff"))
    ]
    assert collect_tuples(
        pairing.find_pooling_partners(trips.build_trips(frame(spark, reports)))
    ) == [
        ("a", "b", 222, 0),
        ("b", "c", 111, 0),
        ("c", "b", 111, 0),
        ("too late", None, None, None),
    ]
