"""Tests for feed, meter and GPS track audits against hand-computed results."""

from curbflow.operators import delivery, profiling, regions, rides, tracks
from curbflow.operators.tracks import Tracks
from curbflow.schemas import TOPIC_RECORD_SCHEMA
from tests.support import at, frame, record, report, collect_tuples


def test_finds_offset_gaps_within_partitions_and_across_key_splits(spark, cutting_keys):
    large_partition = [
        record(None, offset, msg_offset=offset)
        for offset in range(5, 605)
        if offset % 4 < 2
    ]
    small_partition = [
        record(None, 0, partition_id=1, msg_offset=offset)
        for offset in (2**40, 2**40, 2**40 + 1)
    ]
    assert collect_tuples(
        delivery.find_offset_gaps(
            frame(spark, large_partition + small_partition, TOPIC_RECORD_SCHEMA)
        )
    ) == [
        (0, gap_start, gap_start + 1, 2, at(gap_start - 1), at(gap_start + 2))
        for gap_start in range(6, 604, 4)
    ]


def test_distinguishes_clock_skew_from_delivery_delay(spark):
    delays = {
        "stalled": [0.2, 900],
        "borderline": [-1, 60],
        "fast": [-1.001, 5],
        "slow": [61, 70],
        "reset": [10**8],
    }
    reports = [
        report(ride_id, event=-delay, arrival=0)
        for ride_id in delays
        for delay in delays[ride_id]
    ]
    offsets_df = delivery.estimate_clock_offsets(
        frame(spark, [*reports, report(None), report("untimed", None, 0)])
    )
    assert collect_tuples(offsets_df, "ride_id", "dollars", "offset_ms", "verdict") == [
        ("borderline", 2.0, 1_000, "on_time"),
        ("fast", 2.0, 1_001, "fast"),
        ("reset", 1.0, -(10**11), "reset"),
        ("slow", 2.0, -61_000, "slow"),
        ("stalled", 2.0, -200, "on_time"),
    ]


def test_stop_ends_on_movement_or_reporting_gap(spark, cutting_keys):
    long_stop = [(second, 40.75 + second % 2 / 1e6) for second in range(200)]
    short_stop = [(210, 40.76), (239, 40.76)]
    stop_with_gap = [(250, 40.77), (295, 40.77), (341, 40.77), (371, 40.77)]
    reports = [
        report(event=second, latitude=lat)
        for second, lat in long_stop + short_stop + stop_with_gap
    ]
    assert collect_tuples(
        tracks.ride_stops(Tracks.of(frame(spark, reports))),
        "first_ts",
        "latitude",
        "seconds",
    ) == [
        (at(0), 40.75, 199),
        (at(250), 40.77, 45),
        (at(341), 40.77, 30),
    ]


def test_allowed_lateness_determines_windows_missed_by_late_reports(spark):
    # The maximum event time seen is 200 s. The late reports' windows end at 140 to 190 s, and at 10 to 60 s.
    late_reports = [
        report(event=135, arrival=1, meter_increment=2.0),
        report(event=5, arrival=1, meter_increment=4.0),
    ]
    reports_df = frame(
        spark,
        [report(event=200, arrival=0), report(event=0, arrival=0.9), *late_reports],
    )
    assert collect_tuples(
        delivery.compute_lateness_curve(reports_df, (10, 60, 61, 140, 191))
    ) == [
        (10, 2, 0, 2, 6.0),
        (60, 2, 1, 1, 4.0),
        (61, 3, 0, 1, 4.0),
        (140, 3, 0, 1, 4.0),
        (191, 4, 0, 0, 0.0),
    ]


def test_reconciles_deduplicated_increments_with_last_reading(spark):
    readings = {"cent off": 2.01, "lost one": 3.0, "restarted": 0.5, "silent": None}
    reports = [report(ride_id) for ride_id in readings] + [
        report("cent off", arrival=9, meter_increment=7.0)
    ]
    reports += [
        report(ride_id, 5, point_idx=1, meter_reading=reading)
        for ride_id, reading in readings.items()
    ]
    assert collect_tuples(rides.reconcile_meter_readings(frame(spark, reports))) == [
        ("cent off", 2.0, 7.0, 2.01, 0.01, "balanced"),
        ("lost one", 2.0, 0.0, 3.0, 1.0, "undercounted"),
        ("restarted", 2.0, 0.0, 0.5, -1.5, "overcounted"),
        ("silent", 2.0, 0.0, None, None, "no_reading"),
    ]


def test_flags_only_isolated_outliers_as_position_jumps(spark):
    routes = {
        "there and back": [40, 41, 40],
        "moved for good": [40, 41, 41],
        "two strays": [40, 41, 42, 40],
    }
    reports = [
        report(name, 10 * n, latitude=float(lat))
        for name, lats in routes.items()
        for n, lat in enumerate(lats)
    ]
    jumps_df = tracks.position_jumps(Tracks.of(frame(spark, reports)))
    assert collect_tuples(
        jumps_df, "ride_id", "event_ts", "round(metres_in)", "round(metres_out)"
    ) == [("there and back", at(10), 111_195, 111_195)]


def test_density_clustering_labels_core_border_and_noise_points(spark):
    # The neighbourhood radius is 5 units. Counting the point itself, the point at 5 has five neighbours,
    # the point at 10 has two, and the point at 16 has one.
    offsets = [0, 0, 0, 5, 10, 16]
    points = [
        report(str(n), report_id=n, latitude=40 + offset / 1e4)
        for n, offset in enumerate(offsets)
    ]
    assert collect_tuples(
        regions.find_density_clusters(frame(spark, points)),
        "report_id",
        "role",
        "cluster_id",
    ) == [
        *((n, "core", 0) for n in range(4)),
        (4, "border", 0),
        (5, "noise", None),
    ]


def test_counts_out_of_range_values(spark):
    reports = [
        report(),
        report(latitude=-9e9, meter_increment=9e18),
        report(meter_increment=1e19),
    ]
    assert collect_tuples(profiling.profile_value_ranges(frame(spark, reports))) == [
        ("latitude", 3, 1, 9e9),
        ("longitude", 3, 0, 73.9871),
        ("meter_increment", 3, 1, 1e19),
    ]
