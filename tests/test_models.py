"""Tests for model accuracy on holdout data, detection of synthetic patterns, and leakage of future data."""

import math
import random
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr

from curbflow.models import anomalies, corridors, forecast, nowcast, quotes, stands
from curbflow.plans import learning, learning_sql, tracks_sql
from curbflow.plans.catalog import PLANS
from curbflow.sources.tables import read_reports
from tests.support import (
    assert_equals_sql,
    frame,
    report,
    collect_dicts,
    fetch_sql_rows,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("plan", "label", "saved_as", "share_of_naive_error"),
    [
        (learning.fare_estimate, "fare", "fare_model", 0.6),
        (learning.trip_duration_estimate, "duration_s", "duration_model", 0.8),
    ],
)
def test_quote_model_beats_median_baseline_and_can_be_reloaded(
    spark, medium_dir, tmp_path, plan, label, saved_as, share_of_naive_error
):
    trips = [
        trip
        for trip in fetch_sql_rows(learning_sql.LABELLED_TRIPS, medium_dir)
        if trip[label] is not None
    ]
    predictions = collect_tuples(plan(spark, medium_dir, str(tmp_path)))
    assert [row[:2] for row in predictions] == sorted(
        (trip["ride_id"], trip[label]) for trip in trips if trip["held_out"]
    )
    baseline = median(trip[label] for trip in trips if not trip["held_out"])
    error = median(abs(actual - quote) for _, actual, quote in predictions)
    assert error <= share_of_naive_error * median(
        abs(actual - baseline) for _, actual, _ in predictions
    )

    schema = (
        "pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double"
    )
    routes = [
        (40.75, -73.99, 40.76, -73.99),
        (40.75, -73.99, 40.79, -73.97),
        (0.0, 0.0, 40.7, -74.0),
    ]
    routes_df = spark.createDataFrame(routes, schema)
    near, far, no_gps = (
        row.quote
        for row in PipelineModel.load(f"{tmp_path}/{saved_as}")
        .transform(routes_df)
        .collect()
    )
    assert 0 < near < far
    assert no_gps == pytest.approx(baseline, rel=0.02)


def test_holdout_fares_do_not_leak_into_quotes(spark, medium_dir, tmp_path):
    reports = read_reports(spark, medium_dir)
    cutoff = reports.selectExpr("unix_micros(max(arrival_ts)) - 900000000").first()[0]
    factor = expr(f"if(unix_micros(arrival_ts) > {cutoff}, 9, 1)")
    inflated = reports.withColumn("meter_reading", col("meter_reading") * factor)
    before, after = (
        dict(
            collect_tuples(
                quotes.backtest_quotes(df, "fare", f"{tmp_path}/{name}"),
                "ride_id",
                "quote",
            )
        )
        for name, df in (("before", reports), ("after", inflated))
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_stands_match_cluster_centroids_and_beat_busiest_cell_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    pickups = fetch_sql_rows(learning_sql.PICKUP_POSITIONS, data_dir)
    points = np.array([(pickup["latitude"], pickup["longitude"]) for pickup in pickups])
    result = collect_tuples(learning.pickup_stand_centres(spark, data_dir))
    centres = [row[1:3] for row in result]
    assert [row[0] for row in result] == list(range(1, 13)) and centres == sorted(
        centres
    )

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    errors = squared_distances(centres)
    for index, (_, *centre, ride_count, squared_error) in enumerate(result):
        in_cluster = errors.argmin(axis=1) == index
        assert (ride_count, squared_error) == (
            in_cluster.sum(),
            pytest.approx(errors[in_cluster, index].sum()),
        )
        assert math.dist(centre, points[in_cluster].mean(axis=0)) <= 0.002
    busiest_cells = Counter(
        (pickup["lat_idx"], pickup["lon_idx"]) for pickup in pickups
    ).most_common(12)
    baseline_errors = squared_distances(
        [np.array(cell) * 0.005 + 0.0025 for cell, _ in busiest_cells]
    )
    assert errors.min(axis=1).sum() < baseline_errors.min(axis=1).sum()


def test_each_distinct_pickup_gets_a_stand_when_fewer_than_k(spark):
    points = frame(spark, [report(latitude=40 + step % 5 * 1e-6) for step in range(20)])
    assert collect_tuples(
        stands.find_stand_centres(points), "centre_no", "ride_count"
    ) == [(number, 4) for number in range(1, 6)]


def test_forecast_error_is_within_baseline_bounds(spark, medium_dir):
    forecasts = collect_tuples(learning.cell_activity_forecast(spark, medium_dir))
    expected = sorted(
        tuple(row.values())
        for row in fetch_sql_rows(learning_sql.HELD_OUT_CELL_MINUTES, medium_dir)
    )
    assert [row[:4] for row in forecasts] == [row[:4] for row in expected]
    error, mean_baseline_error, lag_baseline_error = (
        sum((row[3] - row[column]) ** 2 for row in rows)
        for rows, column in ((forecasts, 4), (expected, 4), (expected, 5))
    )
    assert min(row[4] for row in forecasts) >= 0
    assert error < mean_baseline_error and error <= 1.25 * lag_baseline_error


def test_large_fleet_forecast_is_robust_to_past_spike(spark):
    rng = random.Random(8)
    levels = {
        (cell, minute): 10_000 * (cell + 1)
        for cell in range(20)
        for minute in range(60)
    }
    levels |= {(0, minute): 2_000_000 for minute in range(38, 42)}
    counts = spark.createDataFrame(
        [
            (*key, round(rng.gauss(level, 3 * math.sqrt(level))))
            for key, level in levels.items()
        ],
        "lat_idx long, minute long, report_count long",
    ).selectExpr(
        "timestamp_seconds(minute * 60) AS minute_start",
        "lat_idx",
        "0L AS lon_idx",
        "report_count",
    )
    history = forecast.build_cell_history(counts, first_minute=0)
    model = forecast.train_forecast(history.filter("minute BETWEEN 1 AND 44"))
    forecasts = forecast.with_forecast(
        history.filter("minute BETWEEN 45 AND 59"), model
    )
    error_exprs = (
        f"sum(pow(report_count - {column}, 2))"
        for column in ("predicted_count", "last_count")
    )
    error, lag_baseline_error = forecasts.selectExpr(*error_exprs).first()
    assert error < lag_baseline_error


def test_nowcast_beats_observed_total_baseline(spark, large_dir):
    result = learning.dollar_nowcast(spark, large_dir)
    assert_equals_sql(
        result.drop("predicted_dollars"), learning_sql.HELD_OUT_WINDOWS, large_dir
    )
    windows = collect_tuples(
        result, "seen_dollars", "final_dollars", "predicted_dollars"
    )
    error = mean(abs(final - predicted) for _, final, predicted in windows)
    assert error <= 0.6 * mean(abs(final - observed) for observed, final, _ in windows)


@pytest.mark.parametrize(
    ("backtest", "made_at", "columns"),
    [
        (
            forecast.backtest_forecast,
            "minute_start",
            ["lat_idx", "lon_idx", "round(predicted_count, 6)"],
        ),
        (nowcast.backtest_nowcast, "window_end", ["predicted_dollars"]),
    ],
)
def test_predictions_do_not_change_with_later_arrivals(
    spark, medium_dir, backtest, made_at, columns
):
    reports = read_reports(spark, medium_dir)
    cutoff = reports.selectExpr(
        "(unix_seconds(max(arrival_ts)) div 60 - 10) * 60"
    ).first()[0]
    inflated = reports.union(reports.filter(f"unix_seconds(arrival_ts) >= {cutoff}"))
    before, after = (
        collect_tuples(
            backtest(df).filter(f"unix_seconds({made_at}) <= {cutoff}"),
            made_at,
            *columns,
        )
        for df in (reports, inflated)
    )
    assert before and after == before


def test_resumed_sessions_score_higher_than_finished_sessions(spark, medium_dir):
    result = learning.session_resume_model(spark, medium_dir)
    assert_equals_sql(
        result.drop("probability"), learning_sql.HELD_OUT_SESSIONS, medium_dir
    )
    scores = collect_tuples(result, "resumed", "probability")
    resumed, finished = (
        [score for outcome, score in scores if outcome == label]
        for label in (True, False)
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        mean((pos > neg) + (pos == neg) / 2 for pos in resumed for neg in finished)
        >= 0.7
    )


def test_holdout_rows_match_sql_on_edge_cases(spark, odd_dir):
    sessions = learning.session_resume_model(spark, odd_dir)
    windows = learning.dollar_nowcast(spark, odd_dir)
    assert_equals_sql(
        sessions.drop("probability"), learning_sql.HELD_OUT_SESSIONS, odd_dir
    )
    assert_equals_sql(
        windows.drop("predicted_dollars"), learning_sql.HELD_OUT_WINDOWS, odd_dir
    )
    assert_equals_sql(
        learning.cell_activity_forecast(spark, odd_dir).drop("predicted_count"),
        f"SELECT * EXCLUDE (training_mean, previous_count) FROM ({learning_sql.HELD_OUT_CELL_MINUTES})",
        odd_dir,
    )


@pytest.mark.parametrize(
    "name",
    [name for name, plan in PLANS.items() if plan.__module__ == learning.__name__],
)
def test_outputs_are_finite_with_single_training_ride(spark, tmp_path, name):
    reports = [
        report(
            ride_id,
            start + offset,
            ride_status=status,
            latitude=40.75 + offset / 10_000,
            meter_reading=5.0,
        )
        for ride_id, start in (("early", 0), ("late", 1_500))
        for offset, status in ((0, "pickup"), (30, "dropoff"))
    ]
    rows = collect_tuples(
        PLANS[name](spark, write_tables(tmp_path, [*reports, report(None, 2_000)]))
    )
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def test_quote_is_null_without_training_trips(spark, tmp_path):
    trip = [
        report(event=0, ride_status="pickup"),
        report(event=60, ride_status="dropoff", meter_reading=5.0),
    ]
    assert collect_tuples(
        learning.fare_estimate(spark, write_tables(tmp_path, trip))
    ) == [("a", 5.0, None)]


def make_ride_reports(rng, ride_id, waypoints, steps=10, pace=1.0, tariff=1.0):
    """Yield reports for a synthetic ride through waypoints given in hundredths of a degree from (40.7, -74)."""
    elapsed_s = 0.0
    pace = pace * rng.uniform(0.9, 1.1)
    tariff = tariff * rng.uniform(0.95, 1.05)
    for start, end in zip(waypoints, waypoints[1:]):
        step_length = math.dist(start, end) / steps
        for step in range(steps):
            lat_offset, lon_offset = (
                a + (b - a) * step / steps + rng.gauss(0, 0.002)
                for a, b in zip(start, end)
            )
            elapsed_s += 60 * step_length * pace
            position = {
                "latitude": 40.7 + lat_offset / 100,
                "longitude": -74 + lon_offset / 100,
            }
            yield report(
                ride_id, elapsed_s, meter_increment=2 * step_length * tariff, **position
            )


def test_only_injected_anomalies_are_flagged(spark):
    rng = random.Random(4)
    route = [(0, 0), (1, 0), (1, 1)]
    leg_lengths = (rng.uniform(0.5, 2) for _ in range(80))
    normal_routes = [
        [(0, 0), (length, 0), (length, rng.uniform(0.5, 2))] for length in leg_lengths
    ]
    reports = [
        *(
            row
            for i, waypoints in enumerate(normal_routes)
            for row in make_ride_reports(rng, str(i), waypoints)
        ),
        *make_ride_reports(rng, "roundabout", [(0, 0), (3, 0), (3, 1), (1, 1)]),
        *make_ride_reports(rng, "tampered", route, tariff=3),
        *make_ride_reports(rng, "crawling", route, pace=4),
        *list(make_ride_reports(rng, "resent", route)) * 2,
        report("single report"),
    ]
    reports_with_ids = [{**row, "report_id": i} for i, row in enumerate(reports)]
    scored = anomalies.score_ride_anomalies(
        anomalies.compute_ride_metrics(frame(spark, reports_with_ids))
    )
    assert scored.count() == 85
    assert collect_tuples(scored.filter("reason IS NOT NULL"), "ride_id", "reason") == [
        ("crawling", "too_slow"),
        ("roundabout", "detour"),
        ("tampered", "overcharged"),
    ]


def test_rides_are_clustered_by_full_route_and_direction(spark):
    rng = random.Random(5)
    routes = {
        "north first": [(0, 0), (2, 0), (2, 2)],
        "east first": [(0, 0), (0, 2), (2, 2)],
        "back": [(2, 2), (2, 0), (0, 0)],
    }
    reports = [
        row
        for ride_count, (name, waypoints) in zip((12, 9, 6), routes.items())
        for i in range(ride_count)
        for row in make_ride_reports(
            rng, f"{name}/{i}", waypoints, rng.randint(15, 40), pace=rng.uniform(1, 3)
        )
    ]
    reports += [report("parked"), report("lost", latitude=0.0, longitude=0.0)]
    reports += [
        report("jumping", event=second, latitude=40.0 + second % 2)
        for second in range(4)
    ]
    result = corridors.cluster_routes(
        corridors.compute_route_shapes(frame(spark, reports)), groups=3
    )
    assert collect_tuples(result.filter("group_no IS NULL"), "ride_id", "reason") == [
        ("jumping", "impossible_legs"),
        ("lost", "no_signal"),
        ("parked", "never_moved"),
    ]
    clustered = collect_dicts(result.filter("reason IS NULL"))
    assert Counter(
        (row["ride_id"].split("/")[0], row["group_no"], row["group_rides"])
        for row in clustered
    ) == {
        ("north first", 1, 12): 12,
        ("east first", 2, 9): 9,
        ("back", 3, 6): 6,
    }
    busiest = min(clustered, key=lambda row: row["group_no"])
    corridor = [
        busiest[f"{point}_{axis}"]
        for point in ("from", "via", "to")
        for axis in ("lat", "lon")
    ]
    # A degree of longitude is shorter than a degree of latitude, so the route's midpoint comes before the turn.
    midpoint_lat = 40.7 + 0.01 * (1 + math.cos(math.radians(40.72)))
    assert corridor == pytest.approx(
        [40.7, -74, midpoint_lat, -74, 40.72, -73.98], abs=0.003
    )
    assert max(row["metres_off_corridor"] for row in clustered) < 100


@pytest.mark.parametrize("groups", [1, 300])
def test_route_clustering_returns_requested_number_of_groups(spark, medium_dir, groups):
    clustered = collect_dicts(learning.common_route_groups(spark, medium_dir, groups))
    assert {row["group_no"] for row in clustered} - {None} == set(range(1, groups + 1))
    ride_ids = {fix["ride_id"] for fix in fetch_sql_rows(tracks_sql.FIXES, medium_dir)}
    assert sorted(row["ride_id"] for row in clustered) == sorted(ride_ids)


def test_route_shape_is_independent_of_track_partitioning(spark, request):
    reports = frame(
        spark,
        make_ride_reports(
            random.Random(6), "long", [(0, 0), (2, 0), (2, 2)], steps=100
        ),
    )
    unsplit_shape = corridors.compute_route_shapes(reports).first().shape
    request.getfixturevalue("cutting_keys")
    assert corridors.compute_route_shapes(reports).first().shape == pytest.approx(
        unsplit_shape, abs=1e-3
    )
