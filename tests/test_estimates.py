"""Tests comparing sketch estimates and samples with exact results."""

import bisect
import math
from collections import Counter

import pytest

from curbflow.operators import sketches
from curbflow.operators.rides import sample_rides
from curbflow.plans import cells, cells_sql, dollars, dollars_sql, rides, rides_sql
from curbflow.sources.tables import read_reports
from tests.support import collect_dicts, fetch_sql_rows, collect_tuples


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (cells.approx_rides_per_cell, cells_sql.RIDES_PER_CELL),
        (dollars.approx_active_rides_stream, dollars_sql.ACTIVE_RIDES_PER_WINDOW),
    ],
    ids=["per cell", "per window"],
)
def test_distinct_ride_counts_are_within_tolerance_and_other_columns_are_exact(
    spark, data_dir, plan, statement
):
    estimated = collect_tuples(plan(spark, data_dir))
    exact = sorted(tuple(row.values()) for row in fetch_sql_rows(statement, data_dir))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(2, exact_count / 10)


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    reports_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS ride_id",
        "1D AS latitude",
        "1D AS longitude",
        "timestamp_seconds(id div 5000) AS arrival_ts",
    )
    sketches_df = sketches.build_cell_ride_sketches(reports_df)
    assert sketches_df.selectExpr("max(length(rides))").first()[0] <= 8_300
    estimates = [
        row.ride_estimate
        for row in sketches.estimate_rides_per_cell(sketches_df).collect()
    ]
    assert estimates == pytest.approx([200_000] * 3, rel=0.05)


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    estimated = {
        row["minute_start"]: row
        for row in collect_dicts(rides.approx_delay_quantiles(spark, data_dir))
    }
    exact = {
        row["minute_start"]: row["delays"]
        for row in fetch_sql_rows(rides_sql.SORTED_DELAYS, data_dir)
    }
    assert estimated.keys() == exact.keys()
    for minute, delays in exact.items():
        row, tolerance = estimated[minute], 0.002 * len(delays) + 1
        assert (row["report_count"], row["min_ms"], row["max_ms"]) == (
            len(delays),
            delays[0],
            delays[-1],
        )
        for quantile, value in (
            (0.5, row["p50_ms"]),
            (0.9, row["p90_ms"]),
            (0.99, row["p99_ms"]),
        ):
            min_rank = bisect.bisect_left(delays, value) + 1
            max_rank = bisect.bisect_right(delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_frequent_ride_ids_and_exclude_rare_ones(spark, data_dir):
    estimated, exact = (
        {(row["slot_start"], row["ride_id"]): row for row in rows}
        for rows in (
            collect_dicts(rides.approx_heavy_ride_ids(spark, data_dir)),
            fetch_sql_rows(rides_sql.REPORTS_PER_RIDE_AND_SLOT, data_dir),
        )
    )
    assert {
        key for key, row in exact.items() if row["reports"] >= row["slot_count"] / 100
    } <= estimated.keys()
    for key, row in estimated.items():
        assert row["slot_count"] == exact[key]["slot_count"]
        assert (
            abs(row["count_estimate"] - exact[key]["reports"])
            <= row["slot_count"] / 200
            <= exact[key]["reports"]
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ride_id_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 201 = 0 THEN 'light' ELSE string(id) END AS ride_id"
    reports_df = spark.range(300_000).selectExpr(
        ride_id_expr, "timestamp_seconds(0) AS arrival_ts"
    )
    actual = collect_tuples(
        sketches.find_frequent_ride_ids(reports_df), "ride_id", "count_estimate"
    )
    assert actual == [("heavy", pytest.approx(3_000, abs=750))]


def test_samples_ten_percent_of_rides_with_all_their_reports(spark, data_dir):
    reports_df = read_reports(spark, data_dir)
    total_counts = Counter(
        row.ride_id for row in reports_df.select("ride_id").dropna().collect()
    )
    sampled_counts = Counter(
        row.ride_id for row in rides.ride_sample(spark, data_dir).collect()
    )
    assert (
        abs(len(sampled_counts) - len(total_counts) / 10)
        <= 1.2 * math.sqrt(len(total_counts)) + 1
    )
    assert sampled_counts.items() <= total_counts.items()
    sampled_ids_df = sample_rides(reports_df.select("ride_id").distinct())
    assert {row.ride_id for row in sampled_ids_df.collect()} == sampled_counts.keys()
