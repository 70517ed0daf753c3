"""Tests for the grid, time, money and message column expressions."""

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from curbflow.functions import clock, geo, grid, messages, money
from curbflow.operators import heatmap
from tests.support import START, at, frame, report, collect_dicts, collect_tuples

ON_OR_NEAR_BORDERS = st.builds(
    lambda cell, offset: (cell * 5000 + offset) / 1e6,
    st.integers(-36_000, 36_000),
    st.sampled_from([-1, -0.5, 0, 0.5, 1]),
)


def labels(spark, latitudes, **options):
    reports_df = frame(
        spark,
        [
            report(report_id=n, latitude=lat, longitude=0.0)
            for n, lat in enumerate(latitudes)
        ],
    )
    return collect_dicts(
        heatmap.with_cell_labels(reports_df, **options).orderBy("report_id")
    )


def test_cell_lower_bound_is_inclusive(spark):
    cases = {
        40.7512: (8150, 40.7525, "40.7525,0.0025"),
        40.75: (8150, 40.7525, "40.7525,0.0025"),
        40.755: (8151, 40.7575, "40.7575,0.0025"),
        -73.9871: (-14798, -73.9875, "-73.9875,0.0025"),
        -73.985: (-14797, -73.9825, "-73.9825,0.0025"),
        -0.0001: (-1, -0.0025, "-0.0025,0.0025"),
        -0.0000004: (0, 0.0025, "0.0025,0.0025"),
        -0.0000005: (-1, -0.0025, "-0.0025,0.0025"),
        999.0: (199_800, 999.0025, "999.0025,0.0025"),
        **dict.fromkeys(
            [None, math.nan, -math.inf, 10_000.0, 1e300], (None, None, None)
        ),
    }
    actual = [
        (row["lat_idx"], row["centre_lat"], row["cell_key"])
        for row in labels(spark, cases)
    ]
    assert actual == list(cases.values())


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(ON_OR_NEAR_BORDERS | st.floats(-9_999, 9_999), min_size=100, max_size=200)
)
def test_cell_indexes_match_decimal_rounding_and_centres_round_trip(spark, latitudes):
    expected = [
        int(Decimal(lat * 1e6).to_integral_value(ROUND_HALF_UP)) // 5000
        for lat in latitudes
    ]
    labelled = labels(spark, latitudes)
    assert [row["lat_idx"] for row in labelled] == expected
    assert [
        row["lat_idx"] for row in labels(spark, [row["centre_lat"] for row in labelled])
    ] == expected


def test_cell_key_precision_increases_for_small_cells(spark):
    assert (
        labels(spark, [40.7512], cell_size=1250)[0]["cell_key"] == "40.750625,0.000625"
    )


def test_packed_cells_round_trip_and_preserve_sort_order(spark):
    cells = [
        (lat_idx, lon_idx)
        for lat_idx in (-900_000, -1, 0, 900_000)
        for lon_idx in (-1_800_000, -1, 0, 1_800_000)
    ]
    packed_df = spark.createDataFrame(cells[::-1], "lat_idx long, lon_idx long").select(
        grid.pack_cell().alias("cell")
    )
    assert packed_df.orderBy("cell").select(grid.unpack_cell("cell")).collect() == cells


def test_pre_epoch_timestamps_are_floored_in_utc(spark):
    epoch = -START.timestamp()
    reports_df = frame(spark, [report(event=epoch - 0.0005, arrival=epoch)])
    floored_df = reports_df.select(
        clock.floor_time("event_ts", clock.HOUR).alias("hour"),
        clock.utc_date("event_ts").cast("string").alias("date"),
        clock.millis_between("event_ts", "arrival_ts").alias("millis"),
    )
    assert collect_tuples(floored_df) == [(at(epoch - 3600), "1969-12-31", 1)]


def test_decimal_sum_is_exact_and_ignores_non_finite_values(spark):
    amounts = [1e12, 0.1, 0.2, 1e-9, -1e12, math.nan, math.inf, None]
    reports_df = frame(spark, [report(meter_increment=amount) for amount in amounts])
    assert reports_df.select(money.decimal_sum()).first()[0] == Decimal("0.300000001")


def test_great_circle_distance(spark):
    point_type = "struct<latitude double, longitude double>"
    pairs = [
        ((0.0, 179.5), (0.0, -179.5)),
        ((40.7, -74.0), (-40.7, 106.0)),
        ((1.0, 2.0), (1.0, 2.0)),
        (None, (1.0, 2.0)),
    ]
    distances = (
        spark.createDataFrame(pairs, f"a {point_type}, b {point_type}")
        .select(geo.metres_between("a", "b"))
        .collect()
    )
    half_circumference = math.pi * geo.EARTH_RADIUS_METRES
    assert [row[0] for row in distances] == [
        pytest.approx(half_circumference / 180),
        pytest.approx(half_circumference),
        0,
        None,
    ]


def test_encoded_messages_match_consumer_schemas(spark):
    df = frame(
        spark, [report('quote " and\nbreak', event=5.000001, arrival=65)]
    ).withColumns(
        {
            "cell_key": lit("40.7525,-73.9875"),
            "rides_count": lit(3),
            "dollar_per_minute": lit(2.5),
            "window_start": col("event_ts"),
            "window_end": col("arrival_ts"),
        }
    )
    payloads = df.select(
        messages.encode_cell_message(),
        messages.encode_dollar_message(),
        messages.encode_window_message(),
        messages.encode_report_message(),
    ).first()
    start = "2024-01-01T00:00:05.000001Z"
    end = "2024-01-01T00:01:05.000000Z"
    position = {"latitude": 40.7512, "longitude": -73.9871}
    assert not any("\n" in payload for payload in payloads)
    assert [json.loads(payload) for payload in payloads] == [
        {"key": "40.7525,-73.9875", **position, "ridesCount": 3},
        {"dollar_per_minute": 2.5},
        {"window": {"start": start, "end": end}, "sum(meter_increment)": 2.5},
        {"ride_id": 'quote " and\nbreak', "point_idx": 0, **position}
        | {"meter_increment": 1.0, "timestamp": start, "ride_status": "enroute"},
    ]
