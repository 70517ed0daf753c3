"""Generators for small tables covering the feed's edge cases. All rides and corrupted payloads are synthetic.

Timestamps are coarse-grained so that ties and exact boundary values are common. The data is skewed: one ride ID
accounts for a third of the rows.
"""

import json
import math
import random
from datetime import timedelta, timezone

from tests.support import at

_RIDE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é\"'",
    "x" * 400,
    *(f"ride-{number}" for number in range(45)),
]
_GAPS = [
    0,
    0,
    0.001,
    0.5,
    1,
    1,
    2,
    3,
    5,
    10,
    10,
    15,
    15,
    30,
    44.999,
    45,
    45,
    45.001,
    60,
    120,
    300,
]
_DELAYS = [0] * 12 + [0.5, 1, 10, 60, 60.001, 70, 700, 1500, -20]
_EDGE_CASE_VALUES = {
    "ride_id": [None],
    "point_idx": [None, -3, 2**31 - 1],
    "latitude": [None, math.nan, math.inf, 999.0, 12_000.0, 0.0, -0.0001, 40.755, 90.0],
    "longitude": [None, math.nan, -999.0, 0.0, -73.985, -180.0],
    "event_ts": [None, at(-700_000_000)],
    "meter_reading": [None, math.nan, 0.0],
    "meter_increment": [None, math.nan, math.inf, -0.5, 1e-7, 49.99],
    "ride_status": [
        None,
        "",
        "Pickup",
        "pickup ",
        "pickup",
        "pickup",
        "dropoff",
        "dropoff",
    ],
}
_MALFORMED_LINES = ["", " ", "not json", "42", "null", "{}", '{"ride_id":"cut']


def generate_tables(seed):
    """Generate the report, topic record and uploaded line rows for `write_tables`."""
    rng = random.Random(seed)
    reports = _generate_reports(rng)
    return {
        "reports": reports,
        "records": _generate_records(rng, reports),
        "lines": _generate_lines(rng, reports),
    }


def _generate_reports(rng):
    rows = [
        row
        for ride_id in _RIDE_IDS + ["shared"] * 26
        for row in _generate_ride(rng, ride_id)
    ]
    for row in rng.sample(rows, len(rows) // 4):
        column = rng.choice(list(_EDGE_CASE_VALUES))
        row[column] = rng.choice(_EDGE_CASE_VALUES[column])
    for row in rng.sample(rows, len(rows) // 10):
        resend_ts = row["arrival_ts"] + timedelta(
            seconds=rng.choice([0, 0, 1, 45, 900])
        )
        rows.append(
            {
                **row,
                "arrival_ts": resend_ts,
                "meter_increment": rng.choice([row["meter_increment"], 0.25]),
            }
        )
    end_ts = at(2_400)
    rows = [row for row in rows if row["arrival_ts"] < end_ts]
    # Add a sentinel row whose only purpose is to set the maximum arrival time.
    rows.append({"arrival_ts": end_ts})
    rng.shuffle(rows)
    return [{**row, "report_id": report_id} for report_id, row in enumerate(rows)]


def _generate_ride(rng, ride_id):
    event_seconds = rng.randrange(-120, 2_400, 15)
    reading = 0.0
    num_points = rng.randint(1, 36)
    lat_e6, lon_e6 = 40_748_000 + 200 * rng.randint(
        0, 12
    ), -73_987_000 + 200 * rng.randint(0, 12)
    for index in range(num_points):
        increment = round(rng.uniform(0, 0.5), 6)
        reading = round(reading + increment, 6)
        if rng.random() > 0.08:
            yield {
                "ride_id": ride_id,
                "point_idx": index,
                "latitude": lat_e6 / 1e6,
                "longitude": lon_e6 / 1e6,
                "event_ts": at(event_seconds + rng.choice([0, 0, 0, 0.000_4])),
                "meter_reading": reading,
                "meter_increment": increment,
                "ride_status": (
                    "pickup"
                    if index == 0
                    else "dropoff" if index == num_points - 1 else "enroute"
                ),
                "passenger_count": rng.choice([None, 1, 255]),
                "arrival_ts": at(event_seconds + rng.choice(_DELAYS)),
            }
        event_seconds += rng.choice(_GAPS)
        lat_e6, lon_e6 = (
            coord + 250 * rng.randint(-6, 6) for coord in (lat_e6, lon_e6)
        )


def _text(rng, row):
    payload = {
        name: value
        for name, value in row.items()
        if name not in ("report_id", "event_ts", "arrival_ts")
    }
    if row.get("event_ts"):
        payload["timestamp"] = (
            row["event_ts"]
            .astimezone(timezone(timedelta(hours=rng.choice([0, -4]))))
            .isoformat()
        )
    if rng.random() < 0.1:
        payload |= rng.choice(
            [
                {"ride_id": 7},
                {"point_idx": 2.0},
                {"point_idx": 2.5},
                {"latitude": "40.7"},
                {"timestamp": "soon"},
            ]
            + [
                {"timestamp": 1_704_067_500},
                {"extra": {"a": [1]}},
                {"passenger_count": "two"},
                {"ride_status": True},
            ]
        )
    return rng.choice(_MALFORMED_LINES) if rng.random() < 0.03 else json.dumps(payload)


def _generate_records(rng, reports):
    records = []
    for offset, row in enumerate(sorted(reports, key=lambda row: row["arrival_ts"])):
        payload = _text(rng, row).encode()
        corrupted_payloads = [
            None,
            b"\xff" + payload,
            b"[1]",
            payload + b" ack" if payload.endswith(b"}") else payload,
        ]
        records.append(
            {
                "partition_id": offset % 3,
                "msg_offset": offset // 3,
                "topic": "rides",
                "msg_key": rng.choice([None, b"key", b"\xc3"]),
                "payload": (
                    rng.choice(corrupted_payloads) if rng.random() < 0.03 else payload
                ),
                "arrival_ts": row["arrival_ts"],
                "timestamp_type": 1,
            }
        )
    return records


def _generate_lines(rng, reports):
    lines = []
    for file_id, num_lines in enumerate([1, 12, 40, 300]):
        for line_no, row in enumerate(rng.choices(reports, k=num_lines), start=1):
            overrides = rng.choice(
                [{}, {}, {"meter_increment": 0.125}, {"point_idx": 500}]
            )
            text = _text(rng, {**row, **overrides})
            lines.append(
                {
                    "file_id": file_id,
                    "line_no": line_no,
                    "line_text": text,
                    "uploaded_ts": at(file_id % 2),
                }
            )
    return lines + rng.sample(lines, 30)
