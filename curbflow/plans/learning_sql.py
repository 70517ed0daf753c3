"""DuckDB SQL reference queries for the models' training and test data."""

from curbflow.plans.rides_sql import TRIPS
from curbflow.plans.shared_sql import (
    LATEST_REPORT_ARRIVAL,
    REPORTS,
    WINDOW_BOUNDS,
    floor_micros,
    sessionize_cte,
    sliding_windows_cte,
    statement,
)

PICKUP_POSITIONS = statement(
    REPORTS,
    TRIPS,
    "SELECT latitude, longitude, lat_idx, lon_idx FROM pickups WHERE abs(latitude) >= 1 OR abs(longitude) >= 1",
)

LABELLED_TRIPS = statement(
    REPORTS,
    TRIPS,
    f"""SELECT ride_id, if(isfinite(d.meter_reading), d.meter_reading, NULL) AS fare,
               (d.event_us - p.event_us) / 1000000 AS duration_s, d.arrival_us > {LATEST_REPORT_ARRIVAL} - 900000000 AS held_out
        FROM trips""",
)

# One row per held-out minute and cell seen in training, with two naive baseline forecasts.
HELD_OUT_CELL_MINUTES = statement(
    REPORTS,
    f"""counts AS (
        SELECT {floor_micros("arrival_us", 60)} AS minute_us, lat_idx, lon_idx, count(*) AS n FROM placed GROUP BY ALL)""",
    f"training AS (SELECT * FROM counts WHERE minute_us < {floor_micros(LATEST_REPORT_ARRIVAL, 60)} - 900000000)",
    f"""wanted AS (
        SELECT *, {floor_micros(LATEST_REPORT_ARRIVAL, 60)} - 60000000 * unnest(range(1, 16)) AS minute_us
        FROM (SELECT lat_idx, lon_idx, sum(n) / (SELECT count(DISTINCT minute_us) FROM training) AS training_mean
              FROM training GROUP BY lat_idx, lon_idx))""",
    """SELECT make_timestamp(minute_us) AS minute_start, lat_idx, lon_idx, coalesce(n, 0) AS report_count,
              training_mean, coalesce(before, 0) AS previous_count
       FROM wanted LEFT JOIN counts USING (minute_us, lat_idx, lon_idx)
       LEFT JOIN (SELECT minute_us + 60000000 AS minute_us, lat_idx, lon_idx, n AS before FROM counts)
       USING (minute_us, lat_idx, lon_idx)""",
)

HELD_OUT_WINDOWS = statement(
    REPORTS,
    sliding_windows_cte("reports", "event_us", 10),
    f"""SELECT {WINDOW_BOUNDS}, coalesce(sum(amount) FILTER (arrival_us < end_us), 0)::DOUBLE AS seen_dollars,
               sum(amount)::DOUBLE AS final_dollars
        FROM windowed WHERE amount IS NOT NULL AND {LATEST_REPORT_ARRIVAL} - end_us BETWEEN 300000000 AND 1199999999
        GROUP BY ALL""",
)

HELD_OUT_SESSIONS = statement(
    REPORTS,
    sessionize_cte("reports"),
    "bounds AS (SELECT ride_id, opened_us, max(arrival_us) AS last_us FROM sessioned GROUP BY ALL)",
    f"""SELECT ride_id AS session_id, make_timestamp(last_us) AS last_arrival_ts,
               coalesce(lead(opened_us) OVER (PARTITION BY ride_id ORDER BY opened_us) - last_us <= 300000000,
                        false) AS resumed
        FROM bounds QUALIFY {LATEST_REPORT_ARRIVAL} - last_us BETWEEN 300000000 AND 1199999999""",
)
