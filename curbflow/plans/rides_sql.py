"""DuckDB reference queries for the ride plans."""

from curbflow.plans.shared_sql import (
    ON_MAP,
    PICKUP_FIRST_ORDER,
    REPORTS,
    cell,
    floor_micros,
    metres,
    to_money,
    statement,
)

_EVENTS = "events AS (SELECT * FROM reports WHERE ride_id IS NOT NULL AND event_us IS NOT NULL)"

# `pickups` selects each ride's first pickup with valid coordinates; `trips` joins it to the last dropoff.
TRIPS = """ends AS (SELECT * FROM placed WHERE ride_id IS NOT NULL AND event_us IS NOT NULL),
    pickups AS (
        SELECT * FROM ends WHERE ride_status = 'pickup'
        QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY event_us, report_id) = 1),
    dropoffs AS (
        SELECT * FROM ends WHERE ride_status = 'dropoff'
        QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY event_us DESC, report_id DESC) = 1),
    trips AS (
        SELECT ride_id, pickups AS p, dropoffs AS d FROM pickups JOIN dropoffs USING (ride_id)
        WHERE dropoffs.event_us > pickups.event_us)"""

RIDE_SUMMARIES = statement(
    REPORTS,
    _EVENTS,
    f"""SELECT ride_id, count(*) FILTER (ride_status = 'pickup') > 0 AS has_pickup,
               first(latitude ORDER BY {PICKUP_FIRST_ORDER}) AS latitude,
               first(longitude ORDER BY {PICKUP_FIRST_ORDER}) AS longitude,
               min(event_ms) AS start_ms, max(event_ms) AS end_ms, end_ms - start_ms AS duration_ms,
               count(*) AS report_count, coalesce(sum(amount), 0)::DOUBLE AS dollars
        FROM events GROUP BY ride_id""",
)

RIDE_TIME_BOUNDS = (
    f"SELECT ride_id, start_ms, end_ms, duration_ms FROM ({RIDE_SUMMARIES})"
)

RIDE_PICKUP_LOCATIONS = (
    f"SELECT ride_id, has_pickup, latitude, longitude FROM ({RIDE_SUMMARIES})"
)

BUSIEST_PICKUP_CELLS = statement(
    REPORTS,
    _EVENTS,
    f"starts AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY {PICKUP_FIRST_ORDER}) = 1)",
    f"""counts AS (
        SELECT make_timestamp({floor_micros("event_us", 600)}) AS slot_start, {cell("latitude")} AS lat_idx,
               {cell("longitude")} AS lon_idx, count(*) AS ride_count,
               count(*) FILTER (ride_status = 'pickup') AS confirmed_count
        FROM starts WHERE {ON_MAP} GROUP BY ALL)""",
    """SELECT slot_start,
              row_number() OVER (PARTITION BY slot_start ORDER BY ride_count DESC, lat_idx, lon_idx)::INTEGER AS place,
              lat_idx, lon_idx, ride_count, confirmed_count
       FROM counts QUALIFY place <= 20""",
)

ORIGIN_DESTINATION_FLOWS = statement(
    REPORTS,
    TRIPS,
    """SELECT p.lat_idx AS from_lat_idx, p.lon_idx AS from_lon_idx, d.lat_idx AS to_lat_idx, d.lon_idx AS to_lon_idx,
              count(*) AS trip_count, median(d.event_us - p.event_us) / 1000000 AS median_seconds,
              avg(d.meter_reading) FILTER (isfinite(d.meter_reading)) AS mean_fare
       FROM trips GROUP BY ALL""",
)

COMPLETED_TRIPS_STREAM = statement(
    REPORTS,
    TRIPS,
    """SELECT ride_id, make_timestamp(p.event_us) AS pickup_ts, p.latitude AS pickup_lat, p.longitude AS pickup_lon,
              p.passenger_count, make_timestamp(d.event_us) AS dropoff_ts, d.latitude AS dropoff_lat,
              d.longitude AS dropoff_lon, d.meter_reading AS fare
       FROM trips""",
)

REPORT_DEDUP_STREAM = statement(
    REPORTS,
    """SELECT report_id, ride_id, point_idx, make_timestamp(event_us) AS event_ts,
              make_timestamp(arrival_us) AS arrival_ts, latitude, longitude, meter_increment, ride_status
       FROM reports
       QUALIFY ride_id IS NULL OR point_idx IS NULL OR event_us IS NULL
            OR row_number() OVER (PARTITION BY ride_id, point_idx, event_us ORDER BY arrival_us, report_id) = 1""",
)

RIDE_LIFECYCLE_AUDIT = statement(
    REPORTS,
    _EVENTS,
    """SELECT ride_id, count(*) FILTER (ride_status = 'pickup') AS pickup_count,
              count(*) FILTER (ride_status = 'dropoff') AS dropoff_count,
              count(*) - pickup_count - dropoff_count - count(*) FILTER (ride_status = 'enroute') AS unknown_count,
              CASE WHEN pickup_count + dropoff_count = 0 THEN 'no_ends'
                   WHEN pickup_count = 0 THEN 'no_pickup'
                   WHEN dropoff_count = 0 THEN 'no_dropoff'
                   WHEN pickup_count + dropoff_count > 2 THEN 'repeated_ends'
                   WHEN min(event_us) = min(event_us) FILTER (ride_status = 'pickup')
                    AND max(event_us) = max(event_us) FILTER (ride_status = 'dropoff') THEN 'complete'
                   ELSE 'misordered' END AS verdict
       FROM (SELECT DISTINCT ride_id, event_us, point_idx, ride_status FROM events) GROUP BY ride_id""",
)

METER_RECONCILIATION = statement(
    REPORTS,
    """copies AS (
        SELECT *,
               row_number() OVER (PARTITION BY ride_id, point_idx, event_us ORDER BY arrival_us, report_id) AS copy_no
        FROM reports WHERE ride_id IS NOT NULL AND point_idx IS NOT NULL AND event_us IS NOT NULL)""",
    f"""sums AS (
        SELECT ride_id, coalesce(sum(amount) FILTER (copy_no = 1), 0) AS summed,
               coalesce(sum(amount) FILTER (copy_no > 1), 0) AS resent,
               last({to_money("meter_reading")} ORDER BY event_us, point_idx)
               FILTER (copy_no = 1 AND isfinite(meter_reading)) AS shown
        FROM copies GROUP BY ride_id)""",
    """SELECT ride_id, summed::DOUBLE AS summed_dollars, resent::DOUBLE AS resent_dollars,
              shown::DOUBLE AS final_reading, (shown - summed)::DOUBLE AS difference,
              CASE WHEN shown - summed > 0.01 THEN 'undercounted' WHEN shown - summed < -0.01 THEN 'overcounted'
                   WHEN shown IS NULL THEN 'no_reading' ELSE 'balanced' END AS verdict
       FROM sums""",
)

MISSING_POINT_RANGES = """
    SELECT ride_id,
           (lag(point_idx, 1, -1) OVER (PARTITION BY ride_id ORDER BY point_idx) + 1)::INTEGER AS first_missing,
           point_idx - 1 AS last_missing, (point_idx - first_missing)::BIGINT AS missing_count
    FROM (SELECT DISTINCT ride_id, point_idx FROM ride_reports WHERE ride_id IS NOT NULL AND point_idx >= 0)
    QUALIFY missing_count > 0"""

RIDE_DELIVERY_DISORDER = statement(
    REPORTS,
    _EVENTS,
    """compared AS (
        SELECT *, max(event_ms) OVER (PARTITION BY ride_id ORDER BY arrival_us, report_id) - event_ms AS setback,
               row_number() OVER (PARTITION BY ride_id, point_idx, event_ms) AS copy_no
        FROM events)""",
    """SELECT ride_id, count(*) AS report_count, count(*) FILTER (setback > 0) AS overtaken_count,
              max(setback) AS max_setback_ms, count(point_idx) FILTER (copy_no > 1) AS resent_count,
              max(floor(arrival_us / 1000)::BIGINT - event_ms) AS max_delay_ms
       FROM compared GROUP BY ride_id""",
)

METER_CLOCK_OFFSETS = statement(
    REPORTS,
    _EVENTS,
    """SELECT ride_id, count(*) AS report_count, coalesce(sum(amount), 0)::DOUBLE AS dollars,
              -min(floor(arrival_us / 1000)::BIGINT - event_ms) AS offset_ms,
              CASE WHEN offset_ms BETWEEN -60000 AND 1000 THEN 'on_time' WHEN offset_ms > 0 THEN 'fast'
                   WHEN offset_ms >= -86400000 THEN 'slow' ELSE 'reset' END AS verdict
       FROM events GROUP BY ride_id""",
)

REPORT_DELAYS = statement(
    REPORTS,
    """SELECT report_id, event_ms, floor(arrival_us / 1000)::BIGINT AS arrival_ms, arrival_ms - event_ms AS delay_ms
       FROM reports""",
)

# The sorted delays for each minute, whose quantiles `approx_delay_quantiles` estimates.
SORTED_DELAYS = statement(
    REPORTS,
    f"""SELECT make_timestamp({floor_micros("arrival_us", 60)}) AS minute_start,
               list_sort(list(floor(arrival_us / 1000)::BIGINT - event_ms)) AS delays
        FROM reports WHERE event_us IS NOT NULL GROUP BY ALL""",
)

# The exact counts that `approx_heavy_ride_ids` estimates.
REPORTS_PER_RIDE_AND_SLOT = statement(
    REPORTS,
    f"""SELECT *, sum(reports) OVER (PARTITION BY slot_start)::BIGINT AS slot_count
        FROM (SELECT make_timestamp({floor_micros("arrival_us", 600)}) AS slot_start, ride_id, count(*) AS reports
              FROM reports WHERE ride_id IS NOT NULL GROUP BY ALL)""",
)

_PICKUPS_APART, _DROPOFFS_APART = (
    metres(
        f"a.{endpoint}.latitude",
        f"a.{endpoint}.longitude",
        f"b.{endpoint}.latitude",
        f"b.{endpoint}.longitude",
    )
    for endpoint in "pd"
)

RIDE_POOLING_PARTNERS = statement(
    REPORTS,
    TRIPS,
    f"""partners AS (
        SELECT a.ride_id, b.ride_id AS partner_id, round({_PICKUPS_APART})::BIGINT AS pickup_metres,
               round({_DROPOFFS_APART})::BIGINT AS dropoff_metres
        FROM trips a JOIN trips b ON a.ride_id != b.ride_id AND abs(a.p.event_us - b.p.event_us) <= 120000000
        WHERE pickup_metres <= 300 AND dropoff_metres <= 300
        QUALIFY row_number() OVER (
            PARTITION BY a.ride_id ORDER BY pickup_metres + dropoff_metres, b.p.report_id) = 1)""",
    "SELECT * FROM (SELECT ride_id FROM trips) LEFT JOIN partners USING (ride_id)",
)
