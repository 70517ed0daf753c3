"""DuckDB SQL reference queries for the grid cell plans."""

from curbflow.plans.shared_sql import (
    LATEST_RECORD_ARRIVAL,
    LATEST_REPORT_ARRIVAL,
    REPORTS,
    STRICT_PARSE,
    TOPIC_TEXTS,
    cell,
    floor_micros,
    statement,
)

_CENTRES = (
    "lat_idx * 0.005 + 0.0025 AS lat_centre, lon_idx * 0.005 + 0.0025 AS lon_centre"
)

_LABELLED = f"""labelled AS (
    SELECT *, CASE WHEN abs(latitude) < 10000 THEN {cell("latitude")} END AS lat_idx,
           CASE WHEN abs(longitude) < 10000 THEN {cell("longitude")} END AS lon_idx, {_CENTRES},
           lat_centre::DOUBLE AS centre_lat, lon_centre::DOUBLE AS centre_lon,
           lat_centre || ',' || lon_centre AS cell_key
    FROM ride_reports)"""

_MINUTES = f"""minutes AS (
    SELECT {floor_micros("arrival_us", 60)} AS minute_us, lat_idx, lon_idx, count(*) AS reports,
           count(amount) AS paying, sum(amount) AS total
    FROM placed GROUP BY ALL)"""

GRID_CELL_LABELS = statement(
    _LABELLED,
    "SELECT report_id, lat_idx, lon_idx, centre_lat, centre_lon, cell_key FROM labelled",
)

SNAPPED_POSITIONS = statement(
    _LABELLED,
    "SELECT report_id, latitude, longitude, centre_lat, centre_lon FROM labelled",
)

REPORT_CELL_KEYS = statement(_LABELLED, "SELECT report_id, cell_key FROM labelled")

CELL_COUNTS_BY_SECOND = statement(
    TOPIC_TEXTS,
    STRICT_PARSE,
    f"""snapped AS (
        SELECT {floor_micros("arrival_us", 1)} AS start_us, {cell("latitude")} AS lat_idx, {cell("longitude")} AS lon_idx,
               {_CENTRES}
        FROM accepted)""",
    """SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 1000000) AS window_end,
              lat_centre || ',' || lon_centre AS cell_key, lat_centre::DOUBLE AS latitude,
              lon_centre::DOUBLE AS longitude, count(*) AS rides_count
       FROM snapped GROUP BY ALL""",
)

CLOSED_CELL_COUNTS = f"SELECT * FROM ({CELL_COUNTS_BY_SECOND}) WHERE epoch_us(window_end) <= {LATEST_RECORD_ARRIVAL}"

_MESSAGE = "to_json({'key': cell_key, 'latitude': latitude, 'longitude': longitude, 'ridesCount': rides_count})::VARCHAR"

CELL_COUNT_MESSAGES = (
    f"SELECT window_start, {_MESSAGE} AS value FROM ({CELL_COUNTS_BY_SECOND})"
)

PUBLISHED_HEATMAP = (
    f"SELECT window_start, window_end, {_MESSAGE} AS value FROM ({CLOSED_CELL_COUNTS})"
)

CELL_HEATMAP_JOB = f"SELECT *, {_MESSAGE} AS message FROM ({CLOSED_CELL_COUNTS})"

CELL_ACTIVITY_BACKFILL = statement(
    REPORTS,
    f"""SELECT make_timestamp({floor_micros("event_us", 60)}) AS minute_start, lat_idx, lon_idx, count(*) AS report_count,
               count(DISTINCT ride_id) AS ride_count, coalesce(sum(amount), 0)::DOUBLE AS dollars
        FROM placed WHERE event_us IS NOT NULL GROUP BY ALL""",
)

HEATMAP_ZOOM_LEVELS = statement(
    REPORTS,
    f"""SELECT cell_size, {cell("latitude", "cell_size")} AS lat_idx, {cell("longitude", "cell_size")} AS lon_idx,
               count(*) AS report_count, count(DISTINCT ride_id) AS ride_count
        FROM (SELECT ride_id, latitude, longitude, unnest([1250, 2500, 5000, 10000, 20000, 40000]) AS cell_size
              FROM placed)
        GROUP BY ALL""",
)

HEATMAP_SMOOTHED = statement(
    REPORTS,
    _MINUTES,
    """shares AS (
        SELECT minute_us, lat_idx + side // 3 - 1 AS to_lat, lon_idx + side % 3 - 1 AS to_lon, reports,
               [1, 2, 1, 2, 4, 2, 1, 2, 1][side + 1] AS weight
        FROM (SELECT *, unnest(range(9)) AS side FROM minutes))""",
    """SELECT make_timestamp(minute_us) AS minute_start, to_lat AS lat_idx, to_lon AS lon_idx,
              sum(if(weight = 4, reports, 0))::BIGINT AS report_count, sum(reports * weight / 16) AS heat
       FROM shares GROUP BY ALL""",
)

TOP_EARNING_CELLS_STREAM = statement(
    REPORTS,
    _MINUTES,
    f"""SELECT make_timestamp(minute_us) AS minute_start,
               row_number() OVER (PARTITION BY minute_us ORDER BY total DESC, lat_idx, lon_idx)::INTEGER AS place,
               lat_idx, lon_idx, paying AS report_count, total::DOUBLE AS dollars
        FROM minutes WHERE paying > 0 AND minute_us + 60000000 <= {LATEST_REPORT_ARRIVAL} QUALIFY place <= 10""",
)

CELL_SURGE_STREAM = statement(
    REPORTS,
    _MINUTES,
    f"""SELECT make_timestamp(minute_us) AS minute_start, lat_idx, lon_idx, reports AS report_count,
               coalesce(sum(reports) OVER (PARTITION BY lat_idx, lon_idx ORDER BY minute_us
                                           RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING),
                       0)::BIGINT AS previous_count
        FROM minutes
        QUALIFY reports >= 10 AND 5 * reports >= 3 * previous_count AND minute_us + 60000000 <= {LATEST_REPORT_ARRIVAL}
            AND minute_us >= (SELECT {floor_micros("min(arrival_us)", 60)} + 300000000 FROM reports)""",
)

# The exact counts that `approx_rides_per_cell` estimates.
RIDES_PER_CELL = statement(
    REPORTS,
    f"""SELECT grain,
               make_timestamp(if(grain = 'hour', {floor_micros("arrival_us", 3600)}, {floor_micros("arrival_us", 60)})) AS period_start,
               lat_idx, lon_idx, count(*) AS report_count, count(DISTINCT ride_id) AS ride_count
        FROM (SELECT *, unnest(['minute', 'hour']) AS grain FROM placed WHERE ride_id IS NOT NULL) GROUP BY ALL""",
)
