"""DuckDB SQL equivalents of the track plans."""

from curbflow.plans.rides_sql import TRIPS
from curbflow.plans.shared_sql import REPORTS, cell, floor_micros, metres, statement

# `fixes` is deduplicated by ride and event time. In `legs`, `a` is the previous GPS fix and `b` the next.
_LEGS = f"""fixes AS (
        SELECT report_id, ride_id, event_us, event_ms, latitude, longitude, lat_idx, lon_idx FROM placed
        WHERE ride_id IS NOT NULL AND event_us IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ride_id, event_us ORDER BY report_id) = 1),
    legs AS (
        SELECT *, {metres("a.latitude", "a.longitude", "latitude", "longitude")} AS metres,
               (event_us - a.event_us) / 1000000 AS seconds,
               greatest(abs(lat_idx - a.lat_idx), abs(lon_idx - a.lon_idx)) AS cells_moved
        FROM (SELECT *, lag(fixes) OVER track AS a, lead(fixes) OVER track AS b FROM fixes
              WINDOW track AS (PARTITION BY ride_id ORDER BY event_us)))"""


def _connected_components_ctes(nodes: str, join_condition: str, label: str) -> str:
    """Build CTEs in which `components` assigns each (y, x) in `nodes` the minimum `label` of its component."""
    return f"""links AS MATERIALIZED (
        SELECT m.y, m.x, n.y AS to_y, n.x AS to_x FROM {nodes} m JOIN {nodes} n ON {join_condition}),
    components(y, x, label) USING KEY (y, x) AS (
        SELECT y, x, {label} FROM {nodes} UNION ALL
        SELECT to_y, to_x, min(news.label) FROM components news JOIN links USING (y, x)
        JOIN recurring.components known ON (known.y, known.x) = (to_y, to_x)
        WHERE news.label < known.label GROUP BY to_y, to_x)"""


# All GPS fixes; `route_simplification` selects a subset of these.
FIXES = statement(
    REPORTS,
    _LEGS,
    "SELECT report_id, ride_id, make_timestamp(event_us) AS event_ts, latitude, longitude FROM fixes",
)

FLEET_PLAYBACK_FRAMES = statement(
    REPORTS,
    _LEGS,
    f"""between_fixes AS (
        SELECT *, (frame_us - a.event_us) / (event_us - a.event_us) AS share
        FROM (SELECT *, unnest(range({floor_micros("a.event_us", 10)} + 10000000, event_us, 10000000)) AS frame_us
              FROM legs WHERE seconds <= 45))""",
    """SELECT ride_id, make_timestamp(event_us) AS frame_ts, latitude, longitude, false AS interpolated
       FROM fixes WHERE event_us % 10000000 = 0
       UNION ALL
       SELECT ride_id, make_timestamp(frame_us), a.latitude + (latitude - a.latitude) * share,
              a.longitude + (longitude - a.longitude) * share, true
       FROM between_fixes""",
)

CELL_SPEED_MAP = statement(
    REPORTS,
    _LEGS,
    f"""SELECT make_timestamp({floor_micros("a.event_us", 600)}) AS slot_start, a.lat_idx, a.lon_idx, count(*) AS leg_count,
               sum(metres) AS total_metres, sum(seconds) AS total_seconds, 3.6 * sum(metres) / sum(seconds) AS speed_kmh
        FROM legs WHERE seconds <= 45 AND metres / seconds <= 60 GROUP BY ALL""",
)

CELL_VISITS = statement(
    REPORTS,
    _LEGS,
    """numbered AS (
        SELECT *, count(*) FILTER (a IS NULL OR cells_moved > 0 OR seconds > 45)
                  OVER (PARTITION BY ride_id ORDER BY event_us) AS visit_no FROM legs)""",
    """SELECT ride_id, visit_no, lat_idx, lon_idx, make_timestamp(min(event_us)) AS first_ts,
              make_timestamp(max(event_us)) AS last_ts, count(*) AS fix_count
       FROM numbered GROUP BY ALL""",
)

RIDE_STOPS = statement(
    REPORTS,
    _LEGS,
    """numbered AS (
        SELECT *, count(*) FILTER (a IS NULL OR seconds > 45 OR metres > seconds)
                  OVER (PARTITION BY ride_id ORDER BY event_us) AS stay_no FROM legs)""",
    """SELECT ride_id, make_timestamp(min(event_us)) AS first_ts, make_timestamp(max(event_us)) AS last_ts,
              arg_min(latitude, event_us) AS latitude, arg_min(longitude, event_us) AS longitude,
              (max(event_us) - min(event_us)) / 1000000 AS seconds
       FROM numbered GROUP BY ride_id, stay_no HAVING max(event_us) - min(event_us) >= 30000000""",
)

RIDE_DISTANCES = statement(
    REPORTS,
    _LEGS,
    """totals AS (
        SELECT ride_id, count(*) AS fix_count, count(*) FILTER (metres / seconds > 60) AS skipped_legs,
               coalesce(sum(metres) FILTER (metres / seconds <= 60), 0) AS path_metres,
               arg_min([latitude, longitude], event_us) AS origin, arg_max([latitude, longitude], event_us) AS goal
        FROM legs GROUP BY ride_id)""",
    f"""SELECT * EXCLUDE (origin, goal), {metres("origin[1]", "origin[2]", "goal[1]", "goal[2]")} AS direct_metres
        FROM totals""",
)

POSITION_JUMPS = statement(
    REPORTS,
    _LEGS,
    f"""SELECT report_id, ride_id, make_timestamp(event_us) AS event_ts, latitude, longitude, metres AS metres_in,
               {metres("latitude", "longitude", "b.latitude", "b.longitude")} AS metres_out
        FROM legs
        WHERE metres / seconds > 60 AND metres_out > 60 * (b.event_us - event_us) / 1000000
          AND {metres("a.latitude", "a.longitude", "b.latitude", "b.longitude")}
              <= 60 * (b.event_us - a.event_us) / 1000000""",
)

_RANK_STEP = """scores{after} AS MATERIALIZED (
    SELECT here, 0.85 * coalesce(received, 0)
           + (SELECT (0.15 + 0.85 * coalesce(sum(score) FILTER (moves_out = 0), 0)) / count(*)
              FROM scores{before} JOIN cells USING (here)) AS score
    FROM cells LEFT JOIN (
        SELECT there AS here, sum(score / moves_out) AS received
        FROM moves JOIN scores{before} USING (here) JOIN cells USING (here) GROUP BY there) USING (here))"""

CELL_FLOW_RANK = statement(
    REPORTS,
    _LEGS,
    """moves AS MATERIALIZED (
        SELECT [a.lat_idx, a.lon_idx] AS here, [lat_idx, lon_idx] AS there
        FROM legs WHERE seconds <= 45 AND cells_moved = 1)""",
    """cells AS MATERIALIZED (
        SELECT here, count(*) FILTER (leaving) AS moves_out, count(*) FILTER (NOT leaving) AS moves_in
        FROM (SELECT here, true AS leaving FROM moves UNION ALL SELECT there, false FROM moves) GROUP BY here)""",
    "scores0 AS (SELECT here, 1 / count(*) OVER () AS score FROM cells)",
    *(_RANK_STEP.format(before=step, after=step + 1) for step in range(20)),
    "SELECT here[1] AS lat_idx, here[2] AS lon_idx, moves_out, moves_in, score FROM cells JOIN scores20 USING (here)",
)

TRAVEL_TIMES_FROM_HUB = statement(
    REPORTS,
    _LEGS,
    """moves AS (
        SELECT lag(lat_idx) OVER track AS y, lag(lon_idx) OVER track AS x, lat_idx AS to_y, lon_idx AS to_x,
               event_ms - lag(event_ms) OVER track AS move_ms
        FROM legs WHERE a IS NULL OR cells_moved > 0 WINDOW track AS (PARTITION BY ride_id ORDER BY event_us))""",
    """links AS MATERIALIZED (
        SELECT y, x, to_y, to_x, list_sort(list(move_ms))[(count(*) + 1) // 2] AS link_ms
        FROM moves WHERE greatest(abs(y - to_y), abs(x - to_x)) = 1 GROUP BY ALL)""",
    "hub AS (SELECT lat_idx, lon_idx FROM fixes GROUP BY ALL ORDER BY count(*) DESC, lat_idx, lon_idx LIMIT 1)",
    """reached(y, x, travel_ms) USING KEY (y, x) AS (
        SELECT lat_idx, lon_idx, 0::BIGINT FROM hub UNION ALL
        SELECT to_y, to_x, min(news.travel_ms + link_ms) FROM reached news JOIN links USING (y, x)
        LEFT JOIN recurring.reached known ON known.y = to_y AND known.x = to_x
        WHERE known.travel_ms IS NULL OR news.travel_ms + link_ms < known.travel_ms GROUP BY to_y, to_x)""",
    "SELECT y AS lat_idx, x AS lon_idx, travel_ms FROM reached",
)

HOTSPOT_REGIONS = statement(
    REPORTS,
    f"""counts AS (
        SELECT {cell("latitude", 1000)} AS y, {cell("longitude", 1000)} AS x, count(*) AS reports
        FROM placed GROUP BY ALL)""",
    "busy AS (SELECT * FROM counts QUALIFY reports * count(*) OVER () >= 2 * sum(reports) OVER ())",
    _connected_components_ctes(
        "busy", "abs(m.y - n.y) <= 1 AND abs(m.x - n.x) <= 1", "[y, x]"
    ),
    """SELECT y AS lat_idx, x AS lon_idx, reports AS report_count,
              label[1] AS region_lat_idx, label[2] AS region_lon_idx,
              count(*) OVER (PARTITION BY label) AS region_cells,
              sum(reports) OVER (PARTITION BY label)::BIGINT AS region_reports
       FROM busy JOIN components USING (y, x)""",
)

PICKUP_DENSITY_CLUSTERS = statement(
    REPORTS,
    TRIPS,
    f"points AS (SELECT ride_id, report_id, {cell('latitude', 100)} AS y, {cell('longitude', 100)} AS x FROM pickups)",
    """core_points AS (
        SELECT m.report_id, m.y, m.x FROM points m JOIN points n ON (m.y - n.y) ** 2 + (m.x - n.x) ** 2 <= 25
        GROUP BY ALL HAVING count(*) >= (SELECT greatest(4, ceil(count(*) / 500)) FROM points))""",
    "cores AS (SELECT y, x, min(report_id) AS least_id FROM core_points GROUP BY ALL)",
    _connected_components_ctes(
        "cores", "(m.y - n.y) ** 2 + (m.x - n.x) ** 2 <= 25", "least_id"
    ),
    """SELECT ride_id, report_id,
              CASE WHEN report_id IN (SELECT report_id FROM core_points) THEN 'core'
                   WHEN min(label) IS NULL THEN 'noise' ELSE 'border' END AS role, min(label) AS cluster_id
       FROM points m LEFT JOIN components n ON (m.y - n.y) ** 2 + (m.x - n.x) ** 2 <= 25 GROUP BY ride_id, report_id""",
)

SHARED_ID_TRACKS = statement(
    REPORTS,
    f"""points AS MATERIALIZED (
        SELECT *, {cell("latitude", 1)} AS y, {cell("longitude", 1)} AS x FROM placed
        WHERE ride_id IS NOT NULL AND point_idx IS NOT NULL AND event_us IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ride_id, point_idx, event_us, y, x ORDER BY report_id) = 1)""",
    """steps AS (
        SELECT a.report_id AS earlier, b.report_id AS later, b.point_idx::BIGINT - a.point_idx AS step,
               (a.y - b.y) * (a.y - b.y) + (a.x - b.x) * (a.x - b.x) AS squared
        FROM points a
        JOIN points b ON a.ride_id = b.ride_id AND a.passenger_count IS NOT DISTINCT FROM b.passenger_count
        WHERE step BETWEEN 1 AND 3 AND b.event_us - a.event_us BETWEEN 0 AND 45000000 AND squared <= 25000000)""",
    """links AS MATERIALIZED (
        SELECT * FROM steps
        QUALIFY row_number() OVER (PARTITION BY earlier ORDER BY step, squared, later) = 1
            AND row_number() OVER (PARTITION BY later ORDER BY step, squared, earlier) = 1)""",
    """tracks(report_id, ride_id, track_id) AS (
        SELECT report_id, ride_id, report_id FROM points ANTI JOIN links ON report_id = later
        UNION ALL SELECT later, ride_id, track_id FROM tracks JOIN links ON report_id = earlier)""",
    "SELECT *, count(*) OVER (PARTITION BY track_id) AS track_points FROM tracks",
)
