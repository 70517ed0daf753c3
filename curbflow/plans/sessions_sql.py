"""DuckDB reference queries for the session plans."""

from curbflow.plans.shared_sql import (
    LATEST_ARRIVAL_BEFORE_STOP,
    LATEST_RECORD_ARRIVAL,
    LATEST_REPORT_ARRIVAL,
    LENIENT_PARSE,
    ARRIVAL_MIDPOINT,
    ON_MAP,
    PICKUP_FIRST_ORDER,
    REPORTS,
    TOPIC_TEXTS,
    cell,
    floor_micros,
    sessionize_cte,
    statement,
)

_TOPIC_SESSIONS = TOPIC_TEXTS, LENIENT_PARSE, sessionize_cte("salvaged")
_STORED_SESSIONS = REPORTS, sessionize_cte("reports")

# `states` holds a session's state after each second of arrival time in which it received a report.
_SESSION_STATES = f"""seconds AS (
        SELECT ride_id, opened_us, {floor_micros("arrival_us", 1)} AS second_us, max(arrival_us) AS last_us,
               min(event_ms) AS least_ms, max(event_ms) AS greatest_ms, bool_or(ride_status = 'pickup') AS has_pickup,
               first(struct_pack(latitude, longitude) ORDER BY {PICKUP_FIRST_ORDER}) AS place
        FROM sessioned GROUP BY ALL),
    states AS (
        SELECT ride_id, opened_us, second_us, last_us, lead(second_us) OVER so_far IS NULL AS is_last,
               bool_or(has_pickup) OVER so_far AS confirmed,
               coalesce(last_value(if(has_pickup, place, NULL) IGNORE NULLS) OVER so_far,
                        first_value(place) OVER so_far) AS point,
               first_value(least_ms) OVER so_far AS start_ms, max(greatest_ms) OVER so_far - start_ms AS duration_ms
        FROM seconds WINDOW so_far AS (PARTITION BY ride_id, opened_us ORDER BY second_us))"""

_SESSION_BOUNDS = "bounds AS (SELECT ride_id, opened_us, max(arrival_us) AS last_us FROM sessioned GROUP BY ALL)"


def _session_messages_sql(expired: str, emitted_us: str) -> str:
    return f"""SELECT ride_id AS sessionId, point.latitude, point.longitude, start_ms AS startTimestamp,
                      duration_ms AS durationMs, {expired} AS expired, make_timestamp(opened_us) AS openedAt,
                      make_timestamp({emitted_us}) AS emittedAt FROM states"""


def _timeout_stats_sql(timeout: int) -> str:
    return statement(
        REPORTS,
        sessionize_cte("reports", timeout),
        _SESSION_BOUNDS,
        f"""levels AS (
            SELECT sum(change) OVER (ORDER BY moment) AS open
            FROM (SELECT unnest([opened_us, last_us + {timeout * 1_000_000}]) AS moment,
                         unnest([1, -1]) AS change FROM bounds))""",
        f"""SELECT {timeout} AS timeout_s, count(*) AS ride_count, coalesce(sum(sessions), 0)::BIGINT AS session_count,
                   count(*) FILTER (sessions > 1) AS split_ride_count,
                   (SELECT coalesce(max(open), 0)::BIGINT FROM levels) AS peak_open
            FROM (SELECT count(*) AS sessions FROM bounds GROUP BY ride_id)""",
    )


SESSION_EVENTS = statement(
    *_TOPIC_SESSIONS,
    """SELECT partition_id, msg_offset, ride_id AS session_id, make_timestamp(event_us) AS event_ts,
              ride_status, latitude, longitude FROM events""",
)

TOPIC_SESSION_UPDATES = statement(
    *_TOPIC_SESSIONS, _SESSION_STATES, _session_messages_sql("false", "second_us")
)

TOPIC_SESSION_EXPIRIES = statement(
    *_TOPIC_SESSIONS,
    _SESSION_STATES,
    f"{_session_messages_sql('true', 'second_us + 45000000')} WHERE is_last AND {LATEST_RECORD_ARRIVAL} - last_us > 45000000",
)

TOPIC_SESSION_CHANGELOG = (
    f"({TOPIC_SESSION_UPDATES}) UNION ALL ({TOPIC_SESSION_EXPIRIES})"
)

RIDE_SESSIONS_JOB = statement(
    *_TOPIC_SESSIONS,
    _SESSION_STATES,
    f"""SELECT ride_id AS session_id, make_timestamp(opened_us) AS opened_at, point.latitude, point.longitude,
               start_ms, duration_ms, {LATEST_RECORD_ARRIVAL} - last_us > 45000000 AS expired
        FROM states WHERE is_last""",
)

LIVE_PICKUP_MAP_STREAM = statement(
    *_TOPIC_SESSIONS,
    _SESSION_STATES,
    f"snapshots AS (SELECT max(arrival_us) AS now_us FROM texts GROUP BY {floor_micros('arrival_us', 900)})",
    """active AS (
        SELECT now_us, confirmed, point.* FROM snapshots JOIN states ON last_us BETWEEN now_us - 45000000 AND now_us
        QUALIFY row_number() OVER (PARTITION BY now_us, ride_id ORDER BY last_us DESC) = 1)""",
    f"""SELECT make_timestamp(now_us) AS snapshot_ts, {cell("latitude")} AS lat_idx, {cell("longitude")} AS lon_idx,
               count(*) AS active_count, count(*) FILTER (confirmed) AS confirmed_count
        FROM active WHERE {ON_MAP} GROUP BY ALL""",
)

RIDE_SESSIONS_RESTART = statement(
    *_TOPIC_SESSIONS,
    _SESSION_STATES,
    f"""SELECT ride_id AS session_id, make_timestamp(opened_us) AS opened_at, start_ms, duration_ms,
               if(opened_us <= {ARRIVAL_MIDPOINT}, 1, 2) AS opened_run,
               CASE WHEN {LATEST_ARRIVAL_BEFORE_STOP} - last_us > 45000000 THEN 1
                    WHEN {LATEST_RECORD_ARRIVAL} - last_us > 45000000 THEN 2 END AS expired_run
        FROM states WHERE is_last""",
)

SESSION_CHANGELOG_STREAM = statement(
    *_STORED_SESSIONS,
    _SESSION_STATES,
    f"""SELECT ride_id AS session_id, make_timestamp(second_us + if(expired, 45000000, 0)) AS emitted_at, expired,
               point.latitude, point.longitude, start_ms, duration_ms
        FROM (SELECT *, false AS expired FROM states UNION ALL
              SELECT *, true FROM states WHERE is_last AND {LATEST_REPORT_ARRIVAL} - last_us > 45000000)""",
)

ACTIVE_RIDES_UPSERT = statement(
    *_STORED_SESSIONS,
    f"""SELECT ride_id, make_timestamp(opened_us) AS opened_at,
               make_timestamp(max(arrival_us) OVER whole) AS last_arrival_ts, make_timestamp(event_us) AS event_ts,
               latitude, longitude, ride_status, count(*) OVER whole AS report_count,
               coalesce(sum(amount) OVER whole, 0)::DOUBLE AS dollars
        FROM sessioned WINDOW whole AS (PARTITION BY ride_id, opened_us)
        QUALIFY row_number() OVER (PARTITION BY ride_id, opened_us ORDER BY event_us DESC, report_id DESC) = 1
            AND {LATEST_REPORT_ARRIVAL} - max(arrival_us) OVER whole <= 45000000""",
)

RIDE_SESSIONS_BACKFILL = statement(
    *_STORED_SESSIONS,
    f"""SELECT ride_id AS session_id, make_timestamp(opened_us) AS opened_at,
               make_timestamp(max(arrival_us)) AS last_arrival_ts, count(*) AS report_count,
               first(latitude ORDER BY {PICKUP_FIRST_ORDER}) AS latitude,
               first(longitude ORDER BY {PICKUP_FIRST_ORDER}) AS longitude,
               min(event_ms) AS start_ms, max(event_ms) - min(event_ms) AS duration_ms
        FROM sessioned GROUP BY ride_id, opened_us""",
)

SESSION_TIMEOUT_CURVE = " UNION ALL ".join(
    f"({_timeout_stats_sql(timeout)})" for timeout in (15, 30, 45, 60, 120, 300)
)

ACTIVE_SESSIONS_TIMELINE = statement(
    *_STORED_SESSIONS,
    _SESSION_BOUNDS,
    f"""moments AS (
        SELECT {floor_micros("moment", 1)} AS second_us, change
        FROM (SELECT unnest([opened_us, last_us + 45000000]) AS moment,
                         unnest([1, -1]) AS change FROM bounds))""",
    """SELECT make_timestamp(second_us) AS second_start, count(*) FILTER (change = 1) AS opened_count,
              count(*) FILTER (change = -1) AS ended_count,
              (sum(sum(change)) OVER (ORDER BY second_us))::BIGINT AS active_count
       FROM moments GROUP BY second_us""",
)

ACTIVE_PICKUP_MAP = statement(
    *_STORED_SESSIONS,
    _SESSION_BOUNDS,
    f"""snapshots AS (
        SELECT ride_id, opened_us,
               unnest(generate_series({floor_micros("opened_us", 60)},
                                      least(last_us + 45000000, {LATEST_REPORT_ARRIVAL}), 60000000)) AS at_us
        FROM bounds)""",
    f"""shown AS (
        SELECT at_us, first(latitude ORDER BY {PICKUP_FIRST_ORDER}) AS latitude,
               first(longitude ORDER BY {PICKUP_FIRST_ORDER}) AS longitude
        FROM snapshots JOIN sessioned USING (ride_id, opened_us) WHERE arrival_us <= at_us
        GROUP BY at_us, ride_id, opened_us HAVING at_us - max(arrival_us) <= 45000000)""",
    f"""SELECT make_timestamp(at_us) AS snapshot_ts, {cell("latitude")} AS lat_idx, {cell("longitude")} AS lon_idx,
               count(*) AS active_count
        FROM shown WHERE {ON_MAP} GROUP BY ALL""",
)
