"""Shared SQL fragments for the DuckDB reference queries that the plans are tested against.

The queries favour readability over performance and share no logic with the plans. They work in epoch
microseconds (`event_us` and `arrival_us`) and return UTC timestamps.
"""


def statement(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final query."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def floor_micros(micros: str, seconds: int) -> str:
    """Return SQL that rounds epoch microseconds down to a multiple of `seconds`."""
    step_us = seconds * 1_000_000
    return f"({micros} - ({micros} % {step_us} + {step_us}) % {step_us})"


def cell(degrees: str, cell_size: int | str = 5000) -> str:
    """Return SQL for a coordinate's grid cell index."""
    return f"try_cast(floor(round({degrees} * 1000000) / {cell_size}) AS BIGINT)"


def to_money(amount: str = "meter_increment") -> str:
    """Return SQL that casts an amount to DECIMAL(28, 9), or null if it is not finite."""
    return f"(CASE WHEN isfinite({amount}) THEN {amount}::DECIMAL(28, 9) END)"


def metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the haversine distance between two points, in metres."""
    return f"""(2 * 6371000 * asin(sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""


def sliding_windows_cte(source: str, micros: str, slide: int) -> str:
    """Build the `windowed` CTE: each timestamped `source` row once per one-minute window, starting at `start_us`."""
    return f"""windowed AS (
        SELECT *, {floor_micros(micros, slide)} - back * {slide * 1_000_000} AS start_us, start_us + 60000000 AS end_us
        FROM (SELECT *, unnest(range({60 // slide})) AS back FROM {source} WHERE {micros} IS NOT NULL))"""


def sessionize_cte(source: str, timeout: int = 45) -> str:
    """Build the `sessioned` CTE: ride events from `source`, with their session's first arrival time as `opened_us`."""
    return f"""events AS (SELECT * FROM {source} WHERE ride_id IS NOT NULL AND event_us IS NOT NULL),
    arrivals AS (
        SELECT ride_id, arrival_us, arrival_us - lag(arrival_us) OVER (PARTITION BY ride_id ORDER BY arrival_us) AS gap
        FROM (SELECT DISTINCT ride_id, arrival_us FROM events)),
    sessioned AS (
        SELECT * FROM events JOIN (
            SELECT ride_id, arrival_us, max(arrival_us) FILTER (gap IS NULL OR gap > {timeout * 1_000_000})
                                        OVER (PARTITION BY ride_id ORDER BY arrival_us) AS opened_us
            FROM arrivals) USING (ride_id, arrival_us))"""


WINDOW_BOUNDS = (
    "make_timestamp(start_us) AS window_start, make_timestamp(end_us) AS window_end"
)
ON_MAP = "abs(latitude) <= 90 AND abs(longitude) <= 180"
PICKUP_FIRST_ORDER = (
    "ride_status IS DISTINCT FROM 'pickup', event_us, point_idx NULLS LAST, report_id"
)
REPORT_FIELDS = "ride_id, point_idx, latitude, longitude, meter_increment, make_timestamp(event_us) AS event_ts, ride_status"
LATEST_REPORT_ARRIVAL = "(SELECT epoch_us(max(arrival_ts)) FROM ride_reports)"
LATEST_RECORD_ARRIVAL = "(SELECT epoch_us(max(arrival_ts)) FROM ride_topic)"
ARRIVAL_MIDPOINT = "(SELECT (epoch_us(min(arrival_ts)) + epoch_us(max(arrival_ts))) // 2 FROM ride_topic)"
LATEST_ARRIVAL_BEFORE_STOP = f"(SELECT epoch_us(max(arrival_ts)) FROM ride_topic WHERE epoch_us(arrival_ts) <= {ARRIVAL_MIDPOINT})"

# `reports` holds every stored report; `placed` keeps those with valid coordinates and adds their cell indices.
REPORTS = f"""reports AS (
        SELECT * EXCLUDE (event_ts, arrival_ts), epoch_us(event_ts) AS event_us, epoch_us(arrival_ts) AS arrival_us,
               floor(event_us / 1000)::BIGINT AS event_ms, {to_money()} AS amount
        FROM ride_reports),
    placed AS (SELECT *, {cell("latitude")} AS lat_idx, {cell("longitude")} AS lon_idx FROM reports WHERE {ON_MAP})"""

# The `texts` CTE, read from the topic or uploaded files. `report_id` is [partition, offset] or [file, line].
TOPIC_TEXTS = """texts AS (
        SELECT *, [partition_id, msg_offset] AS report_id, epoch_us(arrival_ts) AS arrival_us,
               try(decode(payload)) AS text
        FROM ride_topic)"""
LINE_TEXTS = "texts AS (SELECT DISTINCT *, [file_id, line_no] AS report_id, line_text AS text FROM report_lines)"

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_IS_NUMBER = "type IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
_ISO_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'"


def _object_pattern(depth: int) -> str:
    nested = f"|{_object_pattern(depth - 1)}" if depth else ""
    return rf'\{{(?:{_JSON_STRING_PATTERN}|[^{{}}"]{nested})*\}}'


def _json_members_ctes(text: str, standard: bool) -> str:
    """Build CTEs `documents` (each text's leading JSON value, or null) and `members` (last value per top-level key)."""
    outside_strings = f"regexp_replace(head, '{_JSON_STRING_PATTERN}', '0', 'g')"
    strict_json_check = (
        rf"AND NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[}}\]]')"
    )
    return rf"""documents AS MATERIALIZED (
        SELECT *, CASE WHEN json_valid(head) {strict_json_check if standard else ""} THEN head END AS document
        FROM (SELECT *, coalesce(nullif(regexp_extract({text}, '^\s*{_object_pattern(4)}'), ''), text) AS head
              FROM texts)),
    members AS (
        SELECT report_id, arg_max(m.type, m.id) AS type, m.key, arg_max(m.value, m.id) ->> '$' AS value
        FROM documents, json_each(document) AS m WHERE json_type(document) = 'OBJECT' GROUP BY report_id, m.key)"""


def _extract_field_sql(name: str, condition: str, value: str = "value") -> str:
    return f"max(CASE WHEN key = '{name}' AND {condition} THEN {value} END)"


IS_INTEGER = f"{_IS_NUMBER} AND try_cast(value AS DOUBLE) = try_cast(value AS INTEGER)"
_ISO_TO_MICROS = f"CASE WHEN regexp_full_match(value, {_ISO_TIMESTAMP_PATTERN}) THEN epoch_us(try_cast(value AS TIMESTAMPTZ)) END"
_DOUBLE_FIELDS = ", ".join(
    f"{_extract_field_sql(name, _IS_NUMBER, 'value::DOUBLE')} AS {name}"
    for name in ("latitude", "longitude", "meter_increment", "meter_reading")
)

# Parses `texts`: `checked` holds every row with strictly parsed fields and a `valid` flag; `accepted` keeps valid rows.
STRICT_PARSE = f"""{_json_members_ctes("text", standard=True)},
    checked AS (
        SELECT *, {to_money()} AS amount,
               (ride_id || point_idx || latitude || longitude || meter_increment || timestamp || ride_status)
               IS NOT NULL AS valid
        FROM documents LEFT JOIN (
            SELECT report_id, {_DOUBLE_FIELDS},
                   {_extract_field_sql("ride_id", "type = 'VARCHAR'")} AS ride_id,
                   {_extract_field_sql("ride_status", "type = 'VARCHAR'")} AS ride_status,
                   {_extract_field_sql("timestamp", "type = 'VARCHAR'")} AS timestamp,
                   {_extract_field_sql("timestamp", "type = 'VARCHAR'", _ISO_TO_MICROS)} AS event_us,
                   {_extract_field_sql("point_idx", IS_INTEGER, "value::INTEGER")} AS point_idx,
                   {_extract_field_sql("passenger_count", IS_INTEGER, "value::INTEGER")} AS passenger_count
            FROM members GROUP BY report_id) USING (report_id)),
    accepted AS (SELECT * FROM checked WHERE valid)"""

_DOUBLE_QUOTED_TEXT = """if(text LIKE '{''%', replace(text, '''', '"'), text)"""

# Parses `texts`: `salvaged` holds every row with leniently parsed fields.
LENIENT_PARSE = f"""{_json_members_ctes(_DOUBLE_QUOTED_TEXT, standard=False)},
    salvaged AS (
        SELECT *, {to_money()} AS amount, floor(event_us / 1000)::BIGINT AS event_ms
        FROM documents LEFT JOIN (
            SELECT report_id, {_DOUBLE_FIELDS},
                   {_extract_field_sql("ride_id", f"(type = 'VARCHAR' OR {_IS_NUMBER})")} AS ride_id,
                   {_extract_field_sql("ride_status", f"(type = 'VARCHAR' OR {_IS_NUMBER})")} AS ride_status,
                   {_extract_field_sql("point_idx", "type LIKE '%BIGINT'", "try_cast(value AS INTEGER)")} AS point_idx,
                   {_extract_field_sql("passenger_count", "type LIKE '%BIGINT'", "try_cast(value AS INTEGER)")} AS passenger_count,
                   coalesce({_extract_field_sql("timestamp", "type = 'VARCHAR'", _ISO_TO_MICROS)},
                            {_extract_field_sql("timestamp", "type LIKE '%BIGINT'", "value::BIGINT * 1000000")}) AS event_us
            FROM members GROUP BY report_id) USING (report_id))"""
