"""DuckDB SQL reference queries for the log plans."""

from curbflow.plans.shared_sql import (
    LENIENT_PARSE,
    LINE_TEXTS,
    REPORT_FIELDS,
    REPORTS,
    STRICT_PARSE,
    IS_INTEGER,
    WINDOW_BOUNDS,
    sliding_windows_cte,
    statement,
)

_UPLOADED = """uploaded AS (
    SELECT * FROM accepted WHERE event_us IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id, point_idx, event_us
                               ORDER BY uploaded_ts DESC, file_id DESC, line_no DESC) = 1)"""

STRICT_LOG_REPORTS = statement(
    LINE_TEXTS, STRICT_PARSE, f"SELECT file_id, line_no, {REPORT_FIELDS} FROM accepted"
)

LENIENT_LOG_REPORTS = statement(
    LINE_TEXTS, LENIENT_PARSE, f"SELECT file_id, line_no, {REPORT_FIELDS} FROM salvaged"
)

SCANNED_LOG_FILES = statement(
    LINE_TEXTS, LENIENT_PARSE, f"SELECT file_id, {REPORT_FIELDS} FROM salvaged"
)

JSON_LINES_LOAD = f"{SCANNED_LOG_FILES} WHERE ride_id IS NOT NULL"

JSON_LINES_EXPORT = statement(
    REPORTS, f"SELECT {REPORT_FIELDS} FROM reports WHERE ride_id IS NOT NULL"
)

DOCUMENTED_SCHEMA_CHECK = statement(
    LINE_TEXTS,
    STRICT_PARSE,
    f"""states AS (
        SELECT file_id, key, CASE
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN type IS NULL THEN 'missing'
            WHEN type = 'NULL' THEN 'null'
            WHEN key IN ('ride_id', 'timestamp', 'ride_status') THEN if(type = 'VARCHAR', 'ok', 'mistyped')
            WHEN key IN ('point_idx', 'passenger_count') THEN if({IS_INTEGER}, 'ok', 'mistyped')
            ELSE if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'ok', 'mistyped') END AS state
        FROM (SELECT *, unnest(['ride_id', 'point_idx', 'latitude', 'longitude', 'timestamp', 'meter_reading',
                                'meter_increment', 'ride_status', 'passenger_count']) AS key FROM documents)
        LEFT JOIN members USING (report_id, key))""",
    """SELECT file_id, key AS field_name, count(*) FILTER (state = 'unreadable') AS unreadable_count,
              count(*) FILTER (state = 'missing') AS missing_count, count(*) FILTER (state = 'null') AS null_count,
              count(*) FILTER (state = 'mistyped') AS mistyped_count, count(*) FILTER (state = 'ok') AS ok_count
       FROM states GROUP BY ALL""",
)

_VALUES = "struct_pack(latitude, longitude, meter_increment, ride_status)"

UPLOAD_MERGE = statement(
    REPORTS,
    LINE_TEXTS,
    STRICT_PARSE,
    _UPLOADED,
    f"""kept AS (
        SELECT ride_id, point_idx, event_us, {_VALUES} AS before FROM reports
        WHERE ride_id IS NOT NULL AND point_idx IS NOT NULL AND event_us IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ride_id, point_idx, event_us
                                   ORDER BY arrival_us DESC, report_id DESC) = 1)""",
    f"""SELECT ride_id, point_idx, make_timestamp(event_us) AS event_ts, unnest(coalesce(after, before)),
               CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'kept'
                    WHEN before IS NOT DISTINCT FROM after THEN 'confirmed' ELSE 'updated' END AS outcome
        FROM kept FULL JOIN (SELECT ride_id, point_idx, event_us, {_VALUES} AS after FROM uploaded)
        USING (ride_id, point_idx, event_us)""",
)

DOLLAR_RESTATEMENT = statement(
    REPORTS,
    LINE_TEXTS,
    STRICT_PARSE,
    _UPLOADED,
    """both_kinds AS (
        SELECT event_us, amount, false AS recovered FROM reports UNION ALL
        SELECT event_us, amount, true FROM uploaded ANTI JOIN reports USING (ride_id, point_idx, event_us))""",
    sliding_windows_cte("both_kinds", "event_us", 10),
    f"""SELECT {WINDOW_BOUNDS}, count(*) FILTER (recovered) AS recovered_count,
               coalesce(sum(amount) FILTER (NOT recovered), 0)::DOUBLE AS old_dollars,
               sum(amount)::DOUBLE AS new_dollars
        FROM windowed GROUP BY ALL HAVING recovered_count > 0""",
)
