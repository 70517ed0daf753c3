"""DuckDB SQL reference queries for the feed plans."""

from curbflow.plans.shared_sql import (
    LENIENT_PARSE,
    REPORT_FIELDS,
    STRICT_PARSE,
    TOPIC_TEXTS,
    floor_micros,
    statement,
)

_RECORD_COLUMNS = "partition_id, msg_offset, make_timestamp(arrival_us) AS arrival_ts"


def _json_type_name_sql(duckdb_type: str) -> str:
    return f"""CASE WHEN {duckdb_type} = 'VARCHAR' THEN 'string'
                    WHEN {duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower({duckdb_type}) END"""


TOPIC_RECORDS = statement(
    TOPIC_TEXTS,
    f"SELECT topic, {_RECORD_COLUMNS}, octet_length(payload) AS payload_bytes FROM texts",
)

TOPIC_RAW_ARCHIVE = statement(
    TOPIC_TEXTS,
    f"""SELECT partition_id, msg_offset, topic, make_timestamp(arrival_us) AS arrival_ts,
               try(decode(msg_key)) AS key_text, text AS payload_text, octet_length(payload) AS payload_bytes,
               make_timestamp({floor_micros("arrival_us", 3600)}) AS arrival_hour
        FROM texts""",
)

DECODED_RECORDS = statement(
    TOPIC_TEXTS,
    "SELECT partition_id, msg_offset, try(decode(msg_key)) AS key_text, text AS payload_text FROM texts",
)

WELLFORMED_PAYLOADS = statement(
    TOPIC_TEXTS,
    STRICT_PARSE,
    f"""SELECT partition_id, msg_offset, {_json_type_name_sql("json_type(document)")} AS json_type
        FROM documents WHERE document IS NOT NULL""",
)

CONFORMING_PAYLOADS = statement(
    TOPIC_TEXTS,
    STRICT_PARSE,
    "SELECT partition_id, msg_offset, text AS payload_text FROM accepted",
)

REPORTS_STRICT_TABLE = statement(
    TOPIC_TEXTS,
    STRICT_PARSE,
    f"SELECT {_RECORD_COLUMNS}, {REPORT_FIELDS}, meter_reading, passenger_count FROM accepted",
)

REPORTS_LENIENT_TABLE = statement(
    TOPIC_TEXTS,
    LENIENT_PARSE,
    f"SELECT {_RECORD_COLUMNS}, {REPORT_FIELDS} FROM salvaged",
)

REPORT_COLLECTOR = statement(
    TOPIC_TEXTS,
    LENIENT_PARSE,
    """SELECT msg_offset * 65536 + partition_id AS report_id, ride_id, point_idx, latitude, longitude,
              make_timestamp(event_us) AS event_ts, meter_reading, meter_increment, ride_status, passenger_count,
              make_timestamp(arrival_us) AS arrival_ts
       FROM salvaged""",
)

REPORTS_NAMING_A_RIDE = f"{REPORTS_LENIENT_TABLE} WHERE ride_id IS NOT NULL"

# Expected field values in the echo job's output. The exact JSON formatting is unspecified.
ECHOED_REPORTS = statement(
    TOPIC_TEXTS, STRICT_PARSE, f"SELECT {REPORT_FIELDS} FROM accepted"
)

_INVALID_FIELDS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)"
    for name in (
        "ride_id",
        "point_idx",
        "latitude",
        "longitude",
        "meter_increment",
        "timestamp",
        "ride_status",
    )
)

MESSAGE_QUARANTINE = statement(
    TOPIC_TEXTS,
    STRICT_PARSE,
    f"""SELECT {_RECORD_COLUMNS},
               CASE WHEN payload IS NULL THEN 'no_payload' WHEN document IS NULL THEN 'not_json'
                    WHEN json_type(document) != 'OBJECT' THEN 'not_object' ELSE 'bad_fields' END AS reason,
               if(reason = 'bad_fields', concat_ws(',', {_INVALID_FIELDS}), NULL) AS bad_fields
        FROM checked WHERE NOT valid""",
)

PAYLOAD_FIELD_PROFILE = statement(
    TOPIC_TEXTS,
    STRICT_PARSE,
    f"""SELECT key AS field_name, {_json_type_name_sql("type")} AS json_type, count(*) AS message_count,
               make_timestamp(min(arrival_us)) AS first_seen, make_timestamp(max(arrival_us)) AS last_seen,
               key IN ('ride_id', 'point_idx', 'latitude', 'longitude', 'timestamp', 'meter_reading',
                       'meter_increment', 'ride_status', 'passenger_count') AS documented
        FROM members JOIN documents USING (report_id) GROUP BY ALL""",
)

FEED_HEALTH_STREAM = statement(
    TOPIC_TEXTS,
    STRICT_PARSE,
    f"""SELECT partition_id, make_timestamp({floor_micros("arrival_us", 60)}) AS minute_start, count(*) AS message_count,
               coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
               min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
               count(*) FILTER (NOT valid) AS rejected_count,
               count(*) FILTER (valid AND event_us IS NULL) AS untimed_count,
               count(*) FILTER (valid AND arrival_us - event_us > 60000000) AS delayed_count
        FROM checked GROUP BY ALL""",
)

TOPIC_OFFSET_GAPS = statement(
    TOPIC_TEXTS,
    """SELECT partition_id, msg_offset + 1 AS first_missing, lead(msg_offset) OVER log - 1 AS last_missing,
              last_missing - msg_offset AS missing_count, make_timestamp(arrival_us) AS previous_arrival_ts,
              make_timestamp(lead(arrival_us) OVER log) AS next_arrival_ts
       FROM texts WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset) QUALIFY missing_count > 0""",
)

VALUE_RANGE_AUDIT = statement(
    TOPIC_TEXTS,
    STRICT_PARSE,
    """SELECT field_name, count(*) AS report_count,
              count(*) FILTER (abs(number) >= if(field_name = 'meter_increment', 1e19, 9e9)) AS out_of_range_count,
              max(abs(number)) AS largest_magnitude
       FROM (SELECT unnest(['latitude', 'longitude', 'meter_increment']) AS field_name,
                    unnest([latitude, longitude, meter_increment]) AS number FROM accepted)
       GROUP BY field_name""",
)
