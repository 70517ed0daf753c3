"""Explicit record schemas. The library never infers the schema of its input."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# A position report as sent by a meter. Strict validation requires every non-nullable field.
REPORT_SCHEMA = (
    StructType()
    .add("ride_id", StringType(), nullable=False)
    .add("point_idx", IntegerType(), nullable=False)
    .add("latitude", DoubleType(), nullable=False)
    .add("longitude", DoubleType(), nullable=False)
    .add("meter_increment", DoubleType(), nullable=False)
    .add("timestamp", TimestampType(), nullable=False)
    .add("ride_status", StringType(), nullable=False)
)

# The report schema plus two optional fields that only some meters send.
DOCUMENTED_REPORT_SCHEMA = (
    StructType(list(REPORT_SCHEMA.fields))
    .add("meter_reading", DoubleType())
    .add("passenger_count", IntegerType())
)

# Report column names. `timestamp` is renamed to `event_ts` to distinguish it from `arrival_ts`.
REPORT_COLUMNS = [
    "ride_id",
    "point_idx",
    "latitude",
    "longitude",
    "meter_increment",
    "event_ts",
    "ride_status",
]

# Deduplication key: rows that match on these columns are duplicates of the same report.
REPORT_KEY_COLUMNS = ["ride_id", "point_idx", "event_ts"]

# Non-key columns, which can differ between duplicates and can be corrected by an upload.
REPORT_VALUE_COLUMNS = ["latitude", "longitude", "meter_increment", "ride_status"]

# A record from the input topic. Every job uses `arrival_ts` as its processing time.
TOPIC_RECORD_SCHEMA = (
    StructType()
    .add("msg_offset", LongType())
    .add("partition_id", LongType())
    .add("topic", StringType())
    .add("msg_key", BinaryType())
    .add("payload", BinaryType())
    .add("arrival_ts", TimestampType())
    .add("timestamp_type", IntegerType())
)

# The columns that identify a topic record.
RECORD_ID_COLUMNS = ["partition_id", "msg_offset"]

# An unvalidated report as stored by the collector. Only `report_id` and `arrival_ts` are guaranteed non-null.
STORED_REPORT_SCHEMA = (
    StructType()
    .add("report_id", LongType())
    .add("ride_id", StringType())
    .add("point_idx", IntegerType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
    .add("event_ts", TimestampType())
    .add("meter_reading", DoubleType())
    .add("meter_increment", DoubleType())
    .add("ride_status", StringType())
    .add("passenger_count", IntegerType())
    .add("arrival_ts", TimestampType())
)

# The stored report columns that describe a ride event: its IDs, time, status and location.
RIDE_EVENT_COLUMNS = [
    "report_id",
    "ride_id",
    "event_ts",
    "ride_status",
    "latitude",
    "longitude",
]

# One line of a log file that a meter uploaded after its rides.
UPLOADED_LINE_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("line_no", LongType())
    .add("line_text", StringType())
    .add("uploaded_ts", TimestampType())
)
