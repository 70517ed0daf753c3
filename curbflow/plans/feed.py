"""Plans that ingest, parse, validate and monitor the input topic."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import HOUR, floor_time
from curbflow.functions.json_values import json_type
from curbflow.operators import delivery, parsing, profiling
from curbflow.schemas import (
    RECORD_ID_COLUMNS,
    REPORT_SCHEMA,
    REPORT_COLUMNS,
    TOPIC_RECORD_SCHEMA,
)
from curbflow.sinks import Changelog, Folder, KeyedTable, Sink
from curbflow.sources.json_lines import read_written_reports
from curbflow.sources.tables import read_reports, read_topic, streamed_topic
from curbflow.storage import publishing, new_scratch_path
from curbflow.streaming import ingest
from curbflow.streaming.control import AVAILABLE_NOW, await_all, start

_PAYLOAD_BYTES = "bigint(octet_length(payload)) AS payload_bytes"


def topic_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the topic from the earliest offset, and return each record's metadata and payload size."""
    output = output or new_scratch_path(spark)
    sink = Folder(f"{output}/received")
    with streamed_topic(spark, data_dir) as records:
        record_metadata = records.selectExpr(
            "topic", *RECORD_ID_COLUMNS, "arrival_ts", _PAYLOAD_BYTES
        )
        start(
            sink.writer(record_metadata), f"{output}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()
    return sink.read(spark, record_metadata.schema)


def topic_raw_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every topic record by arrival hour, and return the archive with keys and payloads decoded as text."""
    output = output or new_scratch_path(spark)
    archive = ingest.archive_folder(f"{output}/archive")
    _ingest(spark, data_dir, ingest.start_raw_archive, archive, output)
    return parsing.decode_records(archive.read(spark, TOPIC_RECORD_SCHEMA)).select(
        *RECORD_ID_COLUMNS,
        "topic",
        "arrival_ts",
        "key_text",
        "payload_text",
        expr(_PAYLOAD_BYTES),
        floor_time("arrival_ts", HOUR).alias("arrival_hour"),
    )


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's key and payload as text."""
    return parsing.decode_records(read_topic(spark, data_dir)).select(
        *RECORD_ID_COLUMNS, "key_text", "payload_text"
    )


def wellformed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose payload starts with a standard JSON value, along with that value's type."""
    documents = parsing.parse_json(
        parsing.decode_records(read_topic(spark, data_dir)), "payload_text"
    )
    return documents.select(
        *RECORD_ID_COLUMNS, json_type(col("json")).alias("json_type")
    )


def conforming_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original text of the payloads that pass strict validation."""
    return parsing.valid_reports(read_topic(spark, data_dir)).select(
        *RECORD_ID_COLUMNS, "payload_text"
    )


def reports_strict_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic's valid messages into a typed table of reports."""
    output = output or new_scratch_path(spark)
    table = Folder(f"{output}/reports")
    _ingest(spark, data_dir, ingest.start_strict_table, table, output)
    return table.read(spark)


def reports_lenient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every topic record leniently, keeping any report fields that can be parsed."""
    return parsing.lenient_reports(read_topic(spark, data_dir)).select(
        *RECORD_ID_COLUMNS, "arrival_ts", *REPORT_COLUMNS
    )


def report_collector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into a reports table, so that other plans can use `output` as their `data_dir`."""
    output = output or new_scratch_path(spark)
    _ingest(
        spark,
        data_dir,
        ingest.start_collector,
        Folder(f"{output}/ride_reports.parquet"),
        output,
    )
    return read_reports(spark, output)


def reports_naming_a_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leniently parsed reports that have a ride ID."""
    return parsing.filter_with_ride_id(reports_lenient_table(spark, data_dir))


def validated_echo_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the topic's valid messages as JSON lines, and read them back."""
    output = output or new_scratch_path(spark)
    sink = Folder(f"{output}/echo", "text")
    _ingest(spark, data_dir, ingest.start_validated_echo, sink, output)
    return read_written_reports(spark, sink.path)


def message_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that fail strict validation, including their raw bytes, and return the rejection reasons."""
    path = f"{output or new_scratch_path(spark)}/quarantine"
    rejected = parsing.rejected_records(read_topic(spark, data_dir), REPORT_SCHEMA)
    with publishing(spark, path) as staging_path:
        rejected.write.parquet(staging_path)
    quarantined = spark.read.schema(rejected.schema).parquet(path)
    return quarantined.select(*RECORD_ID_COLUMNS, "arrival_ts", "reason", "bad_fields")


def quarantine_redrive_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair and publish rejected messages whose only errors are field names or types, and quarantine the rest.

    Returns every rejected record. Rows flagged `repaired` include the report as a consumer would parse it.
    """
    output = output or new_scratch_path(spark)
    topic = Changelog(f"{output}/repaired")
    quarantine = Changelog(f"{output}/quarantine")
    with streamed_topic(spark, data_dir) as records:
        await_all(
            ingest.start_redrive(
                records,
                topic,
                quarantine,
                f"{output}/checkpoint",
                trigger=AVAILABLE_NOW,
            )
        )
    record_columns = [*RECORD_ID_COLUMNS, "arrival_ts"]
    published = parsing.validate_reports(
        topic.read(spark).withColumn("payload", col("value").cast("binary"))
    )
    return published.selectExpr(
        *record_columns, "valid AS repaired", *REPORT_COLUMNS
    ).unionByName(
        quarantine.read(spark).selectExpr(*record_columns, "false AS repaired"),
        allowMissingColumns=True,
    )


def value_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid reports with a coordinate too large to map to a grid cell or an amount too large to sum."""
    return profiling.profile_value_ranges(
        parsing.valid_reports(read_topic(spark, data_dir))
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, with message counts and first and last seen times."""
    return profiling.profile_fields(read_topic(spark, data_dir))


def feed_health_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the monitoring table of volume, rejections and delays per partition and minute."""
    output = output or new_scratch_path(spark)
    table = KeyedTable(f"{output}/feed_health", ingest.FEED_HEALTH_KEYS)
    _ingest(
        spark, data_dir, partial(ingest.start_feed_health, grace=None), table, output
    )
    return table.read(spark)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the stored topic, to refetch or investigate before broker retention expires."""
    return delivery.find_offset_gaps(read_topic(spark, data_dir))


def _ingest(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    sink: Sink,
    output: str,
) -> None:
    """Run a job incrementally over records added to the stored topic since the last run with the same `output`."""
    with streamed_topic(spark, data_dir) as records:
        start_job(
            records, sink, f"{output}/checkpoint", trigger=AVAILABLE_NOW
        ).awaitTermination()
