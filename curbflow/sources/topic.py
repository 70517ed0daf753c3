"""Streaming readers that return the input topic as `TOPIC_RECORD_SCHEMA` rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from curbflow.schemas import TOPIC_RECORD_SCHEMA


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, or resume from the job's checkpoint.

    `options` are passed to the connector, for example `maxOffsetsPerTrigger` or `kafka.security.protocol`.
    """
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_columns(
        spark.readStream.format("kafka")
        .options(**{**defaults, **(options or {})})
        .load()
    )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to `TOPIC_RECORD_SCHEMA`, using the broker timestamp as the arrival time."""
    return kafka_df.selectExpr(
        "offset AS msg_offset",
        "cast(partition AS bigint) AS partition_id",
        "topic",
        "key AS msg_key",
        "value AS payload",
        "timestamp AS arrival_ts",
        "timestampType AS timestamp_type",
    )


def read_topic_folder_stream(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream topic records from a directory of Parquet files, such as the raw archive."""
    return read_parquet_stream(spark, path, TOPIC_RECORD_SCHEMA, options)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet files in a directory, oldest first.

    By default Spark skips files a week older than the newest one it has seen, so `maxFileAge` is raised to read all.
    """
    return (
        spark.readStream.schema(schema)
        .options(**{"maxFileAge": "36500d", **(options or {})})
        .parquet(path)
    )


def with_processing_time(records: DataFrame) -> DataFrame:
    """Switch a stream to processing time by setting `arrival_ts` to the micro-batch start time.

    The watermark only advances with input, so a heartbeat row is added every second to close windows and
    expire sessions while the topic is idle. Heartbeats contain only an arrival time, and the window
    and session jobs exclude them from results like any other record without a payload.
    """
    heartbeat_df = (
        records.sparkSession.readStream.format("rate")
        .options(rowsPerSecond=1, numPartitions=1)
        .load()
    )
    combined_df = records.unionByName(heartbeat_df.select(), allowMissingColumns=True)
    return combined_df.withColumn("arrival_ts", current_timestamp())
