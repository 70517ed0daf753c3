"""Readers for the three source tables in a data directory, each a Parquet file or directory named `<name>.parquet`.

A table can be read as a batch, streamed with no ordering guarantee, or replayed in arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbflow.schemas import (
    RECORD_ID_COLUMNS,
    STORED_REPORT_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    UPLOADED_LINE_SCHEMA,
)
from curbflow.session import use_state_partitions
from curbflow.sources.archive import (
    stream_hour_partitions,
    has_compacted_hours,
    is_archive,
    read_archive,
)
from curbflow.sources.replay import Replay
from curbflow.sources.topic import read_parquet_stream
from curbflow.storage import HadoopFileSystem

# Approximate input bytes per core in each micro-batch. Limits the work lost on failure.
BYTES_PER_CORE = 256 << 20


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored records of the input topic."""
    if has_compacted_hours(spark, path := f"{data_dir}/ride_topic.parquet"):
        topic_df = read_archive(spark, path)
    else:
        topic_df = _read_table(spark, data_dir, "ride_topic", TOPIC_RECORD_SCHEMA)
    return _repartition_if_few_splits(topic_df, topic_df)


@contextmanager
def streamed_topic(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Yield the stored topic records as an unordered stream. Start the query inside the `with` block."""
    topic_df = _read_table(spark, data_dir, "ride_topic", TOPIC_RECORD_SCHEMA)
    with use_state_partitions(spark):
        yield _repartition_if_few_splits(
            _read_table_stream(spark, data_dir, "ride_topic", TOPIC_RECORD_SCHEMA),
            topic_df,
        )


def replay_topic(spark: SparkSession, data_dir: str, output_dir: str) -> Replay:
    """Build an arrival-order replay of the stored payloads and their record IDs for a job writing to `output_dir`."""
    path = f"{data_dir}/ride_topic.parquet"
    columns = [*RECORD_ID_COLUMNS, "arrival_ts", "payload"]
    hourly_dfs = (
        df.select(columns)
        for df in stream_hour_partitions(spark, path, f"{output_dir}/archive_versions")
    )
    topic_df = read_topic(spark, data_dir).select(columns)
    return Replay(
        topic_df,
        f"{output_dir}/replay",
        hourly_dfs if is_archive(spark, path) else None,
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports stored by the collector."""
    return _read_table(spark, data_dir, "ride_reports", STORED_REPORT_SCHEMA)


@contextmanager
def streamed_reports(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Yield the stored reports as an unordered stream. Start the query inside the `with` block."""
    with use_state_partitions(spark):
        yield _read_table_stream(spark, data_dir, "ride_reports", STORED_REPORT_SCHEMA)


def replay_reports(
    spark: SparkSession, data_dir: str, output_dir: str, *columns: str
) -> Replay:
    """Build an arrival-order replay of the given report columns for a job writing to `output_dir`."""
    return Replay(
        read_reports(spark, data_dir).select(*columns, "arrival_ts"),
        f"{output_dir}/replay",
    )


def read_uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the log files uploaded by meters."""
    lines_df = _read_table(spark, data_dir, "report_lines", UPLOADED_LINE_SCHEMA)
    return _repartition_if_few_splits(lines_df, lines_df)


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    path = f"{data_dir}/{table_name}.parquet"
    if HadoopFileSystem(spark, path).is_file(path):
        # The file stream source only accepts a single file when it is given as a glob pattern.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    rate_limit_options = {
        "maxBytesPerTrigger": str(
            BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }
    return read_parquet_stream(spark, path, schema, rate_limit_options)


def _repartition_if_few_splits(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if `source_df` has too few input splits.

    JSON parsing costs more than the shuffle. Tables with at least one split per two cores are left unchanged, so
    large tables are never shuffled.
    """
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if 2 * source_df.rdd.getNumPartitions() < num_cores
        else df
    )
