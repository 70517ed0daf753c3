"""Compaction of the small files that streaming writes leave in the raw archive's closed hourly partitions."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, crc32, isnull, lit, xxhash64

from curbflow.functions.clock import HOUR, floor_time
from curbflow.schemas import RECORD_ID_COLUMNS
from curbflow.sources.archive import (
    MERGED_DIR,
    SUPERSEDED_DIR,
    HourPartition,
    hour_partition_value,
    list_hour_partitions,
    read_archive,
)
from curbflow.storage import HadoopFileSystem

RECORDS_PER_FILE = 500_000


class CompactionMismatchError(RuntimeError):
    """Raised when a partition's compacted files do not contain exactly the records of its source files."""


def compact_archive(
    spark: SparkSession, path: str, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Compact an archive's closed hourly partitions into large files sorted by arrival time.

    An hour is closed once a later one contains a record. Compacted files are validated against the originals and
    committed with an atomic rename, so the job can be interrupted, rerun, and run alongside readers and writers. An
    hour is recompacted only if it has received late records. Superseded files stay on disk, since a running job
    may still need them; expire them once they are no longer in use.

    Returns a row per `arrival_hour` and `partition_id`: whether the hour is `closed`, the `record_count`,
    `first_offset`, `last_offset` and `payload_checksum`, and the whole hour's `files_before` and `files_after`.
    """
    if records_per_file < 1:
        raise ValueError("a file holds at least one record")
    hours = list(list_hour_partitions(spark, path))
    for hour in hours[:-1]:
        if hour.loose:
            _compact_hour(spark, hour, records_per_file)
    files_after = {
        hour.label: len(hour.paths) for hour in list_hour_partitions(spark, path)
    }
    file_stats_df = spark.createDataFrame(
        [
            (
                hour.label,
                hour is not hours[-1],
                len(hour.paths),
                files_after[hour.label],
            )
            for hour in hours
        ],
        "label string, closed boolean, files_before long, files_after long",
    )
    keys = (
        hour_partition_value().alias("label"),
        floor_time("arrival_ts", HOUR).alias("arrival_hour"),
        "partition_id",
    )
    aggs = {
        "record_count": count("*"),
        "first_offset": F.min("msg_offset"),
        "last_offset": F.max("msg_offset"),
        "payload_checksum": F.sum(coalesce(crc32("payload"), lit(0))),
    }
    record_stats_df = (
        read_archive(spark, path)
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    columns = (
        "arrival_hour",
        "partition_id",
        "closed",
        *aggs,
        "files_before",
        "files_after",
    )
    return record_stats_df.join(file_stats_df, "label").select(*columns)


def _compact_hour(
    spark: SparkSession, hour: HourPartition, records_per_file: int
) -> None:
    """Commit a new compacted version of an hourly partition if that would reduce its file count."""
    df = spark.read.option("mergeSchema", True).parquet(*hour.paths)
    num_files = math.ceil(df.count() / records_per_file)
    if not 0 < num_files < len(hour.paths):
        return
    fs = HadoopFileSystem(spark, hour.folder)
    staging_dir = f"{hour.folder}/{MERGED_DIR}/draft-{uuid.uuid4().hex}"
    try:
        _partition_by_arrival(df, num_files).write.option(
            "maxRecordsPerFile", 0
        ).parquet(staging_dir)
        if _compute_checksum(
            spark.read.schema(df.schema).parquet(staging_dir)
        ) != _compute_checksum(df):
            raise CompactionMismatchError(
                f"merging {hour.folder} would have changed its records"
            )
        fs.write_text(
            f"{staging_dir}/{SUPERSEDED_DIR}",
            "\n".join(hour.superseded + hour.merged + hour.loose),
        )
        fs.rename(staging_dir, f"{hour.folder}/{MERGED_DIR}/version={hour.version + 1}")
    except BaseException:
        fs.remove(staging_dir)
        raise


def _partition_by_arrival(df: DataFrame, num_files: int) -> DataFrame:
    """Range-partition and sort by arrival time. The record ID breaks ties, so equal timestamps can span files."""
    sort_columns = ["arrival_ts", *RECORD_ID_COLUMNS]
    return df.repartitionByRange(num_files, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and the sum of row hashes. `xxhash64` skips nulls, so null flags are hashed too."""
    columns = [df[i] for i in range(len(df.columns))]
    return df.agg(
        count("*"), F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(28)"))
    ).first()
