"""Readers for the raw archive of topic records, partitioned by arrival hour as `utc_hour=<date>_<hour>`.

Streaming writes small files to each partition. Compaction adds a `_merged/version=<n>` subfolder with the same
records in large files and a manifest of the files it supersedes. Spark's built-in readers skip that folder, so both
they and the readers in this module see every record exactly once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, lpad

from curbflow.functions.clock import DAY, HOUR, utc_date
from curbflow.schemas import TOPIC_RECORD_SCHEMA
from curbflow.sources.topic import read_topic_folder_stream
from curbflow.storage import HadoopFileSystem

ARCHIVE_PARTITION_COLUMN = "utc_hour"
MERGED_DIR = "_merged"
SUPERSEDED_DIR = "_superseded"


@dataclass(frozen=True)
class HourPartition:
    """One `version` of an hourly partition, with its compacted (`merged`) and uncompacted (`loose`) files.

    File names are relative to `folder`. Version 0 is the partition before any compaction.
    """

    label: str
    folder: str
    version: int
    merged: list[str]
    loose: list[str]
    superseded: list[str]

    @property
    def paths(self) -> list[str]:
        """Paths of the active files, which together contain each of the partition's records exactly once."""
        return [f"{self.folder}/{name}" for name in self.merged + self.loose]


def hour_partition_value() -> Column:
    """Derive the `utc_hour` partition value from `arrival_ts`."""
    hour = expr(f"pmod(unix_seconds(arrival_ts), {DAY}) div {HOUR}")
    return concat(
        utc_date("arrival_ts").cast("string"),
        lit("_"),
        lpad(hour.cast("string"), 2, "0"),
    )


def is_archive(spark: SparkSession, path: str) -> bool:
    """Return whether a folder of topic records is partitioned by arrival hour."""
    return bool(
        HadoopFileSystem(spark, path).names(f"{path}/{ARCHIVE_PARTITION_COLUMN}=*")
    )


def has_compacted_hours(spark: SparkSession, path: str) -> bool:
    """Return whether a folder of topic records is an archive with compacted partitions."""
    return bool(
        HadoopFileSystem(spark, path).names(
            f"{path}/{ARCHIVE_PARTITION_COLUMN}=*/{MERGED_DIR}"
        )
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records in an archive, using compacted files where available."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(
        *(file for hour in list_hour_partitions(spark, path) for file in hour.paths)
    )


def list_hour_partitions(
    spark: SparkSession, path: str, pins_dir: str | None = None
) -> Iterator[HourPartition]:
    """Yield the latest version of each non-empty hourly partition, in chronological order.

    If `pins_dir` is given, each partition is pinned to the version it had when first listed with that directory.
    """
    fs = HadoopFileSystem(spark, path)
    committed_files = defaultdict(set)
    # List from the archive root: only its metadata log excludes uncommitted files from failed or running batches.
    for file in spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path).inputFiles():
        *_, hour, name = file.split("/")
        committed_files[hour].add(name)
    for hour in fs.names(f"{path}/{ARCHIVE_PARTITION_COLUMN}=*"):
        folder, compacted, superseded = f"{path}/{hour}", [], []
        version = max(fs.numbered(f"{folder}/{MERGED_DIR}", "version"), default=0)
        if pins_dir:
            version = _get_or_pin_version(spark, f"{pins_dir}/{hour}", version)
        if version:
            version_dir = f"{MERGED_DIR}/version={version}"
            compacted = [
                f"{version_dir}/{name}"
                for name in fs.names(f"{folder}/{version_dir}/*.parquet")
            ]
            superseded = fs.read_text(
                f"{folder}/{version_dir}/{SUPERSEDED_DIR}"
            ).splitlines()
        if version or committed_files[hour]:
            uncompacted = sorted(committed_files[hour].difference(superseded))
            yield HourPartition(
                hour.partition("=")[2],
                folder,
                version,
                compacted,
                uncompacted,
                superseded,
            )


def stream_hour_partitions(
    spark: SparkSession, path: str, pins_dir: str | None = None
) -> Iterator[DataFrame]:
    """Yield one stream per hourly partition, in order. Each reads its partition in place as one micro-batch.

    Files within a partition are unordered, so a smaller batch would advance a job's processing time past unread
    records. Run the job over each stream in turn with the same checkpoint, which tracks the files already read.

    A checkpoint would treat compacted files as new data, so they are read only with `pins_dir`, which pins each
    partition to one version and must be kept with the checkpoint. Without it, the original uncompacted files are
    read, and the job can then continue streaming from the whole archive.
    """
    for hour in list_hour_partitions(spark, path, pins_dir):
        source = hour.folder
        options = {"recursiveFileLookup": "true"}
        original_files = [
            name
            for name in hour.loose + hour.superseded
            if not name.startswith(MERGED_DIR)
        ]
        if pins_dir and hour.merged:
            source = f"{hour.folder}/{_glob_alternation(hour.merged + hour.loose)}"
        elif len(
            spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(hour.folder).inputFiles()
        ) != len(original_files):
            options["pathGlobFilter"] = _glob_alternation(original_files)
        yield read_topic_folder_stream(spark, source, options)


def _glob_alternation(names: list[str]) -> str:
    return f"{{{','.join(names)}}}"


def _get_or_pin_version(spark: SparkSession, folder: str, latest_version: int) -> int:
    fs = HadoopFileSystem(spark, folder)
    if not fs.numbered(folder, "version"):
        fs.make_folder(f"{folder}/version={latest_version}")
    return fs.numbered(folder, "version")[0]
