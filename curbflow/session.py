"""Spark session creation and configuration.

The library runs on any classic session, regardless of time zone and ANSI mode. `build_session`
only adds tuning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Number of state store partitions for the plans' streaming queries. It is fixed once a checkpoint is created.
STATE_PARTITIONS_SETTING = "spark.curbflow.statePartitions"

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let streams, and a job's per-hour archive runs, reuse generated code and Python workers.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults. Omit `master` under `spark-submit`, which supplies it."""
    builder = SparkSession.builder.appName("curbflow").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override SQL settings. A streaming query started in the block keeps them for its whole run."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the configured state partition count (default: one per core) to streams started in the block."""
    num_partitions = (
        spark.conf.get(STATE_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    return session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions})
