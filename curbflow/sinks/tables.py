"""Parquet table sinks with idempotent batch writes.

Each batch is written to a hidden staging directory and then renamed, so readers never see a partial batch
and nothing is ever overwritten. Like a streaming checkpoint, this needs a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from curbflow.operators.picking import keep_last
from curbflow.sinks.streams import Sink
from curbflow.storage import HadoopFileSystem


def write_if_absent(df: DataFrame, folder: str, name: str) -> bool:
    """Write `df` to `folder/name` unless that path exists. Returns whether this call wrote it."""
    fs = HadoopFileSystem(df.sparkSession, folder)
    if fs.exists(f"{folder}/{name}"):
        # A retried micro-batch must still be evaluated, or its streaming state would not be committed.
        df.write.format("noop").mode("append").save()
        return False
    staging_dir = f"{folder}/_attempt-{uuid.uuid4().hex}"
    df.write.parquet(staging_dir)
    fs.rename(staging_dir, f"{folder}/{name}")
    return True


@dataclass(frozen=True)
class Changelog(Sink):
    """Stores every row that a job emits, partitioned by micro-batch ID."""

    path: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_if_absent(df, self.path, f"batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full history, including each row's `batch_id`."""
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class KeyedTable(Sink):
    """A merge-on-read table with one row per key, maintained by upserts and deletes from a single writer.

    A batch must have at most one row per key; a row with `deleted` set to true deletes that key. Only
    changed rows are written; `read` merges them with the latest snapshot. A new snapshot is taken every
    `snapshot_every` batches, after which older folders are no longer read and may be archived.
    """

    path: str
    keys: Sequence[str]
    snapshot_every: int = 100

    def write(self, df: DataFrame, batch_id: int) -> None:
        changes_df = (
            df if "deleted" in df.columns else df.withColumn("deleted", lit(False))
        )
        write_if_absent(changes_df, f"{self.path}/changes", f"batch_id={batch_id}")
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            write_if_absent(
                self._live_rows(df.sparkSession),
                f"{self.path}/snapshots",
                f"batch_id={batch_id}",
            )

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df` as the next batch, outside a streaming query."""
        self.write(df, max(self._batch_ids(df.sparkSession, "changes"), default=-1) + 1)

    def match(self, df: DataFrame) -> None:
        """Sync the table to `df` in a single batch containing only the inserted, updated and deleted keys."""
        value_columns = [column for column in df.columns if column not in self.keys]
        source_df, target_df = (
            table.select(*self.keys, struct(*value_columns).alias(name))
            for name, table in (("wanted", df), ("held", self.read(df.sparkSession)))
        )
        diff_df = source_df.join(target_df, list(self.keys), "full").filter(
            "NOT wanted <=> held"
        )
        self.upsert(
            diff_df.selectExpr(*self.keys, "wanted.*", "wanted IS NULL AS deleted")
        )

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any batch has been written."""
        return bool(self._batch_ids(spark, "changes"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current state of the table. Later batches do not affect the returned DataFrame."""
        return self._live_rows(spark).drop("deleted")

    def _batch_ids(self, spark: SparkSession, subdir: str) -> list[int]:
        return HadoopFileSystem(spark, self.path).numbered(
            f"{self.path}/{subdir}", "batch_id"
        )

    def _live_rows(self, spark: SparkSession) -> DataFrame:
        change_ids = self._batch_ids(spark, "changes")
        snapshot_ids = self._batch_ids(spark, "snapshots")
        if not change_ids and not snapshot_ids:
            raise FileNotFoundError(f"no table at {self.path}")
        subdir, base_id = (
            ("snapshots", snapshot_ids[-1])
            if snapshot_ids
            else ("changes", change_ids[0])
        )
        df = spark.read.parquet(f"{self.path}/{subdir}/batch_id={base_id}")
        change_paths = [
            f"{self.path}/changes/batch_id={batch_id}"
            for batch_id in change_ids
            if batch_id > base_id
        ]
        if change_paths:
            changes_df = (
                spark.read.schema(df.schema)
                .option("basePath", f"{self.path}/changes")
                .parquet(*change_paths)
            )
            latest_df = keep_last(changes_df, self.keys, ["batch_id"]).drop("batch_id")
            unchanged_df = df.join(changes_df, list(self.keys), "left_anti")
            df = unchanged_df.unionByName(latest_df).select(df.columns)
        return df.filter("NOT deleted")
