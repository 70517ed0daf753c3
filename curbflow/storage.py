"""Helpers for materializing intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbflow.session import session_settings


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="curbflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/curbflow-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as a new Parquet table and read it back.

    Unlike a checkpoint, a table supports column pruning and has size statistics, which Spark uses to choose
    broadcast joins. Skew join optimization also only applies if neither side comes directly from an aggregation,
    so aggregated inputs are materialized first. Upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed.

    Compression is disabled because it costs more than it saves for such a short-lived cache.
    """
    with session_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": False}
    ):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is renamed to `path` on success, so a failed write can be retried.

    Any existing output at `path` is backed up as `<path>.earlier=<n>`.
    """
    fs, (parent, _, name) = HadoopFileSystem(spark, path), path.rpartition("/")
    staging_path = f"{path}.draft-{uuid.uuid4().hex}"
    try:
        yield staging_path
    except BaseException:
        fs.remove(staging_path)
        raise
    if fs.exists(path):
        fs.rename(
            path,
            f"{path}.earlier={max(fs.numbered(parent or '.', f'{name}.earlier'), default=0) + 1}",
        )
    fs.rename(staging_path, path)


class HadoopFileSystem:
    """Minimal wrapper around the Hadoop file system that contains `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def numbered(self, folder: str, prefix: str) -> list[int]:
        """Return the number `n` of each `<prefix>=<n>` entry in `folder`, in ascending order."""
        return sorted(
            int(child.rpartition("=")[2])
            for child in self.names(f"{folder}/{prefix}=*")
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or []
        )

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_empty_file(self, path: str) -> None:
        self._system.createNewFile(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Callers must only pass directories they created in the current run."""
        self._system.delete(self._path(path), True)
