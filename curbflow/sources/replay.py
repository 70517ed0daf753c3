"""Replay a stored table through a streaming job in arrival order.

An archive is already partitioned by arrival time and is read in place, hour by hour. Any other table is split once
into consecutive arrival-time slices. These are moved one at a time into the job's source folder, each as one
micro-batch, so state, watermarks and checkpoints work as they do on the live topic.

Slice paths are stable across runs, so an interrupted replay resumes from the first slice that its job has not
finished, and rerunning a completed replay is a no-op.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import MICROS_PER_SECOND
from curbflow.session import session_settings, use_state_partitions
from curbflow.sources.topic import read_parquet_stream
from curbflow.storage import HadoopFileSystem, publishing
from curbflow.streaming.control import await_idle, catch_up, running, stop_when_idle

Job = Callable[[DataFrame], StreamingQuery | Sequence[StreamingQuery]]

# Session setting for the target number of rows per core in a micro-batch.
ROWS_PER_CORE_SETTING = "spark.curbflow.replayRowsPerCore"
ROWS_PER_CORE = 1_000_000

# Maximum number of slices a task writes concurrently. Above this, rows are first shuffled by slice, so that an
# unsorted table does not produce one small file per task and slice.
OPEN_SLICES = 8

# Slices are scanned once in full, so they need neither dictionary encoding nor column statistics. File sizes vary
# widely, and small row groups let Spark split them evenly.
_PLAIN_PARQUET = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.block.size": 2 << 20,
}

# No-data micro-batches between slices would change which rows count as late.
_SLICES_ONLY = {"spark.sql.streaming.noDataMicroBatches.enabled": False}


class Extent(NamedTuple):
    rows: int
    first_micros: int
    last_micros: int


class Replay:
    """Replays a table with an `arrival_ts` column through a streaming job.

    A job is a function that takes the stream and starts one or more queries. `folder` stores replay progress and must
    be kept with the job's checkpoint. `ranges` optionally provides streams over consecutive ranges of the table.
    """

    def __init__(
        self, table: DataFrame, folder: str, ranges: Iterable[DataFrame] | None = None
    ):
        self._table = table
        self._folder = folder
        self._ranges = ranges
        self._waiting = f"{folder}/slices/waiting"
        self._arrived = f"{folder}/slices/arrived"
        self._spark = table.sparkSession
        self._files = HadoopFileSystem(self._spark, folder)

    @cached_property
    def extent(self) -> Extent:
        bound_exprs = (
            f"coalesce(unix_micros({agg}(arrival_ts)), 0)" for agg in ("min", "max")
        )
        return Extent(*self._table.selectExpr("count(*)", *bound_exprs).first())

    def run(self, job: Job) -> None:
        """Replay the table in automatically sized batches aligned to whole seconds.

        Use this for jobs whose results do not depend on batch boundaries. Otherwise, use `run_in_slots`.
        """
        if self._ranges is None:
            with self._staged(*self._even_slices(at_least=2)) as slice_ids:
                self._play(job, slice_ids, "end")
            return
        for stream in self._ranges:
            with use_state_partitions(self._spark), running(job(stream)) as queries:
                catch_up(queries)

    def run_in_slots(self, job: Job, seconds: int) -> list[int]:
        """Replay one batch per non-empty, epoch-aligned time slot of length `seconds`.

        Returns the start of each batch's slot in epoch seconds.
        """
        with self._staged(*self._slots(seconds)) as slice_ids:
            self._play(job, slice_ids, "end")
        return [slice_id * seconds for slice_id in slice_ids]

    def run_with_restart(self, job: Job, seconds: int | None = None) -> int:
        """Replay up to the midpoint of the arrival time range, then restart the job and replay the rest.

        If `seconds` is given, each batch is a slot of that length. Returns the last batch ID before the restart.
        """
        midpoint = (self.extent.first_micros + self.extent.last_micros) // 2
        after_restart = expr(f"cast(unix_micros(arrival_ts) > {midpoint} AS int)")
        slices, num_slices = (
            self._slots(seconds) if seconds else self._even_slices(at_least=1)
        )
        with self._staged(2 * slices + after_restart, num_slices + 1) as slice_ids:
            first_run_ids = [slice_id for slice_id in slice_ids if slice_id % 2 == 0]
            self._play(job, first_run_ids, "stop")
            self._play(job, slice_ids[len(first_run_ids) :], "end")
        return len(first_run_ids)

    def run_live(self, job: Job, idle_seconds: int) -> None:
        """Replay to a wall-clock job in at least three batches, and stop it after `idle_seconds` without input."""
        with self._staged(*self._even_slices(at_least=3)) as slice_ids:
            if not self._files.exists(f"{self._folder}/end"):
                with running(self._start(job)) as queries:
                    self._deliver(slice_ids, lambda: await_idle(queries))
                    stop_when_idle(queries, idle_seconds)
                self._files.make_empty_file(f"{self._folder}/end")

    def _even_slices(self, at_least: int) -> tuple[Column, int]:
        """Return the slice ID expression and slice count for equal-duration slices of about one batch each."""
        rows_per_core = int(
            self._spark.conf.get(ROWS_PER_CORE_SETTING, str(ROWS_PER_CORE))
        )
        num_slices = max(
            at_least,
            math.ceil(
                self.extent.rows
                / rows_per_core
                / self._spark.sparkContext.defaultParallelism
            ),
        )
        first = self.extent.first_micros // MICROS_PER_SECOND
        last = self.extent.last_micros // MICROS_PER_SECOND
        return (
            expr(
                f"(unix_seconds(arrival_ts) - {first}) div {math.ceil((last - first + 1) / num_slices)}"
            ),
            num_slices,
        )

    def _slots(self, seconds: int) -> tuple[Column, int]:
        num_slots = (
            math.ceil(
                (self.extent.last_micros - self.extent.first_micros)
                / (seconds * MICROS_PER_SECOND)
            )
            + 1
        )
        return expr(f"floor(unix_seconds(arrival_ts) / {seconds})"), num_slots

    @contextmanager
    def _staged(self, slices: Column, max_slices: int) -> Iterator[list[int]]:
        """Stage the table as at most `max_slices` slices, unless already staged, and yield their IDs.

        The slices are deleted only if this call staged them and the block completes successfully.
        """
        is_new = not self._files.exists(self._folder)
        if is_new:
            sliced_df = self._table.withColumn("slice", slices)
            sliced_df = (
                sliced_df.hint("rebalance", "slice")
                if max_slices > OPEN_SLICES
                else sliced_df
            )
            writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": OPEN_SLICES + 1}
            with publishing(self._spark, self._folder) as staging_dir, session_settings(
                self._spark, writer_conf
            ):
                sliced_df.write.options(**_PLAIN_PARQUET).partitionBy("slice").parquet(
                    f"{staging_dir}/slices/waiting"
                )
                self._files.make_folder(f"{staging_dir}/slices/arrived")
                manifest = {
                    "table": self.extent,
                    "slices": self._files.numbered(
                        f"{staging_dir}/slices/waiting", "slice"
                    ),
                }
                self._files.write_text(
                    f"{staging_dir}/record.json", json.dumps(manifest)
                )
        manifest = json.loads(self._files.read_text(f"{self._folder}/record.json"))
        if Extent(*manifest["table"]) != self.extent:
            raise ValueError(
                f"the table has changed since the replay in {self._folder} began; give it a new folder"
            )
        yield manifest["slices"]
        if is_new:
            self._files.remove(f"{self._folder}/slices")

    def _play(self, job: Job, slice_ids: list[int], marker: str) -> None:
        """Run the job over the given slices, unless an earlier call already wrote the completion `marker`."""
        if self._files.exists(f"{self._folder}/{marker}"):
            return
        with running(self._start(job)) as queries:
            self._deliver(slice_ids, lambda: catch_up(queries))
            # A watermark takes effect one batch later, so trigger a final empty batch to flush expired state.
            self._files.make_empty_file(f"{self._arrived}/{marker}")
            catch_up(queries)
        self._files.make_empty_file(f"{self._folder}/{marker}")

    def _deliver(self, slice_ids: list[int], wait: Callable[[], None]) -> None:
        pending_ids = set(self._files.numbered(self._waiting, "slice"))
        if not pending_ids.issuperset(slice_ids):
            wait()
        for slice_id in sorted(pending_ids.intersection(slice_ids)):
            self._files.rename(
                f"{self._waiting}/slice={slice_id}", f"{self._arrived}/{slice_id}"
            )
            wait()

    def _start(self, job: Job) -> StreamingQuery | Sequence[StreamingQuery]:
        stream = read_parquet_stream(
            self._spark,
            self._arrived,
            self._table.schema,
            {"recursiveFileLookup": "true"},
        )
        with use_state_partitions(self._spark), session_settings(
            self._spark, _SLICES_ONLY
        ):
            return job(stream)
