"""The common sink interface for all jobs, and wrappers for Spark's built-in sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from curbflow.functions.messages import encode_row_message
from curbflow.storage import cached

_BATCH_WRITE_UNSUPPORTED_MESSAGE = (
    "this job writes batch by batch: give it a Changelog instead of a Folder"
)


class Sink(ABC):
    """The destination of a streaming job. Message rows store their serialized text in the `value` column."""

    @abstractmethod
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The same batch is retried after a failure."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that sends the stream to this sink."""
        return stream.writeStream.foreachBatch(self.write)

    def batch_writer(
        self, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        """Return a writer that applies `transform` to each micro-batch before writing it."""
        return stream.writeStream.foreachBatch(
            lambda df, batch_id: self.write(transform(df), batch_id)
        )


@dataclass(frozen=True)
class KafkaTopic(Sink):
    """Publishes value-only messages: the `value` column if present, otherwise the whole row as JSON.

    Kafka delivery is at least once, so retrying a partially written batch can produce duplicates.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, batch_id: int) -> None:
        _to_message_values(df).write.format("kafka").options(**self._settings()).save()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            _to_message_values(stream)
            .writeStream.format("kafka")
            .options(**self._settings())
        )

    def _settings(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }


@dataclass(frozen=True)
class Console(Sink):
    """Prints the first rows of every micro-batch, for monitoring a job."""

    rows_shown: int = 20

    def write(self, df: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        # State is committed only when the batch is fully consumed, which `show` alone does not do.
        with cached(df):
            df.count()
            df.show(self.rows_shown, truncate=False)


@dataclass(frozen=True)
class Folder(Sink):
    """An append-only, exactly-once file sink. It accepts final rows only; use a `Changelog` for updates.

    The `text` format writes only the messages, one per line. When used in place of a topic, `parquet`
    also preserves each message's window columns.
    """

    path: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        raise TypeError(_BATCH_WRITE_UNSUPPORTED_MESSAGE)

    def batch_writer(
        self, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        raise TypeError(_BATCH_WRITE_UNSUPPORTED_MESSAGE)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        df = _to_message_values(stream) if self.format == "text" else stream
        return (
            df.writeStream.format(self.format)
            .partitionBy(*self.partition_by)
            .option("path", self.path)
        )

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the rows of all committed batches."""
        return spark.read.load(self.path, format=self.format, schema=schema)


def _to_message_values(df: DataFrame) -> DataFrame:
    return df.select(
        "value" if "value" in df.columns else encode_row_message().alias("value")
    )
