"""Plans that run several arrival-time outputs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.money import dollars_or_zero, decimal_sum
from curbflow.operators.dollars import WINDOW_SECONDS
from curbflow.sinks import Folder
from curbflow.sources.json_lines import read_written_reports
from curbflow.sources.published import (
    parse_heatmap_messages,
    parse_dollar_rate_messages,
)
from curbflow.sources.tables import replay_topic, streamed_topic
from curbflow.sources.topic import with_processing_time
from curbflow.storage import new_scratch_path
from curbflow.streaming.cells import HEATMAP_TOPIC, start_cell_heatmap
from curbflow.streaming.control import Trigger, every, stop_when_idle
from curbflow.streaming.dollars import DOLLAR_TOPIC, start_dollar_rate
from curbflow.streaming.fan_out import start_fan_out


def fan_out_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fan out one validated stream to the heatmap, dollar rate and echo sinks, and return their contents."""
    output = output or new_scratch_path(spark)
    replay_topic(spark, data_dir, output).run(
        lambda records: start_fan_out(
            records, *_topic_sinks(output), _echo_sink(output), f"{output}/checkpoint"
        )
    )
    return _read_sink_contents(spark, output)


def fan_out_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `fan_out_job` and return the row count and total per sink, to reconcile the three outputs."""
    return (
        fan_out_job(spark, data_dir, output)
        .groupBy("sink")
        .agg(
            count("*").alias("row_count"),
            dollars_or_zero(decimal_sum("amount")).alias("total"),
        )
    )


def replayed_arrival_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the heatmap and dollar jobs on recorded arrival times and return the published messages."""
    output = output or new_scratch_path(spark)
    replay_topic(spark, data_dir, output).run(
        lambda records: _start_window_jobs(records, output)
    )
    return _read_published_messages(spark, output)


def wall_clock_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: int = WINDOW_SECONDS,
) -> DataFrame:
    """Run the heatmap and dollar jobs in processing time until the last non-empty window closes; return their messages.

    Blocks for at least `window` seconds while the queries are idle.
    """
    output = output or new_scratch_path(spark)
    with streamed_topic(spark, data_dir) as records:
        queries = _start_window_jobs(
            with_processing_time(records), output, window, every(1)
        )
    stop_when_idle(queries, window)
    return _read_published_messages(spark, output)


def wall_clock_fan_out(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: int = WINDOW_SECONDS,
) -> DataFrame:
    """Run the three outputs in processing time until the last non-empty window closes, and return each sink's totals.

    Counts are summed per cell, lines per ride, and dollars per second of the minute at which their windows start.
    These totals are independent of record arrival times. Blocks for at least `window` seconds.
    """
    output = output or new_scratch_path(spark)
    sinks = *_topic_sinks(output), _echo_sink(output)

    def start_queries(records: DataFrame) -> list[StreamingQuery]:
        return start_fan_out(
            with_processing_time(records),
            *sinks,
            f"{output}/checkpoint",
            window=window,
            trigger=every(1),
        )

    replay_topic(spark, data_dir, output).run_live(start_queries, window)
    label = expr(
        f"if(sink = 'dollars', string(window_start_ms div 1000 % {window}), label) AS label"
    )
    total = dollars_or_zero(decimal_sum("amount")).alias("amount")
    return _read_sink_contents(spark, output).groupBy("sink", label).agg(total)


def _topic_sinks(output: str) -> tuple[Folder, Folder]:
    return Folder(f"{output}/{HEATMAP_TOPIC}"), Folder(f"{output}/{DOLLAR_TOPIC}")


def _echo_sink(output: str) -> Folder:
    return Folder(f"{output}/echo", "text")


def _read_sink_contents(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of the published cell counts, dollar windows and echoed line counts per ride."""
    heatmap_sink, dollar_sink = _topic_sinks(output)
    window_start_sql = "unix_millis(window_start) AS window_start_ms"
    counts = parse_heatmap_messages(heatmap_sink.read(spark)).selectExpr(
        "'cells' AS sink",
        window_start_sql,
        "cell_key AS label",
        "double(rides_count) AS amount",
    )
    rates = parse_dollar_rate_messages(dollar_sink.read(spark)).selectExpr(
        "'dollars' AS sink",
        window_start_sql,
        "'' AS label",
        "dollar_per_minute AS amount",
    )
    line_counts = (
        read_written_reports(spark, _echo_sink(output).path)
        .groupBy("ride_id")
        .count()
        .selectExpr(
            "'echo' AS sink",
            "0L AS window_start_ms",
            "ride_id AS label",
            "double(count) AS amount",
        )
    )
    return counts.unionByName(rates).unionByName(line_counts)


def _start_window_jobs(
    records: DataFrame,
    output: str,
    window: int = WINDOW_SECONDS,
    trigger: Trigger = None,
) -> list[StreamingQuery]:
    heatmap_sink, dollar_sink = _topic_sinks(output)
    return [
        start_cell_heatmap(
            records, heatmap_sink, f"{output}/checkpoint/cells", trigger=trigger
        ),
        start_dollar_rate(
            records,
            dollar_sink,
            f"{output}/checkpoint/dollars",
            window=window,
            trigger=trigger,
        ),
    ]


def _read_published_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages of both topics, each with its window, cell key (if any), and count or dollars as `amount`."""
    heatmap_sink, dollar_sink = _topic_sinks(output)
    window_cols = "window_start", "window_end"
    counts = parse_heatmap_messages(heatmap_sink.read(spark)).selectExpr(
        f"'{HEATMAP_TOPIC}' AS topic",
        *window_cols,
        "cell_key",
        "double(rides_count) AS amount",
        "message",
    )
    rates = parse_dollar_rate_messages(dollar_sink.read(spark)).selectExpr(
        f"'{DOLLAR_TOPIC}' AS topic",
        *window_cols,
        "dollar_per_minute AS amount",
        "message",
    )
    return counts.unionByName(rates, allowMissingColumns=True)
