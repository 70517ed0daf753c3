"""Run a streaming job or a plan over stored tables, or compact the raw archive."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbflow.operators.parsing import to_stored_reports
from curbflow.plans.catalog import PLANS
from curbflow.session import build_session
from curbflow.sinks import Changelog, Console, Folder, KafkaTopic, KeyedTable, Sink
from curbflow.sinks.compaction import RECORDS_PER_FILE, compact_archive
from curbflow.sources.archive import (
    stream_hour_partitions,
    is_archive,
    list_hour_partitions,
)
from curbflow.sources.topic import (
    read_topic_folder_stream,
    read_kafka_stream,
    with_processing_time,
)
from curbflow.streaming import cells, dollars, fan_out, ingest, sessions, trips
from curbflow.streaming.control import AVAILABLE_NOW, Trigger, await_all, every

_KAFKA_PREFIX = "kafka://"
_TEXT_FOLDER_SINK = partial(Folder, format="text")
_RIDE_KEYED_SINK = partial(KeyedTable, keys=["ride_id"])

# Help text for the CLI options generated from the jobs' keyword arguments.
_SETTING_HELP = {
    "timeout": "seconds of silence after which a session expires",
    "grace": "seconds by which records may come out of arrival order",
    "cell_size": "the side of a map cell, in millionths of a degree",
    "window": "the length of a window, in seconds",
    "slide": "seconds from the start of one window to the next",
    "lateness": "seconds of event time for which a window is still revised after its end",
    "places": "how many cells each minute's list holds",
    "feed_start": "the arrival of the feed's first report, in ISO 8601 with an offset",
    "history_minutes": "how many minutes a cell's minute is compared with",
    "factor": "how many times their average makes a surge",
    "min_reports": "the fewest reports in a minute that make a surge",
}


@dataclass(frozen=True)
class Job:
    """A streaming job's `start_*` function and the factories that build its sinks from folder paths.

    If `reads_reports` is set, topic records are first parsed into stored reports. A `clocked` job closes windows
    or expires sessions as time advances, and uses processing time by default.
    """

    start: Callable[..., StreamingQuery | list[StreamingQuery]]
    sinks: dict[str, Callable[[str], Sink]]
    reads_reports: bool = False
    clocked: bool = False

    def settings(self) -> list[inspect.Parameter]:
        """Return the job's keyword-only parameters that are exposed as CLI options."""
        parameters = inspect.signature(self.start).parameters.values()
        return [
            param
            for param in parameters
            if param.kind is param.KEYWORD_ONLY and param.name != "trigger"
        ]


JOBS = {
    "ride-sessions": Job(
        sessions.start_ride_sessions, {"sink": Changelog}, clocked=True
    ),
    "pickup-map": Job(sessions.start_pickup_map, {"sink": Changelog}, clocked=True),
    "cell-heatmap": Job(cells.start_cell_heatmap, {"sink": Folder}, clocked=True),
    "dollar-rate": Job(dollars.start_dollar_rate, {"sink": Folder}, clocked=True),
    "event-time-dollars": Job(dollars.start_event_time_dollars, {"sink": Changelog}),
    "validated-echo": Job(ingest.start_validated_echo, {"sink": _TEXT_FOLDER_SINK}),
    "fan-out": Job(
        fan_out.start_fan_out,
        {"cells": Folder, "dollars": Folder, "echo": _TEXT_FOLDER_SINK},
        clocked=True,
    ),
    "raw-archive": Job(ingest.start_raw_archive, {"sink": ingest.archive_folder}),
    "collector": Job(ingest.start_collector, {"sink": Folder}),
    "strict-table": Job(ingest.start_strict_table, {"sink": Folder}),
    "quarantine": Job(ingest.start_quarantine, {"sink": Folder}),
    "redrive": Job(
        ingest.start_redrive, {"repaired": Changelog, "quarantine": Changelog}
    ),
    "feed-health": Job(
        ingest.start_feed_health,
        {"sink": partial(KeyedTable, keys=ingest.FEED_HEALTH_KEYS)},
    ),
    "report-dedup": Job(
        ingest.start_report_dedup, {"sink": Changelog}, reads_reports=True
    ),
    "completed-trips": Job(
        trips.start_completed_trips, {"sink": _RIDE_KEYED_SINK}, reads_reports=True
    ),
    "active-rides": Job(
        sessions.start_active_rides,
        {"sink": _RIDE_KEYED_SINK},
        reads_reports=True,
        clocked=True,
    ),
    "ride-estimates": Job(
        dollars.start_active_ride_estimates,
        {"sink": Folder},
        reads_reports=True,
        clocked=True,
    ),
    "top-earning-cells": Job(
        cells.start_top_earning_cells,
        {"sink": Changelog},
        reads_reports=True,
        clocked=True,
    ),
    "cell-surges": Job(
        cells.start_cell_surges, {"sink": Folder}, reads_reports=True, clocked=True
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.run(spark or build_session(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")

    job_parsers = subparsers.add_parser(
        "stream", help="run a streaming job"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_options(
            job_parsers.add_parser(name, **_get_help_kwargs(job.start)), job
        )

    plan_command = subparsers.add_parser("plan", help="run a plan over stored tables")
    plan_parsers = plan_command.add_subparsers(required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        subparser = plan_parsers.add_parser(name, **_get_help_kwargs(plan))
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the stored tables"
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        if "output" in inspect.signature(plan).parameters:
            subparser.add_argument(
                "--output",
                help="the folder for the plan's tables, models and checkpoints",
            )
        subparser.set_defaults(run=_run_plan, plan=plan)

    subparser = subparsers.add_parser("compact", **_get_help_kwargs(compact_archive))
    subparser.add_argument("archive", help="a folder written by the raw-archive job")
    subparser.add_argument(
        "--records-per-file",
        type=int,
        default=RECORDS_PER_FILE,
        help="file size (%(default)s)",
    )
    subparser.add_argument(
        "--list-superseded",
        action="store_true",
        help="print the replaced files, not the summary",
    )
    subparser.set_defaults(run=_run_compaction)
    return parser


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(function)
    return {"help": docstring.splitlines()[0], "description": docstring}


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help=f"{_KAFKA_PREFIX}SERVERS/TOPIC, an archive, or a folder of records",
    )
    parser.add_argument(
        "--source-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for the reader",
    )
    for name in job.sinks:
        parser.add_argument(
            f"--{name}",
            required=True,
            help=f"{_KAFKA_PREFIX}SERVERS/TOPIC, a folder, or 'console'",
        )
    parser.add_argument(
        "--sink-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Kafka writers",
    )
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder; give it again to continue"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        type=int,
        default=1,
        metavar="SECONDS",
        help="time between micro-batches (1)",
    )
    trigger_group.add_argument(
        "--once",
        action="store_true",
        help="take what is there, on its recorded clock, and stop",
    )
    if job.clocked:
        parser.add_argument(
            "--recorded-clock",
            action="store_true",
            help="use the records' times, not the wall clock",
        )
    for setting in job.settings():
        flag = "--" + setting.name.replace("_", "-")
        help_text = _SETTING_HELP[setting.name]
        if setting.annotation == "datetime":
            parser.add_argument(
                flag, type=datetime.fromisoformat, required=True, help=help_text
            )
        else:
            parser.add_argument(
                flag,
                type=int,
                default=setting.default,
                help=f"{help_text} ({setting.default})",
            )
    parser.set_defaults(run=_run_job, job=job)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job: Job = arguments.job
    sinks = [
        _open_sink(
            getattr(arguments, name),
            folder_sink_factory,
            _parse_key_value_pairs(arguments.sink_option),
        )
        for name, folder_sink_factory in job.sinks.items()
    ]
    settings = {
        setting.name: getattr(arguments, setting.name) for setting in job.settings()
    }

    def run_stream(stream: DataFrame, trigger: Trigger) -> None:
        stream = to_stored_reports(stream) if job.reads_reports else stream
        await_all(
            job.start(stream, *sinks, arguments.checkpoint, trigger=trigger, **settings)
        )

    stream = _open_source(
        spark, arguments.source, _parse_key_value_pairs(arguments.source_option)
    )
    if job.clocked and not (arguments.once or arguments.recorded_clock):
        stream = with_processing_time(stream)
    elif not arguments.source.startswith(_KAFKA_PREFIX) and is_archive(
        spark, arguments.source
    ):
        # Backfill existing archive data one hourly partition at a time, regardless of the reader options.
        for hour_stream in stream_hour_partitions(spark, arguments.source):
            run_stream(hour_stream, AVAILABLE_NOW)
    run_stream(stream, AVAILABLE_NOW if arguments.once else every(arguments.every))


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    output_kwargs = {"output": arguments.output} if "output" in arguments else {}
    result = arguments.plan(spark, arguments.data, **output_kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=False)


def _run_compaction(spark: SparkSession, arguments: argparse.Namespace) -> None:
    summary = compact_archive(spark, arguments.archive, arguments.records_per_file)
    if arguments.list_superseded:
        for partition in list_hour_partitions(spark, arguments.archive):
            for file_name in partition.superseded:
                print(f"{partition.folder}/{file_name}")
    else:
        hourly_summary = summary.select(
            "arrival_hour", "closed", "files_before", "files_after"
        ).distinct()
        hourly_summary.orderBy("arrival_hour", ascending=False).show(truncate=False)


def _open_source(
    spark: SparkSession, address: str, options: dict[str, str]
) -> DataFrame:
    if address.startswith(_KAFKA_PREFIX):
        return read_kafka_stream(spark, *_parse_kafka_address(address), options)
    return read_topic_folder_stream(spark, address, options)


def _open_sink(
    address: str, folder_sink_factory: Callable[[str], Sink], options: dict[str, str]
) -> Sink:
    if address.startswith(_KAFKA_PREFIX):
        return KafkaTopic(*_parse_kafka_address(address), options)
    return Console() if address == "console" else folder_sink_factory(address)


def _parse_kafka_address(address: str) -> tuple[str, str]:
    servers, _, topic = address.removeprefix(_KAFKA_PREFIX).partition("/")
    if not servers or not topic:
        raise SystemExit(f"expected {_KAFKA_PREFIX}SERVERS/TOPIC, not {address}")
    return servers, topic


def _parse_key_value_pairs(pairs: list[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)
