"""End-to-end CLI tests, from argument parsing to stored results."""

import pytest

from curbflow import cli
from curbflow.sinks import Changelog, KeyedTable
from tests.support import FileSource, message, record, collect_tuples


@pytest.fixture
def feed(spark, tmp_path):
    source = FileSource(spark, tmp_path)
    source.add(
        [
            record(message(ride_status="pickup"), 0),
            record(message(event=8, ride_status="dropoff"), 8),
        ]
    )
    return source


def stream(spark, source, job, *options):
    cli.main(
        [
            "stream",
            job,
            "--source",
            source.path,
            "--checkpoint",
            source.checkpoint,
            "--once",
            *options,
        ],
        spark,
    )


def test_passes_options_to_job(spark, feed):
    stream(spark, feed, "ride-sessions", "--sink", feed.output, "--timeout", "5")
    assert collect_tuples(Changelog(feed.output).read(spark), "expired") == [
        (False,),
        (False,),
        (True,),
    ]


def test_report_jobs_accept_topic_source(spark, feed):
    stream(spark, feed, "completed-trips", "--sink", feed.output)
    assert collect_tuples(
        KeyedTable(feed.output, ["ride_id"]).read(spark), "ride_id"
    ) == [("a",)]


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_supports_console_sink(spark, feed, capsys, name):
    sink_args = [
        arg for sink in cli.JOBS[name].sinks for arg in (f"--{sink}", "console")
    ]
    stream(
        spark,
        feed,
        name,
        *sink_args,
        *(["--feed-start", "2024-01-01T00:00Z"] if name == "cell-surges" else []),
    )
    assert capsys.readouterr().out.count("Batch: 0") == len(cli.JOBS[name].sinks)


def test_collector_output_is_valid_input_for_other_plans(spark, small_dir, tmp_path):
    cli.main(
        [
            "plan",
            "report_collector",
            "--data",
            small_dir,
            "--output",
            f"{tmp_path}/data",
        ],
        spark,
    )
    cli.main(
        [
            "plan",
            "ride_summaries",
            "--data",
            f"{tmp_path}/data",
            "--save",
            f"{tmp_path}/rides",
        ],
        spark,
    )
    event_counts_df = (
        cli.PLANS["session_events"](spark, small_dir).groupBy("session_id").count()
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/rides"), "ride_id", "report_count"
    ) == collect_tuples(event_counts_df)


def test_raw_archive_is_readable_as_topic_table(spark, feed, tmp_path):
    stream(spark, feed, "raw-archive", "--sink", f"{tmp_path}/ride_topic.parquet")
    health_df, sessions_df = (
        cli.PLANS[name](spark, str(tmp_path))
        for name in ("feed_health_stream", "ride_sessions_job")
    )
    assert collect_tuples(health_df, "message_count") == [(2,)]
    assert collect_tuples(sessions_df, "session_id", "duration_ms") == [("a", 8_000)]


def test_rejects_kafka_url_without_topic(spark, feed):
    with pytest.raises(SystemExit, match="SERVERS/TOPIC"):
        stream(spark, feed, "dollar-rate", "--sink", "kafka://broker:9092")
