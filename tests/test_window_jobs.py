"""Micro-batch tests for the windowed jobs. Each `FileSource.run` call restarts from the checkpoint."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from curbflow.operators import dollars, parsing
from curbflow.plans import application, application_sql, dollars_sql, feed_sql
from curbflow.schemas import STORED_REPORT_SCHEMA
from curbflow.sinks import Changelog, Folder, Sink
from curbflow.sources.published import (
    parse_heatmap_messages,
    parse_dollar_rate_messages,
)
from curbflow.sources.replay import Replay
from curbflow.sources.tables import read_topic, replay_topic
from curbflow.streaming.cells import (
    start_cell_heatmap,
    start_cell_surges,
    start_top_earning_cells,
)
from curbflow.streaming.dollars import start_dollar_rate, start_window_revisions
from curbflow.streaming.fan_out import start_fan_out
from tests.support import (
    START,
    FileSource,
    assert_equals_sql,
    at,
    frame,
    message,
    record,
    report,
    collect_dicts,
    fetch_sql_rows,
    collect_tuples,
)


def test_heatmap_window_is_emitted_once_when_any_record_advances_watermark(
    spark, tmp_path
):
    source = FileSource(spark, tmp_path)
    sink = Folder(source.output)

    def run_batch(*records):
        source.run(records, start_cell_heatmap, sink, cell_size=10_000)
        return collect_tuples(
            parse_heatmap_messages(sink.read(spark)),
            "window_start",
            "cell_key",
            "rides_count",
        )

    assert run_batch(record(message(), 0), record(message(), 0.5)) == []
    assert run_batch(record(message(timestamp="soon"), 0.5), record(None, 1)) == [
        (at(0), "40.7550,-73.9850", 3)
    ]
    assert run_batch(record(None, 9)) == [(at(0), "40.7550,-73.9850", 3)]


def test_dollar_rate_is_independent_of_batch_boundaries(spark, odd_dir, tmp_path):
    sink = Folder(f"{tmp_path}/output")
    replay = replay_topic(spark, odd_dir, str(tmp_path))
    replay.run_in_slots(
        lambda records_df: start_dollar_rate(records_df, sink, f"{tmp_path}/state"), 431
    )
    published_df = parse_dollar_rate_messages(sink.read(spark)).drop("message")
    assert_equals_sql(published_df, dollars_sql.CLOSED_DOLLAR_WINDOWS, odd_dir)


def test_window_duration_need_not_be_multiple_of_slide(spark, odd_dir):
    validated_df = parsing.validate_reports(read_topic(spark, odd_dir))
    native_windows_df = validated_df.filter("valid").selectExpr(
        "window(arrival_ts, '10 seconds', '4 seconds').start AS start"
    )
    assert collect_tuples(
        dollars.arrival_dollars(validated_df, 10, 4), "window_start", "report_count"
    ) == collect_tuples(native_windows_df.groupBy("start").count())


def test_late_reports_update_only_open_windows(spark, tmp_path):
    batches = [[(5, 1)], [(200, 2)], [(6, 4)], [(7, 8), (105, 16), (195, 32)]]
    reports = [
        report(event=event_sec, arrival=batch_id, meter_increment=amount)
        for batch_id, batch in enumerate(batches)
        for event_sec, amount in batch
    ]
    changelog = Changelog(f"{tmp_path}/output")
    queries = []

    def start_job(stream_df):
        queries.append(
            start_window_revisions(stream_df, changelog, f"{tmp_path}/checkpoint")
        )
        return queries

    Replay(frame(spark, reports), f"{tmp_path}/replay").run_in_slots(start_job, 1)
    revisions = {
        (batch_id, (start - START).total_seconds()): json.loads(value)[
            "sum(meter_increment)"
        ]
        for batch_id, start, value in collect_tuples(
            changelog.read(spark), "batch_id", "window_start", "value"
        )
    }
    expected = [
        (0, -50, 0, 1),
        (1, 150, 200, 2),
        (
            2,
            -50,
            0,
            5,
        ),  # Still accepted, since a watermark takes effect one batch later.
        (3, 90, 100, 16),  # Four of this report's windows are closed by now.
        (3, 140, 140, 32),
        (3, 150, 190, 34),
    ]
    assert revisions == {
        (batch_id, start): total
        for batch_id, first, last, total in expected
        for start in range(first, last + 1, 10)
    }
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 9


def test_top_cells_and_surges_recover_state_after_restart(spark, tmp_path):
    baseline_reports = [report(event=minute * 60) for minute in range(5)]
    surge_reports = [
        report(event=300 + second, latitude=40.7512 if second % 6 else 41.0)
        for second in range(12)
    ]
    top_source = FileSource(spark, tmp_path / "top", STORED_REPORT_SCHEMA)
    surge_source = FileSource(spark, tmp_path / "surges", STORED_REPORT_SCHEMA)
    top_sink = Changelog(top_source.output)
    surge_sink = Folder(surge_source.output)
    for batch in (
        baseline_reports + surge_reports[:7],
        [*surge_reports[7:], report(event=360, latitude=None)],
    ):
        top_source.run(batch, start_top_earning_cells, top_sink)
        surge_source.run(batch, start_cell_surges, surge_sink, feed_start=at(0))
    assert collect_tuples(
        top_sink.read(spark), "minute_start", "place", "lat_idx", "dollars"
    ) == [
        *((at(minute * 60), 1, 8150, 1.0) for minute in range(5)),
        (at(300), 1, 8150, 10.0),
        (at(300), 2, 8200, 2.0),
    ]
    assert collect_tuples(surge_sink.read(spark)) == [(at(300), 8150, -14798, 10, 5)]


def test_fan_out_resumes_all_outputs_after_restart(spark, tmp_path):
    source = FileSource(spark, tmp_path)
    heatmap_sink = Folder(f"{source.output}/cells")
    rate_sink = Folder(f"{source.output}/rates")
    echo_sink = Folder(f"{source.output}/echo", "text")
    source.run(
        [record(message("a"), 0), record("{}", 0.1)],
        start_fan_out,
        heatmap_sink,
        rate_sink,
        echo_sink,
    )
    source.run(
        [record(message("b"), 0.2), record(None, 3)],
        start_fan_out,
        heatmap_sink,
        rate_sink,
        echo_sink,
    )
    assert collect_tuples(
        parse_heatmap_messages(heatmap_sink.read(spark)), "window_start", "rides_count"
    ) == [(at(0), 2)]
    assert collect_tuples(
        parse_dollar_rate_messages(rate_sink.read(spark)),
        "window_end",
        "dollar_per_minute",
    ) == [(at(3), 2.0)]
    assert sorted(
        json.loads(row.value)["ride_id"] for row in echo_sink.read(spark).collect()
    ) == ["a", "b"]
    assert not list(Path(source.checkpoint).rglob("*.parquet"))


class UnreachableSink(Sink):
    def write(self, df, batch_id):
        raise ConnectionError("no broker")


def test_sink_failure_propagates_and_stops_other_queries(spark, tmp_path):
    source = FileSource(spark, tmp_path)
    sinks = (
        Folder(f"{source.output}/cells"),
        UnreachableSink(),
        Folder(f"{source.output}/echo"),
    )
    with pytest.raises(StreamingQueryException, match="no broker"):
        source.run([record(message())], start_fan_out, *sinks)
    assert spark.streams.active == []


def test_foreach_batch_job_rejects_folder_sink_at_startup(spark, tmp_path):
    source = FileSource(spark, tmp_path, STORED_REPORT_SCHEMA)
    with pytest.raises(TypeError, match="Changelog"):
        start_top_earning_cells(source.stream, Folder(source.output), source.checkpoint)


def test_all_windows_close_in_processing_time_while_topic_is_idle(spark, small_dir):
    published_rows = collect_dicts(
        application.wall_clock_windows(spark, small_dir, window=9)
    )
    valid_reports = fetch_sql_rows(feed_sql.ECHOED_REPORTS, small_dir)
    assert sum(
        row["amount"] for row in published_rows if row["topic"] == "taxi-data"
    ) == len(valid_reports)
    rates = [row["amount"] for row in published_rows if row["topic"] == "taxi-dollar"]
    assert (
        rates
        == [pytest.approx(sum(row["meter_increment"] for row in valid_reports))] * 3
    )


def test_fan_out_runs_in_processing_time_across_multiple_batches(
    spark, small_dir, tmp_path
):
    for _ in range(2):
        totals_df = application.wall_clock_fan_out(
            spark, small_dir, str(tmp_path), window=6
        )
        assert_equals_sql(
            totals_df, application_sql.FAN_OUT_SUMS.replace("$window", "6"), small_dir
        )
    assert (
        spark.read.parquet(f"{tmp_path}/taxi-data")
        .select("window_start")
        .distinct()
        .count()
        == 3
    )
