"""Idempotency and failure recovery tests for sinks, stored tables and the shared folder."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from curbflow.plans import cells, logs_sql
from curbflow.plans.catalog import PLANS
from curbflow.schemas import TOPIC_RECORD_SCHEMA, UPLOADED_LINE_SCHEMA
from curbflow.sinks import Changelog, KafkaTopic, KeyedTable
from curbflow.sources.json_lines import read_log_folder, write_log_folder
from curbflow.sources.topic import read_kafka_stream
from curbflow.storage import get_shared_folder
from tests import odd_data
from tests.support import (
    assert_equals_sql,
    at,
    frame,
    report,
    collect_tuples,
    write_tables,
)


def changes(spark, *rows):
    return spark.createDataFrame(rows, "key string, amount int, deleted boolean")


def test_changelog_batch_write_is_idempotent(spark, tmp_path):
    changelog = Changelog(str(tmp_path))
    for batch_id in (0, 1, 1):
        changelog.write(spark.range(batch_id + 1), batch_id)
    assert collect_tuples(changelog.read(spark), "batch_id", "id") == [
        (0, 0),
        (1, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_keyed_table_applies_upserts_and_deletes_in_order(
    spark, tmp_path, snapshot_every
):
    table = KeyedTable(str(tmp_path), ["key"], snapshot_every)
    table.upsert(
        changes(
            spark, ("a", 1, False), ("b", 1, False), ("c", 1, False), ("d", 1, True)
        )
    )
    table.upsert(changes(spark, ("a", 2, False), ("b", None, True)))
    for _ in range(2):
        table.write(changes(spark, ("a", None, True), ("e", 3, False)), 2)
    table.upsert(changes(spark, ("a", 4, False)))
    assert collect_tuples(table.read(spark)) == [("a", 4), ("c", 1), ("e", 3)]
    assert any("batch_id=0" in path for path in table.read(spark).inputFiles()) == (
        snapshot_every == 100
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["id"])
    table.upsert(spark.range(4).selectExpr("id", "1 AS amount"))
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            spark.range(4).selectExpr(
                "id", "if(id = 3, raise_error('lost'), 2) AS amount"
            )
        )
    assert collect_tuples(table.read(spark)) == [(key, 1) for key in range(4)]
    table.upsert(spark.range(4).selectExpr("id", "2 AS amount"))
    assert collect_tuples(table.read(spark)) == [(key, 2) for key in range(4)]


@pytest.mark.parametrize("name", ["upload_merge", "dollar_restatement"])
def test_rerun_on_changed_reports_matches_fresh_run(spark, odd_dir, tmp_path, name):
    tables = odd_data.generate_tables(seed=7)
    output_dir = str(tmp_path / "output")
    initial_reports = [*tables["reports"][::2], report("since withdrawn", 10**6)]
    PLANS[name](
        spark,
        write_tables(tmp_path / "earlier", initial_reports, lines=tables["lines"]),
        output_dir,
    )
    for _ in range(2):
        assert_equals_sql(
            PLANS[name](spark, odd_dir, output_dir),
            getattr(logs_sql, name.upper()),
            odd_dir,
        )
    assert spark.read.parquet(f"{output_dir}/*/changes/batch_id=3").count() == 0


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    both_days_dir = write_tables(tmp_path / "both", [report(event=-1), report(event=0)])
    second_day_dir = write_tables(
        tmp_path / "second", [report(event=60), report(event=61)]
    )
    cells.cell_activity_backfill(spark, both_days_dir, str(tmp_path))
    activity_df = cells.cell_activity_backfill(spark, second_day_dir, str(tmp_path))
    assert collect_tuples(activity_df, "minute_start", "report_count") == [
        (at(-60), 1),
        (at(60), 2),
    ]
    partitions = sorted(
        folder.name for folder in tmp_path.glob("cell_activity/event_date=*")
    )
    assert partitions == ["event_date=2023-12-31", "event_date=2024-01-01"]


def test_log_lines_round_trip_through_text_files(spark, tmp_path):
    lines = ["", " padded ", "carriage\rreturn", 'é, "quoted"', "", "x" * 40_000]
    rows = [
        {"file_id": 2**40, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines)
    ]
    write_log_folder(
        frame(spark, rows + rows[:2], UPLOADED_LINE_SCHEMA),
        f"{tmp_path}/logs",
        lines_per_part=2,
    )
    assert collect_tuples(read_log_folder(spark, f"{tmp_path}/logs")) == [
        (2**40, text) for text in sorted(lines)
    ]


def test_replay_removes_temp_files_and_restores_settings(spark, small_dir, tmp_path):
    def snapshot_environment():
        settings = {
            name: value
            for name, value in spark.conf.getAll.items()
            if "variant" not in name
        }
        return set(Path(get_shared_folder(spark)).iterdir()), settings

    before = snapshot_environment()
    for name in ("feed_health_stream", "dollar_rate_job"):
        PLANS[name](spark, small_dir, str(tmp_path / name))
    assert snapshot_environment() == before
    assert not list(tmp_path.glob("*/replay/slices"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_kafka_source_subscribes_from_earliest_offset(spark, monkeypatch):
    """The Kafka connector is stubbed with a single-row DataFrame that has the same columns."""
    captured_options = {}
    kafka_df = spark.sql(
        """SELECT binary('k') AS key, binary('v') AS value, 'rides' AS topic, 3 AS partition, 9L AS offset,
                  timestamp'2024-01-01 00:00:00Z' AS timestamp, 1 AS timestampType"""
    )
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **options: captured_options.update(options) or reader,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: kafka_df)
    records_df = read_kafka_stream(spark, "broker:9092", "rides")
    assert captured_options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "rides",
        "startingOffsets": "earliest",
    }
    assert records_df.schema.simpleString() == TOPIC_RECORD_SCHEMA.simpleString()
    assert collect_tuples(records_df) == [(9, 3, "rides", b"k", b"v", at(0), 1)]


def test_kafka_sink_writes_only_value_column(spark, monkeypatch):
    """The Kafka connector is stubbed to capture the options and rows it would receive."""
    captured = []
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: captured.append(options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: captured.append(writer._df.first().asDict()),
    )
    sink = KafkaTopic("broker:9092", "out")
    sink.write(spark.range(1).selectExpr("id", "'text' AS value"), 0)
    sink.write(spark.range(1), 1)
    assert captured[:2] == [
        {"kafka.bootstrap.servers": "broker:9092", "topic": "out"},
        {"value": "text"},
    ]
    assert json.loads(captured[3]["value"]) == {"id": 0}
