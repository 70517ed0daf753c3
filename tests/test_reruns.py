"""Tests that rerunning a stopped, failed or completed plan with the same output path matches an uninterrupted run."""

import inspect
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from curbflow import cli
from curbflow.plans import cells_sql, sessions_sql
from curbflow.plans.catalog import PLANS
from curbflow.sinks import Folder
from curbflow.sources import replay
from curbflow.sources.published import parse_heatmap_messages
from curbflow.streaming.control import OutOfOrderRecordsError
from tests.support import (
    FileSource,
    assert_equals_sql,
    message,
    record,
    report,
    collect_tuples,
    write_tables,
)

REPLAYED_PLANS = """
    active_rides_upsert approx_active_rides_stream cell_heatmap_job cell_surge_stream dollar_rate_job
    dollar_rate_restart event_time_dollar_job event_time_dollar_restart fan_out_job fan_out_totals
    late_data_changelog_stream late_data_topic_changelog live_pickup_map_stream published_heatmap
    replayed_arrival_windows report_dedup_stream ride_sessions_job ride_sessions_restart session_changelog_stream
    top_earning_cells_stream topic_session_changelog topic_session_expiries topic_session_updates
""".split()
OTHER_PLANS_WITH_OUTPUT = [
    name
    for name, plan in PLANS.items()
    if "output" in inspect.signature(plan).parameters
    and name not in REPLAYED_PLANS
    and not name.startswith("wall_clock")
]


@pytest.fixture(scope="module")
def short_dir(tmp_path_factory):
    """Write 30 minutes of ride data containing a gap, a burst, duplicate reports and late reports."""
    arrivals = [*range(0, 700, 20), *range(800, 1_790, 20), *[1_500] * 12]
    events = [
        (str(n % 3), arrival - 900 * (n % 7 == 0), arrival)
        for n, arrival in enumerate(arrivals)
    ]
    events += [("steady", arrival, arrival) for arrival in range(0, 1_790, 40)] + [
        ("steady", 0, 1_700)
    ]
    records = [
        record(message(ride_id, event), arrival) for ride_id, event, arrival in events
    ]
    return write_tables(
        tmp_path_factory.mktemp("short"), [report(*args) for args in events], records
    )


def outcome(spark, name, data_dir, output):
    """Run the plan and return its result rows along with the rows of each changelog it writes."""
    result = collect_tuples(PLANS[name](spark, data_dir, str(output)))
    changelogs = sorted(
        first_batch.parent for first_batch in output.rglob("batch_id=0")
    )
    return result, [
        collect_tuples(spark.read.parquet(str(changelog))) for changelog in changelogs
    ]


@pytest.mark.parametrize("name", REPLAYED_PLANS)
def test_replay_resumes_after_interruption_batch_failure_and_completion(
    spark, short_dir, tmp_path, monkeypatch, name
):
    expected = outcome(spark, name, short_dir, tmp_path / "unbroken")
    output = tmp_path / "broken"

    def interrupt_after_batch(queries, catch_up=replay.catch_up):
        catch_up(queries)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(replay, "catch_up", interrupt_after_batch)
        PLANS[name](spark, short_dir, str(output))

    # Delete the first batch's commit after its rows were written, and temporarily corrupt a file in the next batch.
    for file in [*output.rglob("commits/0"), *output.rglob(".*.crc")]:
        file.unlink()
    file = min(output.glob("replay/slices/waiting/*/*.parquet"))
    content = file.read_bytes()
    file.write_bytes(bytes(len(content)))
    with pytest.raises(StreamingQueryException):
        PLANS[name](spark, short_dir, str(output))
    max(output.glob(f"replay/slices/arrived/*/{file.name}")).write_bytes(content)

    assert expected[0]
    assert outcome(spark, name, short_dir, output) == expected
    assert outcome(spark, name, short_dir, output) == expected
    assert outcome(spark, name, short_dir, tmp_path / "unbroken") == expected


def test_replay_rejects_resume_when_source_table_changes(
    spark, short_dir, small_dir, tmp_path
):
    PLANS["dollar_rate_job"](spark, short_dir, str(tmp_path))
    with pytest.raises(ValueError, match="has changed"):
        PLANS["dollar_rate_job"](spark, small_dir, str(tmp_path))


@pytest.mark.parametrize("name", OTHER_PLANS_WITH_OUTPUT)
def test_plan_is_idempotent(spark, small_dir, tmp_path, name):
    first_result = collect_tuples(PLANS[name](spark, small_dir, str(tmp_path)))
    assert collect_tuples(PLANS[name](spark, small_dir, str(tmp_path))) == first_result


@pytest.fixture(scope="module")
def archived_dir(spark, small_dir, tmp_path_factory):
    """Return a data directory whose topic is an archive with unordered files per hour and a failed task's orphan file."""
    data_dir = tmp_path_factory.mktemp("archived")
    PLANS["topic_raw_archive"](spark, small_dir, str(data_dir))
    (data_dir / "ride_topic.parquet").symlink_to(data_dir / "archive")
    files = sorted(data_dir.glob("archive/*/*.parquet"))
    files[0].with_name("part-unfinished.parquet").write_bytes(files[0].read_bytes())
    assert len(files) > 4
    return data_dir


def test_rate_limited_job_reads_archive_without_data_loss(
    spark, small_dir, archived_dir, tmp_path
):
    source_args = [
        "--source",
        f"{archived_dir}/archive",
        "--source-option",
        "maxFilesPerTrigger=1",
        "--once",
    ]
    output_args = ["--sink", f"{tmp_path}/out", "--checkpoint", f"{tmp_path}/state"]
    for _ in range(2):
        cli.main(["stream", "cell-heatmap", *source_args, *output_args], spark)
        assert_equals_sql(
            parse_heatmap_messages(Folder(f"{tmp_path}/out").read(spark)),
            cells_sql.CELL_HEATMAP_JOB,
            small_dir,
        )


def test_archive_is_replayed_in_place(spark, small_dir, archived_dir, tmp_path):
    for _ in range(2):
        sessions = PLANS["ride_sessions_job"](spark, str(archived_dir), str(tmp_path))
        assert_equals_sql(sessions, sessions_sql.RIDE_SESSIONS_JOB, small_dir)
    assert not (tmp_path / "replay").exists()


def test_out_of_order_records_beyond_tolerance_raise_error(spark, tmp_path):
    source = FileSource(spark, tmp_path)
    for mtime_offset, arrival in enumerate((100, 200, 0)):
        existing_files = set(Path(source.path).iterdir())
        source.add([record(message(), arrival)])
        os.utime(
            *set(Path(source.path).iterdir()) - existing_files,
            (10**9 + mtime_offset,) * 2,
        )
    options = [
        "--source-option",
        "maxFilesPerTrigger=1",
        "--once",
        "--checkpoint",
        source.checkpoint,
    ]
    with pytest.raises(OutOfOrderRecordsError):
        cli.main(
            [
                "stream",
                "cell-heatmap",
                "--source",
                source.path,
                "--sink",
                source.output,
                *options,
            ],
            spark,
        )
