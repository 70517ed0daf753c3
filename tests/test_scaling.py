"""Scalability tests for scan pruning, single-pass parsing, shuffle counts and skewed key handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, unix_seconds

from curbflow.operators import ordering, sessions
from curbflow.operators.ordering import MAX_KEY_ROWS_SETTING
from curbflow.operators.tracks import Tracks
from curbflow.plans.catalog import PLANS
from curbflow.session import STATE_PARTITIONS_SETTING, session_settings

ROW_COUNT = 60_000


@pytest.fixture
def explained(spark, small_dir, capsys):
    """Return a function that takes a plan name and returns its physical plan as text."""

    def explain(name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            PLANS[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "grid_cell_labels": 0,
        "ride_sample": 0,
        "ride_summaries": 1,
        "ride_distances": 1,
        "cell_visits": 1,
        "fleet_playback_frames": 1,
        "position_jumps": 1,
        "ride_delivery_disorder": 1,
        "cell_speed_map": 2,
        "dollar_windows_backfill": 2,
        "ride_sessions_backfill": 2,
    }.items(),
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    explained, name, shuffles
):
    plan = explained(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {"cell_visits": 12, "ride_stops": 12, "ride_distances": 6}.items(),
)
def test_splitting_skewed_keys_adds_one_filtered_scan_after_sampling(
    spark, small_dir, monkeypatch, name, shuffles
):
    persisted_dfs = []
    for func_name in ("cached", "checkpointed"):
        persist = getattr(ordering, func_name)
        monkeypatch.setattr(
            ordering,
            func_name,
            lambda df, persist=persist: persisted_dfs.append(df) or persist(df),
        )
    with session_settings(
        spark, {MAX_KEY_ROWS_SETTING: 150, "spark.sql.maxMetadataStringLength": 10_000}
    ):
        result_df = PLANS[name](spark, small_dir)
        sample_plan, skewed_plan, result_plan = (
            df._jdf.queryExecution().executedPlan().toString()
            for df in (*persisted_dfs, result_df)
        )
    assert [
        plan.count("FileScan") for plan in (sample_plan, skewed_plan, result_plan)
    ] == [1, 1, 1]
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(ride_id", skewed_plan)
    assert result_plan.count("Exchange") <= shuffles
    unskewed_plan = result_plan[
        result_plan.index("Union") : result_plan.index("FileScan")
    ]
    assert (unskewed_plan.count("Exchange"), unskewed_plan.count("Join")) == (1, 0)


def test_state_partition_count_uses_default_parallelism_unless_configured(
    spark, small_dir, tmp_path
):
    PLANS["feed_health_stream"](spark, small_dir, f"{tmp_path}/usual")
    with session_settings(spark, {STATE_PARTITIONS_SETTING: 6}):
        PLANS["feed_health_stream"](spark, small_dir, f"{tmp_path}/set")
    partition_counts = [
        len(list(tmp_path.glob(f"{name}/checkpoint/state/0/[0-9]*")))
        for name in ("usual", "set")
    ]
    assert partition_counts == [spark.sparkContext.defaultParallelism, 6]


def test_scan_uses_column_pruning_and_predicate_pushdown(explained):
    plan = explained("heatmap_smoothed")
    assert (
        "ReadSchema: struct<latitude:double,longitude:double,arrival_ts:timestamp>"
        in plan
    )
    assert "GreaterThanOrEqual(latitude,-90.0)" in plan


@pytest.mark.parametrize(
    "name", ["conforming_payloads", "session_events", "arrival_dollar_windows"]
)
def test_filters_do_not_reparse_reports(explained, name):
    assert explained(name).count("StructField(point_idx,IntegerType") == 1


def test_rank_limit_is_applied_before_shuffle(explained):
    assert re.search("WindowGroupLimit .* Partial", explained("busiest_pickup_cells"))


def make_skewed_reports(spark, event_ms):
    """Generate ten minutes of reports, a third of which share one ride ID and use the `event_ms` SQL expression."""
    return spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        "id AS report_id",
        "if(id % 3 = 0, 'shared', string(id % 2000)) AS ride_id",
        f"timestamp_millis(if(id % 3 = 0, {event_ms}, id * 10)) AS event_ts",
        "timestamp_millis(id * 10) AS arrival_ts",
        "40.75D AS latitude",
        "-73.98D AS longitude",
    )


def get_max_rows_per_task(spark, build_df):
    """Return the row count of the result's largest partition, using 16 shuffle partitions."""
    settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
        MAX_KEY_ROWS_SETTING: 1_000,
    }
    with session_settings(spark, settings):
        return (
            build_df()
            .groupBy(spark_partition_id())
            .count()
            .select(F.max("count"))
            .first()[0]
        )


@pytest.mark.parametrize(
    "event_ms", ["id * 10", "id div 3", "0"], ids=["steady", "in a burst", "all tied"]
)
def test_skewed_ride_track_is_distributed_across_tasks(spark, event_ms):
    assert (
        get_max_rows_per_task(
            spark, lambda: Tracks.of(make_skewed_reports(spark, event_ms)).legs()
        )
        < ROW_COUNT / 8
    )


def test_skewed_key_is_preaggregated_before_sessionization(spark):
    spans_df = sessions.spans(
        make_skewed_reports(spark, "0"), unix_seconds("arrival_ts")
    )
    assert (
        get_max_rows_per_task(spark, lambda: sessions.with_sessions(spans_df))
        < ROW_COUNT / 8
    )
