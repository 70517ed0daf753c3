"""Tests for each plan against its DuckDB reference query on typical and edge-case data, and on empty tables."""

import importlib
import json
from datetime import datetime

import pytest

from curbflow.plans import dollars, dollars_sql, feed, feed_sql
from curbflow.plans.catalog import PLANS
from curbflow.sources import replay
from tests.support import (
    assert_equals_sql,
    message,
    record,
    collect_dicts,
    fetch_sql_rows,
    collect_tuples,
    write_tables,
)

SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql(spark, small_dir, name):
    assert_equals_sql(PLANS[name](spark, small_dir), SQL_STATEMENTS[name], small_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql_on_edge_cases(spark, odd_dir, cutting_keys, name):
    assert_equals_sql(PLANS[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)


@pytest.mark.parametrize(
    "name", [name for name in PLANS if not name.startswith("wall_clock")]
)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    candidate_counts = {"lateness_allowance_curve": 7, "session_timeout_curve": 6}
    assert len(PLANS[name](spark, empty_dir).collect()) == candidate_counts.get(name, 0)


def test_echo_job_outputs_valid_reports(spark, odd_dir):
    assert_equals_sql(
        feed.validated_echo_job(spark, odd_dir).drop("json_line"),
        feed_sql.ECHOED_REPORTS,
        odd_dir,
    )


def test_window_messages_round_trip_through_json(spark, odd_dir):
    messages = [
        json.loads(row.value)
        for row in dollars.event_dollar_messages(spark, odd_dir).collect()
    ]
    actual = {
        tuple(
            datetime.fromisoformat(msg["window"][bound]) for bound in ("start", "end")
        ): msg["sum(meter_increment)"]
        for msg in messages
    }
    windows = fetch_sql_rows(dollars_sql.EVENT_DOLLAR_WINDOWS, odd_dir)
    assert len(messages) == len(windows)
    assert actual == {
        (row["window_start"], row["window_end"]): row["dollar_per_minute"]
        for row in windows
    }


@pytest.mark.parametrize(
    "plan", [dollars.event_time_dollar_job, dollars.event_time_dollar_restart]
)
def test_event_time_windows_drop_only_late_reports(spark, odd_dir, plan):
    actual, on_time, complete = (
        {
            row["window_start"]: (row["report_count"], row["dollar_per_minute"])
            for row in rows
        }
        for rows in (
            collect_dicts(plan(spark, odd_dir)),
            fetch_sql_rows(dollars_sql.PUNCTUAL_DOLLAR_WINDOWS, odd_dir),
            fetch_sql_rows(dollars_sql.EVENT_DOLLAR_WINDOWS, odd_dir),
        )
    )
    assert on_time.keys() <= actual.keys() <= complete.keys()
    for window, totals in actual.items():
        lower_bound = on_time.get(window, (0, None))
        upper_bound = complete[window]
        assert (
            totals in (lower_bound, upper_bound)
            or lower_bound[0] < totals[0] < upper_bound[0]
        )


@pytest.mark.parametrize(
    "plan", [dollars.event_time_dollar_job, dollars.event_time_dollar_restart]
)
@pytest.mark.parametrize("rows_per_core", [1, 10**6])
def test_late_report_is_dropped_regardless_of_cluster_size_or_restart(
    spark, tmp_path, monkeypatch, plan, rows_per_core
):
    monkeypatch.setattr(replay, "ROWS_PER_CORE", rows_per_core)
    events = [
        (0, 0, 1.0),
        (500, 500, 2.0),
        (700, 700, 4.0),
        (0, 2_000, 8.0),
        (700, 2_000, 16.0),
    ]
    records = [
        record(message(event=event, meter_increment=amount), arrival)
        for event, arrival, amount in events
    ]
    totals = collect_tuples(
        plan(spark, write_tables(tmp_path, records=records * 3)),
        "dollar_per_minute / 3",
    )
    assert totals == [(1.0,)] * 6 + [(2.0,)] * 6 + [(20.0,)] * 6
