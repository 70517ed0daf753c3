"""Reconcile stored results with the logs that meters upload after their rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from curbflow.operators.dollars import compute_event_time_totals
from curbflow.operators.parsing import parse_log_reports_strict
from curbflow.operators.picking import keep_last
from curbflow.schemas import REPORT_KEY_COLUMNS, REPORT_VALUE_COLUMNS

# One digit below the maximum decimal precision, so that adding two amounts preserves the scale of 9.
_AMOUNT_TYPE = "decimal(37, 9)"


def get_latest_stored_reports(reports: DataFrame) -> DataFrame:
    """Return the last received version of each stored report, with `outcome` set to 'kept'."""
    return _deduplicate_reports(reports, ["arrival_ts", "report_id"]).withColumn(
        "outcome", lit("kept")
    )


def get_latest_uploaded_reports(lines: DataFrame) -> DataFrame:
    """Return the last uploaded version of each report among the lines that pass strict validation."""
    return _deduplicate_reports(
        parse_log_reports_strict(lines), ["uploaded_ts", "file_id", "line_no"]
    )


def merge_changes(uploaded: DataFrame, target: DataFrame) -> DataFrame:
    """Label each uploaded report with its upsert `outcome` against `target`: 'inserted', 'confirmed' or 'updated'."""
    values = f"struct({', '.join(REPORT_VALUE_COLUMNS)})"
    outcome = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN stored <=> {values} THEN 'confirmed' ELSE 'updated' END"
    stored = target.selectExpr(*REPORT_KEY_COLUMNS, f"{values} AS stored")
    return (
        uploaded.join(stored, REPORT_KEY_COLUMNS, "left")
        .withColumn("outcome", expr(outcome))
        .drop("stored")
    )


def build_window_ledger(reports: DataFrame) -> DataFrame:
    """Build the ledger of event-time window totals from stored reports, with recovered amounts set to zero.

    Recovered dollars are stored in a separate column. A restatement overwrites it instead of adding
    to the total, which makes restatements idempotent.
    """
    return compute_event_time_totals(reports).selectExpr(
        "window_start",
        "window_end",
        f"cast(coalesce(total, 0) AS {_AMOUNT_TYPE}) AS reported",
        f"cast(0 AS {_AMOUNT_TYPE}) AS recovered",
        "0L AS recovered_count",
    )


def restated_windows(
    uploaded: DataFrame, reports: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return new ledger rows for windows containing a report that is in any upload but missing from `reports`."""
    # Spark cannot split a skewed key on the right side of an anti join, so deduplicate the keys before the join's shuffle.
    received_keys = reports.select(REPORT_KEY_COLUMNS).distinct()
    recovered = compute_event_time_totals(
        uploaded.join(received_keys, REPORT_KEY_COLUMNS, "left_anti")
    )
    return recovered.join(
        ledger.select("window_start", "reported"), "window_start", "left"
    ).selectExpr(
        "window_start",
        "window_end",
        f"cast(coalesce(reported, 0) AS {_AMOUNT_TYPE}) AS reported",
        f"cast(coalesce(total, 0) AS {_AMOUNT_TYPE}) AS recovered",
        "report_count AS recovered_count",
    )


def _deduplicate_reports(reports: DataFrame, order_cols: list[str]) -> DataFrame:
    keyed_reports = reports.select(
        *REPORT_KEY_COLUMNS, *REPORT_VALUE_COLUMNS, *order_cols
    ).dropna(subset=REPORT_KEY_COLUMNS)
    return keep_last(keyed_reports, REPORT_KEY_COLUMNS, order_cols).drop(*order_cols)
