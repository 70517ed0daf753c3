"""Plans for JSON-lines logs: loading, validating and merging meter uploads, and exporting reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbflow.functions.messages import encode_report_message
from curbflow.operators import parsing, profiling, uploads
from curbflow.schemas import (
    DOCUMENTED_REPORT_SCHEMA,
    REPORT_COLUMNS,
    REPORT_KEY_COLUMNS,
)
from curbflow.sinks import KeyedTable
from curbflow.sources.json_lines import (
    read_log_folder,
    read_written_reports,
    write_log_folder,
)
from curbflow.sources.tables import read_reports, read_uploaded_lines
from curbflow.storage import checkpointed, publishing, new_scratch_path


def strict_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid uploaded lines into typed reports, deduplicating retransmitted lines."""
    reports = parsing.parse_log_reports_strict(read_uploaded_lines(spark, data_dir))
    return reports.select("file_id", "line_no", *REPORT_COLUMNS).distinct()


def lenient_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every uploaded line leniently, keeping any parseable fields and deduplicating retransmitted lines."""
    reports = parsing.parse_log_reports_lenient(read_uploaded_lines(spark, data_dir))
    return reports.select("file_id", "line_no", *REPORT_COLUMNS).distinct()


def scanned_log_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the uploads as text files, and read them back with the fixed schema, one row per line."""
    log_dir = f"{output or new_scratch_path(spark)}/logs"
    with publishing(spark, log_dir) as staging_path:
        write_log_folder(read_uploaded_lines(spark, data_dir), staging_path)
    return parsing.parse_log_reports_lenient(read_log_folder(spark, log_dir)).select(
        "file_id", *REPORT_COLUMNS
    )


def json_lines_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a directory of meter logs into a table, keeping the rows that have a ride ID."""
    output = output or new_scratch_path(spark)
    reports = parsing.filter_with_ride_id(scanned_log_files(spark, data_dir, output))
    with publishing(spark, f"{output}/reports") as staging_path:
        reports.write.parquet(staging_path)
    return spark.read.schema(reports.schema).parquet(f"{output}/reports")


def json_lines_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored reports that have a ride ID as JSON lines, and read them back."""
    export_dir = f"{output or new_scratch_path(spark)}/lines"
    with publishing(spark, export_dir) as staging_path:
        parsing.filter_with_ride_id(read_reports(spark, data_dir)).select(
            encode_report_message()
        ).write.text(staging_path)
    return read_written_reports(spark, export_dir).drop("json_line")


def documented_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file against all nine fields of the documented schema."""
    return profiling.profile_schema_conformance(
        read_uploaded_lines(spark, data_dir), DOCUMENTED_REPORT_SCHEMA
    )


def upload_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the uploaded logs into a table of stored reports, inserting missing points and applying corrections."""
    table = KeyedTable(
        f"{output or new_scratch_path(spark)}/reports", REPORT_KEY_COLUMNS
    )
    uploaded = uploads.get_latest_uploaded_reports(read_uploaded_lines(spark, data_dir))
    _apply_amendments(
        table,
        uploads.get_latest_stored_reports(read_reports(spark, data_dir)),
        partial(uploads.merge_changes, uploaded),
    )
    return table.read(spark)


def dollar_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate stored revenue windows with missing reports recovered from uploads, and return the affected windows."""
    reports = read_reports(spark, data_dir)
    window_table = KeyedTable(
        f"{output or new_scratch_path(spark)}/dollar_windows", ["window_start"]
    )
    uploaded = uploads.get_latest_uploaded_reports(read_uploaded_lines(spark, data_dir))
    _apply_amendments(
        window_table,
        uploads.build_window_ledger(reports),
        partial(uploads.restated_windows, uploaded, reports),
    )
    restated = window_table.read(spark).filter("recovered_count > 0")
    return restated.selectExpr(
        "window_start",
        "window_end",
        "recovered_count",
        "double(reported) AS old_dollars",
        "double(reported + recovered) AS new_dollars",
    )


def _apply_amendments(
    table: KeyedTable,
    base: DataFrame,
    compute_changes: Callable[[DataFrame], DataFrame],
) -> None:
    """Sync `table` to the result of upserting the output of `compute_changes` into `base`.

    Reruns recompute both, since either may have changed, and write only the rows that differ.
    """
    spark = base.sparkSession
    if table.exists(spark):
        base = checkpointed(base)
        changes = checkpointed(compute_changes(base))
        table.match(
            base.join(changes, list(table.keys), "left_anti").unionByName(changes)
        )
    else:
        table.upsert(base)
        table.upsert(compute_changes(table.read(spark)))
