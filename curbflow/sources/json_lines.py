"""Readers and writers for JSON Lines folders. Meter logs have one `file_id=<n>` partition per uploaded file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json

from curbflow.schemas import REPORT_SCHEMA

LINES_PER_PART = 200_000


def write_log_folder(
    lines_df: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Deduplicate uploaded lines and write them as text files, sorted by line number.

    Long logs are split into several parts to spread the write across tasks.
    """
    (
        lines_df.withColumn("part", expr(f"line_no div {lines_per_part}"))
        .select("file_id", "part", "line_no", "line_text")
        .distinct()
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "line_text")
        .write.partitionBy("file_id")
        .text(path, lineSep="\n")
    )


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a log folder as `file_id` and raw `line_text`, so a malformed line cannot affect adjacent lines."""
    lines_df = spark.read.text(path, lineSep="\n")
    file_id_expr = "file_id" if "file_id" in lines_df.columns else "NULL"
    return lines_df.selectExpr(
        f"bigint({file_id_expr}) AS file_id", "value AS line_text"
    )


def read_written_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read reports serialized with `encode_report_message`, keeping each raw line as `json_line`."""
    report = from_json("value", REPORT_SCHEMA, {"timeZone": "UTC"}).alias("report")
    parsed_df = spark.read.text(path).select(report, col("value").alias("json_line"))
    return parsed_df.select("report.*", "json_line").withColumnRenamed(
        "timestamp", "event_ts"
    )
