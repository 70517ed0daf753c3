"""Plans for the heatmap and other aggregations by grid cell."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from curbflow.functions.clock import MICROS_PER_SECOND, utc_date
from curbflow.functions.messages import encode_cell_message
from curbflow.operators import heatmap, parsing, sketches
from curbflow.sinks import Changelog, Folder
from curbflow.sources.published import parse_heatmap_messages
from curbflow.sources.tables import (
    read_reports,
    read_topic,
    replay_reports,
    replay_topic,
)
from curbflow.storage import publishing, new_scratch_path
from curbflow.streaming import cells


def grid_cell_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored report's grid cell, with its centre and key."""
    labelled = heatmap.with_cell_labels(read_reports(spark, data_dir))
    return labelled.select(
        "report_id", "lat_idx", "lon_idx", "centre_lat", "centre_lon", "cell_key"
    )


def snapped_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored position with the centre of its cell."""
    labelled = heatmap.with_cell_labels(read_reports(spark, data_dir))
    return labelled.select(
        "report_id", "latitude", "longitude", "centre_lat", "centre_lon"
    )


def report_cell_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell key used for each stored report in heatmap messages."""
    return heatmap.with_cell_labels(read_reports(spark, data_dir)).select(
        "report_id", "cell_key"
    )


def cell_counts_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid reports in the stored topic per cell and arrival second, including the final open window."""
    return heatmap.count_reports_by_cell(
        parsing.validate_reports(read_topic(spark, data_dir))
    )


def cell_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode `cell_counts_by_second` as heatmap messages."""
    return cell_counts_by_second(spark, data_dir).select(
        "window_start", encode_cell_message().alias("value")
    )


def published_heatmap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic through the heatmap job and return the messages from the file sink used as its output topic."""
    output = output or new_scratch_path(spark)
    sink = Folder(f"{output}/{cells.HEATMAP_TOPIC}")
    replay_topic(spark, data_dir, output).run(
        lambda records: cells.start_cell_heatmap(records, sink, f"{output}/checkpoint")
    )
    return sink.read(spark)


def cell_heatmap_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish valid report counts per cell and closed arrival second, and parse the messages as a consumer would."""
    return parse_heatmap_messages(published_heatmap(spark, data_dir, output))


def cell_activity_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the heatmap's history in event time. A rerun overwrites only the date partitions that it computes."""
    path = f"{output or new_scratch_path(spark)}/cell_activity"
    activity = heatmap.cell_activity(read_reports(spark, data_dir)).withColumn(
        "event_date", utc_date("minute_start")
    )
    activity.write.partitionBy("event_date").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    return spark.read.schema(activity.schema).parquet(path).drop("event_date")


def heatmap_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the heatmap at six cell sizes for a zoomable map."""
    return heatmap.aggregate_zoom_levels(read_reports(spark, data_dir))


def heatmap_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each minute's heatmap over neighbouring cells, so that hotspots do not flicker at cell boundaries."""
    return heatmap.smooth_counts(
        heatmap.count_reports_by_cell_minute(read_reports(spark, data_dir))
    )


def top_earning_cells_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top ten cells by revenue as each one-minute window closes."""
    output = output or new_scratch_path(spark)
    sink = Changelog(f"{output}/top_cells")
    replay_reports(
        spark, data_dir, output, "latitude", "longitude", "meter_increment"
    ).run(
        lambda reports: cells.start_top_earning_cells(
            reports, sink, f"{output}/checkpoint"
        )
    )
    return sink.read(spark).drop("batch_id")


def cell_surge_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an alert whenever a cell's activity spikes relative to the previous five minutes."""
    output = output or new_scratch_path(spark)
    sink = Folder(f"{output}/alerts")
    replay = replay_reports(spark, data_dir, output, "latitude", "longitude")
    feed_start = datetime.fromtimestamp(
        replay.extent.first_micros // MICROS_PER_SECOND, UTC
    )
    replay.run(
        lambda reports: cells.start_cell_surges(
            reports, sink, f"{output}/checkpoint", feed_start=feed_start
        )
    )
    return sink.read(spark)


def approx_rides_per_cell(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ride sketches per cell and minute, then use them to estimate distinct rides at minute and hour grain."""
    path = f"{output or new_scratch_path(spark)}/ride_sketches"
    minute_sketches = sketches.build_cell_ride_sketches(read_reports(spark, data_dir))
    with publishing(spark, path) as staging_path:
        minute_sketches.write.parquet(staging_path)
    return sketches.estimate_rides_per_cell(
        spark.read.schema(minute_sketches.schema).parquet(path)
    )
