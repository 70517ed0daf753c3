"""Activity aggregations per grid cell.

Operators that also run on streams exclude invalid rows with conditional aggregates and filter only
after aggregating. Spark would push an earlier filter below the watermark, and the filtered rows would
then no longer advance it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    when,
)

from curbflow.functions import grid
from curbflow.functions.clock import (
    MINUTE,
    add_seconds,
    floor_time,
    time_window,
    window_bounds,
)
from curbflow.functions.grid import CELL_SIZE
from curbflow.functions.money import dollars_or_zero, to_decimal, decimal_sum
from curbflow.operators.picking import top_n_per_key

ZOOM_SIZES = (1_250, 2_500, 5_000, 10_000, 20_000, 40_000)

# Stored coordinates of this magnitude are treated as corrupt, not just out of range, and are not labelled.
LABEL_LIMIT_DEGREES = 10_000


def with_cell_labels(reports: DataFrame, cell_size: int = CELL_SIZE) -> DataFrame:
    """Add cell index, centre and key columns. An unmappable coordinate does not affect the other axis."""
    index_cols = {
        "lat_idx": grid.cell_index("latitude", cell_size, LABEL_LIMIT_DEGREES),
        "lon_idx": grid.cell_index("longitude", cell_size, LABEL_LIMIT_DEGREES),
    }
    label_cols = {
        "centre_lat": grid.cell_centre("lat_idx", cell_size),
        "centre_lon": grid.cell_centre("lon_idx", cell_size),
        "cell_key": grid.cell_key(cell_size=cell_size),
    }
    return reports.withColumns(index_cols).withColumns(label_cols)


def count_reports_by_cell(
    validated_df: DataFrame, cell_size: int = CELL_SIZE, window_seconds: int = 1
) -> DataFrame:
    """Count valid reports per cell and tumbling arrival-time window, and add the cell's key and centre."""
    valid_count = expr(
        "count_if(valid AND lat_idx IS NOT NULL AND lon_idx IS NOT NULL) AS rides_count"
    )
    return (
        validated_df.select("arrival_ts", "valid", *grid.cell_of(cell_size))
        .groupBy(time_window("arrival_ts", window_seconds), "lat_idx", "lon_idx")
        .agg(valid_count)
        .filter("rides_count > 0")
        .select(
            *window_bounds(),
            grid.cell_key(cell_size=cell_size).alias("cell_key"),
            grid.cell_centre("lat_idx", cell_size).alias("latitude"),
            grid.cell_centre("lon_idx", cell_size).alias("longitude"),
            "rides_count",
        )
    )


def count_reports_by_cell_minute(
    reports: DataFrame, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Count reports with a valid position per cell and arrival minute."""
    minute_start = floor_time("arrival_ts", MINUTE).alias("minute_start")
    valid_df = reports.filter(grid.is_valid_position())
    return valid_df.groupBy(minute_start, *grid.cell_of(cell_size)).agg(
        count("*").alias("report_count")
    )


def cell_activity(reports: DataFrame, cell_size: int = CELL_SIZE) -> DataFrame:
    """Aggregate report count, distinct ride count and dollar total per cell and event-time minute."""
    return (
        reports.filter(grid.is_valid_position() & expr("event_ts IS NOT NULL"))
        .groupBy(
            floor_time("event_ts", MINUTE).alias("minute_start"),
            *grid.cell_of(cell_size),
        )
        .agg(
            count("*").alias("report_count"),
            count_distinct("ride_id").alias("ride_count"),
            dollars_or_zero(decimal_sum()).alias("dollars"),
        )
    )


def aggregate_zoom_levels(
    reports: DataFrame, cell_sizes: Sequence[int] = ZOOM_SIZES
) -> DataFrame:
    """Count reports and distinct rides per cell at each cell size. Sizes must ascend and each must divide the next.

    Because cells nest, repartitioning by ride and coarsest cell co-locates the rows that any zoom level
    needs to deduplicate. Rows are exploded by zoom level only after that shuffle.
    """
    if any(larger % smaller for smaller, larger in zip(cell_sizes, cell_sizes[1:])):
        raise ValueError(f"cell sizes must nest: {cell_sizes}")
    min_size = cell_sizes[0]
    max_scale = cell_sizes[-1] // cell_sizes[0]
    partition_cols = ["ride_id", "home_lat", "home_lon"]
    cell_cols = [
        expr(f"floor({name} / (cell_size div {min_size})) AS {name}")
        for name in ("lat_idx", "lon_idx")
    ]
    return (
        reports.filter(grid.is_valid_position())
        .groupBy("ride_id", *grid.cell_of(min_size))
        .count()
        .selectExpr(
            "*",
            f"floor(lat_idx / {max_scale}) AS home_lat",
            f"floor(lon_idx / {max_scale}) AS home_lon",
        )
        .repartition(*partition_cols)
        .withColumn("cell_size", explode(lit(list(cell_sizes))))
        .groupBy(*partition_cols, "cell_size", *cell_cols)
        .agg(F.sum("count").alias("reports"))
        .groupBy("cell_size", "lat_idx", "lon_idx")
        .agg(
            F.sum("reports").alias("report_count"), count("ride_id").alias("ride_count")
        )
    )


def smooth_counts(counts_df: DataFrame) -> DataFrame:
    """Smooth the output of `count_reports_by_cell_minute` with a 3 x 3 binomial kernel.

    The weights are 4/16 for the centre, 2/16 for each side and 1/16 for each corner.
    """
    kernel_sql = ", ".join(
        f"struct({dy} AS north, {dx} AS east, {(2 - abs(dy)) * (2 - abs(dx))} AS sixteenths)"
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    )
    return (
        counts_df.selectExpr("*", f"inline(array({kernel_sql}))")
        .groupBy(
            "minute_start",
            expr("lat_idx + north AS lat_idx"),
            expr("lon_idx + east AS lon_idx"),
        )
        .agg(
            expr("sum(if(north = 0 AND east = 0, report_count, 0)) AS report_count"),
            expr("sum(report_count * sixteenths) / 16 AS heat"),
        )
    )


def compute_cell_earnings(reports: DataFrame, cell_size: int = CELL_SIZE) -> DataFrame:
    """Count reports with a meter amount and sum the amounts as decimals, per cell and arrival minute."""
    amount = when(grid.is_valid_position(), to_decimal("meter_increment")).alias(
        "amount"
    )
    return (
        reports.select("arrival_ts", amount, *grid.cell_of(cell_size))
        .groupBy(time_window("arrival_ts", MINUTE), "lat_idx", "lon_idx")
        .agg(count("amount").alias("report_count"), F.sum("amount").alias("total"))
        .filter("report_count > 0")
        .selectExpr(
            "window.start AS minute_start",
            "lat_idx",
            "lon_idx",
            "report_count",
            "total",
        )
    )


def get_top_earning_cells(earnings_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cells per minute from `compute_cell_earnings`, breaking ties southmost, then westmost."""
    top_df = top_n_per_key(
        earnings_df, ["minute_start"], [desc("total"), "lat_idx", "lon_idx"], top_n
    )
    return top_df.selectExpr(
        "minute_start",
        "place",
        "lat_idx",
        "lon_idx",
        "report_count",
        "double(total) AS dollars",
    )


def surges(
    reports: DataFrame,
    *,
    cell_size: int = CELL_SIZE,
    history_minutes: int = 5,
    factor: int = 3,
    min_reports: int = 10,
) -> DataFrame:
    """Detect minutes in which a cell's count reaches both `min_reports` and `factor` times its trailing average.

    Per-minute counts are re-aggregated over a sliding window that covers the evaluated minute and the
    `history_minutes` before it.
    """
    minute_counts_df = (
        reports.groupBy(
            time_window("arrival_ts", MINUTE).alias("minute"), *grid.cell_of(cell_size)
        )
        .agg(count_if(grid.is_valid_position()).alias("reports"))
        .filter("reports > 0")
        .withColumn("start", col("minute.start"))
    )
    return (
        minute_counts_df.groupBy(
            time_window("minute", (history_minutes + 1) * MINUTE, MINUTE),
            "lat_idx",
            "lon_idx",
        )
        .agg(
            expr("max(start) AS minute_start"),
            expr("max_by(reports, start) AS report_count"),
            expr("sum(reports) - max_by(reports, start) AS previous_count"),
        )
        .filter(col("minute_start") == add_seconds("window.end", -MINUTE))
        .filter(
            f"report_count >= {min_reports} AND {history_minutes} * report_count >= {factor} * previous_count"
        )
        .select("minute_start", "lat_idx", "lon_idx", "report_count", "previous_count")
    )
