"""Approximate aggregations using mergeable sketches whose size does not grow with the number of rides."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from curbflow.functions import grid
from curbflow.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    millis_between,
    time_window,
    window_bounds,
)
from curbflow.functions.grid import CELL_SIZE
from curbflow.functions.money import dollars_or_zero, decimal_sum
from curbflow.operators.dollars import ARRIVAL_SLIDE_SECONDS, WINDOW_SECONDS, pane
from curbflow.operators.parsing import filter_with_ride_id

# 2**13 HyperLogLog registers: at most 8 KB, for a standard error of 1.1%.
REGISTER_BITS = 13

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5_000


def ride_sketch() -> Column:
    """Aggregate ride ids into the HyperLogLog sketch `rides`. Ids are hashed first because it ignores empty strings."""
    return expr(
        f"hll_sketch_agg(if(ride_id IS NULL, NULL, xxhash64(ride_id)), {REGISTER_BITS}) AS rides"
    )


def build_cell_ride_sketches(
    reports: DataFrame, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the report count and a sketch of the ride ids per cell and arrival minute."""
    return (
        filter_with_ride_id(reports)
        .filter(grid.is_valid_position())
        .groupBy(
            floor_time("arrival_ts", MINUTE).alias("period_start"),
            *grid.cell_of(cell_size),
        )
        .agg(count("*").alias("report_count"), ride_sketch())
    )


def estimate_rides_per_cell(minute_sketches: DataFrame) -> DataFrame:
    """Estimate distinct rides per cell at minute and hour grain, using only the output of `build_cell_ride_sketches`."""
    hour_sketches = minute_sketches.groupBy(
        floor_time("period_start", HOUR).alias("period_start"), "lat_idx", "lon_idx"
    ).agg(
        F.sum("report_count").alias("report_count"),
        hll_union_agg("rides").alias("rides"),
    )
    combined = minute_sketches.withColumn("grain", lit("minute")).unionByName(
        hour_sketches.withColumn("grain", lit("hour"))
    )
    return combined.selectExpr(
        "grain",
        "period_start",
        "lat_idx",
        "lon_idx",
        "report_count",
        "hll_sketch_estimate(rides) AS ride_estimate",
    )


def estimate_active_rides(
    reports: DataFrame, window: int = WINDOW_SECONDS, slide: int = ARRIVAL_SLIDE_SECONDS
) -> DataFrame:
    """Sum dollars and estimate distinct rides per sliding arrival-time window. Supports batch and streaming input."""
    return (
        reports.groupBy(pane("arrival_ts", window, slide))
        .agg(
            count("ride_id").alias("reports"),
            decimal_sum(where="ride_id IS NOT NULL").alias("amount"),
            ride_sketch(),
        )
        .filter("reports > 0")
        .groupBy(time_window("pane", window, slide))
        .agg(
            dollars_or_zero(F.sum("amount")).alias("dollar_per_minute"),
            hll_sketch_estimate(hll_union_agg("rides")).alias("ride_estimate"),
        )
        .select(*window_bounds(), "dollar_per_minute", "ride_estimate")
    )


def estimate_delay_quantiles(reports: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 of report delay per arrival minute."""
    return (
        reports.filter("event_ts IS NOT NULL")
        .withColumn("delay", millis_between("event_ts", "arrival_ts"))
        .groupBy(floor_time("arrival_ts", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("report_count"),
            F.min("delay").alias("min_ms"),
            percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
            F.max("delay").alias("max_ms"),
        )
        .selectExpr(
            "minute_start",
            "report_count",
            "min_ms",
            "at[0] AS p50_ms",
            "at[1] AS p90_ms",
            "at[2] AS p99_ms",
            "max_ms",
        )
    )


def find_frequent_ride_ids(
    reports: DataFrame, share: float = 0.01, slot_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find the heavy hitters per arrival-time slot: all ride ids with at least `share` of its reports, none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is sized to keep the
    error below `share / 4`, so a threshold of `0.75 * share` separates the two groups.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    return (
        filter_with_ride_id(reports)
        .groupBy(floor_time("arrival_ts", slot_seconds).alias("slot_start"))
        .agg(
            count("*").alias("slot_count"),
            expr(f"approx_top_k(ride_id, {top_k}, {max_items_tracked}) AS top"),
        )
        .selectExpr(
            "slot_start", "inline(top) AS (ride_id, count_estimate)", "slot_count"
        )
        .filter(col("count_estimate") >= 0.75 * share * col("slot_count"))
    )
