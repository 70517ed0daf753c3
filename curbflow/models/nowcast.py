"""Predict an event-time window's final revenue at window end, before late reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros, when

from curbflow.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    floor_time,
    time_window,
    window_bounds,
)
from curbflow.functions.money import dollars_or_zero, decimal_sum
from curbflow.operators.dollars import EVENT_SLIDE_SECONDS, WINDOW_SECONDS
from curbflow.operators.sessions import latest_arrival
from curbflow.storage import checkpointed

SETTLING_SECONDS = 5 * MINUTE
HISTORY_SECONDS = 20 * MINUTE
HOLDOUT_SECONDS = 15 * MINUTE


def nowcast(
    reports: DataFrame,
    *,
    window: int = WINDOW_SECONDS,
    slide: int = EVENT_SLIDE_SECONDS,
    settling_seconds: int = SETTLING_SECONDS,
    history_seconds: int = HISTORY_SECONDS,
) -> DataFrame:
    """Return each window's revenue observed at window end, its final revenue, and the predicted final revenue.

    A window's growth factor measures how much its total grew in the `settling_seconds` after it ended. Each
    prediction applies the median factor of the windows that settled in the preceding `history_seconds`, so it uses
    only reports that had arrived by then. The median keeps one stalled gateway from skewing later estimates.
    """
    if window % slide or settling_seconds % slide:
        raise ValueError(
            f"the slide of {slide} s must divide the window and the settling time"
        )
    within_settling_time = col("arrived") < add_seconds("window_end", settling_seconds)
    window_totals = checkpointed(
        reports.groupBy(
            floor_time("event_ts", slide).alias("earned"),
            floor_time("arrival_ts", slide).alias("arrived"),
        )
        .agg(decimal_sum().alias("amount"))
        .filter("amount IS NOT NULL")
        .select(time_window("earned", window, slide), "arrived", "amount")
        .select(*window_bounds(), "arrived", "amount")
        .groupBy("window_start", "window_end")
        .agg(
            dollars_or_zero(expr("sum(if(arrived < window_end, amount, NULL))")).alias(
                "seen_dollars"
            ),
            dollars_or_zero(F.sum(when(within_settling_time, col("amount")))).alias(
                "settled_dollars"
            ),
            dollars_or_zero(F.sum("amount")).alias("final_dollars"),
        )
    )
    growth_factors = (
        window_totals.filter("seen_dollars > 0")
        .withColumn(
            "later",
            expr(
                f"explode(sequence({settling_seconds}, {settling_seconds + history_seconds}, {slide}))"
            ),
        )
        .groupBy(
            expr("timestamp_seconds(unix_seconds(window_end) + later) AS window_end")
        )
        .agg(expr("median(settled_dollars / seen_dollars) AS growth"))
    )
    return window_totals.join(growth_factors, "window_end", "left").selectExpr(
        "window_start",
        "window_end",
        "seen_dollars",
        "final_dollars",
        "seen_dollars * coalesce(growth, 1) AS predicted_dollars",
    )


def backtest_nowcast(
    reports: DataFrame, held_out_seconds: int = HOLDOUT_SECONDS
) -> DataFrame:
    """Return `nowcast` results for the latest settled windows, whose final revenue serves as ground truth."""
    age = (
        unix_micros(latest_arrival(reports)) - unix_micros("window_end")
    ) / MICROS_PER_SECOND
    return nowcast(reports).filter(
        (age >= SETTLING_SECONDS) & (age < SETTLING_SECONDS + held_out_seconds)
    )
