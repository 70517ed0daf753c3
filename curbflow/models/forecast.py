"""Forecast each grid cell's report count for the next minute from its recent counts.

The forecast adjusts the last minute's count towards the cell's moving averages using learned weights. Small
differences between them are noise and should be smoothed out. Larger ones are real level shifts, such as a crowd
arriving or leaving, so differences are clipped to the noise bound in both training and inference. This keeps the
forecast valid for any fleet size.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, greatest, least, sqrt

from curbflow.functions.clock import MINUTE
from curbflow.operators.heatmap import count_reports_by_cell_minute
from curbflow.storage import checkpointed

HOLDOUT_MINUTES = 15

# Window lengths for the moving averages of each cell's reports per minute.
LOOKBACK_MINUTES = (2, 5, 15)

# Approximate noise bound for a count of n, as a multiple of sqrt(n). It is wider than for independent
# reports because a ride sends several reports in each cell.
NOISE_WIDTH = 8

_CELL_MINUTE_KEYS = ["lat_idx", "lon_idx", "minute"]


def build_cell_history(counts: DataFrame, first_minute: int) -> DataFrame:
    """Compute `report_count`, `last_count` and trailing moving averages per cell and epoch `minute`.

    Each row from `count_reports_by_cell_minute` is exploded into every minute whose lookback covers it, including
    the minute after the data ends. Cells with no reports in that range get no row. Averaging windows are truncated
    at the feed's `first_minute`.
    """
    moving_averages = [
        expr(
            f"""sum(if(ago >= 1 AND ago <= {minutes}, report_count, 0))
                / least({minutes}, greatest(minute - {first_minute}, 1)) AS mean_{minutes}"""
        )
        for minutes in LOOKBACK_MINUTES
    ]
    return (
        counts.withColumn("ago", expr(f"explode(sequence(0, {max(LOOKBACK_MINUTES)}))"))
        .withColumn("minute", expr(f"unix_seconds(minute_start) div {MINUTE} + ago"))
        .groupBy(*_CELL_MINUTE_KEYS)
        .agg(
            expr("sum(if(ago = 0, report_count, 0)) AS report_count"),
            expr("sum(if(ago = 1, report_count, 0)) AS last_count"),
            *moving_averages,
        )
    )


def train_forecast(history: DataFrame) -> LinearRegressionModel | None:
    """Fit a model of the minute-over-minute change on `build_cell_history` rows. Return None for empty input."""
    if history.isEmpty():
        return None
    training = history.select(
        _feature_vector().alias("features"),
        _clipped_count_delta("report_count").alias("label"),
    )
    return LinearRegression(fitIntercept=False, predictionCol="change").fit(training)


def with_forecast(history: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add `predicted_count` to `build_cell_history` rows, falling back to `last_count` if there is no model."""
    if model is None:
        return history.withColumn("predicted_count", col("last_count").cast("double"))
    predictions = model.transform(history.withColumn("features", _feature_vector()))
    return predictions.selectExpr(
        *history.columns, "greatest(last_count + change, 0D) AS predicted_count"
    )


def backtest_forecast(
    reports: DataFrame, held_out_minutes: int = HOLDOUT_MINUTES
) -> DataFrame:
    """Hold out the last complete minutes, train on the rest, and forecast the holdout for all cells in training."""
    first_minute, end_minute = reports.selectExpr(
        *(
            f"coalesce(floor(unix_seconds({agg_func}(arrival_ts)) / {MINUTE}), 0)"
            for agg_func in ("min", "max")
        )
    ).first()
    cutoff = end_minute - held_out_minutes
    history = checkpointed(
        build_cell_history(count_reports_by_cell_minute(reports), first_minute)
    )
    training = history.filter(f"minute < {cutoff}")
    holdout = (
        training.select("lat_idx", "lon_idx")
        .distinct()
        .withColumn("minute", expr(f"explode(sequence({cutoff}L, {end_minute - 1}L))"))
        .join(history, _CELL_MINUTE_KEYS, "left")
        .fillna(0)
    )
    return with_forecast(
        holdout, train_forecast(training.filter(f"minute > {first_minute}"))
    ).selectExpr(
        f"timestamp_seconds(minute * {MINUTE}) AS minute_start",
        "lat_idx",
        "lon_idx",
        "report_count",
        "predicted_count",
    )


def _feature_vector() -> Column:
    return array_to_vector(
        array([_clipped_count_delta(f"mean_{minutes}") for minutes in LOOKBACK_MINUTES])
    )


def _clipped_count_delta(count_col: str) -> Column:
    """Return `count_col` minus `last_count`, clipped to the noise bound."""
    noise_bound = NOISE_WIDTH * sqrt(col("last_count") + 1)
    return greatest(
        -noise_bound, least(noise_bound, col(count_col) - col("last_count"))
    )
