"""Estimate a trip's fare or duration at pickup time from its pickup and dropoff coordinates."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_micros

from curbflow.functions.clock import MICROS_PER_SECOND, MINUTE, micros_between
from curbflow.functions.geo import distance_metres_sql, no_signal_sql
from curbflow.functions.money import finite_or_null
from curbflow.models.regression import fit_robust_regression
from curbflow.operators.sessions import latest_arrival
from curbflow.operators.trips import build_trips
from curbflow.storage import checkpointed, publishing

HOLDOUT_SECONDS = 15 * MINUTE

# Straight-line distance, plus its north and east components to capture Manhattan distance on a street grid.
_DISTANCE_FEATURES = {
    "direct_metres": distance_metres_sql(
        "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"
    ),
    "north_metres": distance_metres_sql(
        "pickup_lat", "pickup_lon", "dropoff_lat", "pickup_lon"
    ),
    "east_metres": distance_metres_sql(
        "pickup_lat", "pickup_lon", "pickup_lat", "dropoff_lon"
    ),
}
_MISSING_POSITION_SQL = f"{no_signal_sql('pickup_lat', 'pickup_lon')} OR {no_signal_sql('dropoff_lat', 'dropoff_lon')}"


def train_quotes(training: DataFrame, label: str) -> PipelineModel | None:
    """Fit a pipeline that adds `quote`, an estimate of `label`, to rows with pickup and dropoff coordinates.

    It uses only built-in Spark stages, so `PipelineModel.load` works without this package. Trips with no GPS
    signal at pickup or dropoff fall back to the median. Returns None if the training set is empty.
    """
    distances_sql = ", ".join(
        f"{sql} AS {name}" for name, sql in _DISTANCE_FEATURES.items()
    )
    feature_stage = SQLTransformer(statement=f"SELECT *, {distances_sql} FROM __THIS__")
    fit = fit_robust_regression(
        feature_stage.transform(training), list(_DISTANCE_FEATURES), label
    )
    if fit is None:
        return None
    quote_sql = f"if({_MISSING_POSITION_SQL}, {fit.median!r}D, expected_{label})"
    quote_stage = SQLTransformer(
        statement=f"SELECT *, greatest({quote_sql}, 0D) AS quote FROM __THIS__"
    )
    return PipelineModel([feature_stage, *fit.model.stages, quote_stage])


def backtest_quotes(
    reports: DataFrame,
    label: str,
    model_path: str,
    held_out_seconds: int = HOLDOUT_SECONDS,
) -> DataFrame:
    """Train on the earlier trips, save the model, and return the latest trips with their `quote`.

    `label` is `fare` or `duration_s`. A trip is held out if its dropoff arrived in the last `held_out_seconds`.
    """
    cutoff = unix_micros(latest_arrival(reports)) - held_out_seconds * MICROS_PER_SECOND
    labelled_trips = checkpointed(
        build_trips(reports)
        .withColumn(
            "duration_s", micros_between("pickup_ts", "dropoff_ts") / MICROS_PER_SECOND
        )
        .filter(finite_or_null(label).isNotNull())
        .withColumn("held_out", unix_micros("completed_at") > cutoff)
    )
    model = train_quotes(labelled_trips.filter("NOT held_out"), label)
    if model is None:
        return labelled_trips.withColumn("quote", lit(None).cast("double"))
    with publishing(reports.sparkSession, model_path) as staging_path:
        model.save(staging_path)
    return model.transform(labelled_trips.filter("held_out"))
