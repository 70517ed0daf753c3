"""Predict whether an expired session will resume, to distinguish signal loss from a completed ride."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit, row_number, unix_micros

from curbflow.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
)
from curbflow.operators.rides import filter_ride_events
from curbflow.operators.sessions import (
    TIMEOUT_SECONDS,
    latest_arrival,
    spans,
    with_sessions,
)
from curbflow.storage import checkpointed

RESUME_SECONDS = 5 * MINUTE
HOLDOUT_SECONDS = 15 * MINUTE

_FEATURES = (
    "double(saw_dropoff)",
    "double(dropped_off)",
    "double(saw_pickup)",
    "ln(reports)",
    "ln(session_no)",
)


def build_labelled_sessions(
    reports: DataFrame, timeout: int = TIMEOUT_SECONDS, horizon: int = RESUME_SECONDS
) -> DataFrame:
    """Return each session's `features` as of its last arrival, and whether it `resumed` within `horizon` seconds."""
    status_flags = [
        expr(f"any(lower(trim(ride_status)) <=> '{status}') AS saw_{status}")
        for status in ("pickup", "dropoff")
    ]
    time_bucket = floor_time("arrival_ts", timeout)
    ride_spans = spans(
        filter_ride_events(reports),
        time_bucket,
        count("*").alias("reports"),
        *status_flags,
    )
    ride_window = Window.partitionBy("ride_id").orderBy("opened_at")
    return (
        with_sessions(ride_spans, timeout)
        .groupBy("ride_id", "opened_at")
        .agg(
            expr("max(last_arrival) AS last_arrival_ts"),
            expr("sum(reports) AS reports"),
            expr("any(saw_pickup) AS saw_pickup"),
            expr("any(saw_dropoff) AS saw_dropoff"),
        )
        .withColumns(
            {
                "session_no": row_number().over(ride_window),
                "dropped_off": F.max("saw_dropoff").over(ride_window),
                "reopened_at": lead("opened_at").over(ride_window),
            }
        )
        .select(
            col("ride_id").alias("session_id"),
            "last_arrival_ts",
            (
                micros_between("last_arrival_ts", "reopened_at")
                <= horizon * MICROS_PER_SECOND
            )
            .eqNullSafe(True)
            .alias("resumed"),
            array_to_vector(expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        )
    )


def train_resumption(sessions: DataFrame) -> LogisticRegressionModel | None:
    """Fit a `resumed` classifier on `build_labelled_sessions` rows with known outcomes. Return None for empty input."""
    if sessions.isEmpty():
        return None
    training = sessions.withColumn("label", col("resumed").cast("double"))
    return LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(training)


def with_resume_probability(
    sessions: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add the `probability` of resuming to `build_labelled_sessions` rows, defaulting to 0.5 if there is no model."""
    if model is None:
        return sessions.withColumn("probability", lit(0.5))
    probability = vector_to_array(col("probability"))[1]
    return model.transform(sessions).select(
        *sessions.columns, probability.alias("probability")
    )


def backtest_resumption(
    reports: DataFrame, held_out_seconds: int = HOLDOUT_SECONDS
) -> DataFrame:
    """Train on earlier sessions, then predict the resume `probability` of the latest sessions with known outcomes."""
    age = (
        unix_micros(latest_arrival(reports)) - unix_micros("last_arrival_ts")
    ) / MICROS_PER_SECOND
    sessions = checkpointed(
        build_labelled_sessions(reports).withColumn("known_for", age - RESUME_SECONDS)
    )
    model = train_resumption(sessions.filter(f"known_for >= {held_out_seconds}"))
    holdout = sessions.filter(f"known_for >= 0 AND known_for < {held_out_seconds}")
    return with_resume_probability(holdout, model).select(
        "session_id", "last_arrival_ts", "resumed", "probability"
    )
