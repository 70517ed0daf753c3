"""Score rides for route, duration and fare anomalies, and flag outliers for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from curbflow.functions.geo import metres_between, no_signal_sql
from curbflow.functions.money import dollars_or_zero, decimal_sum
from curbflow.models.regression import fit_robust_regression
from curbflow.operators.tracks import (
    MAX_GAP_SECONDS,
    MAX_PLAUSIBLE_SPEED,
    Tracks,
    track_endpoint_sql,
)
from curbflow.storage import checkpointed

# Metrics are compared on a log scale. The offsets stop noise from turning very short rides into outliers.
_LOG_FEATURES = {
    "log_direct": "ln(direct_metres + 200)",
    "log_path": "ln(path_metres + 200)",
    "log_metered": "ln(metered_metres + 200)",
    "log_seconds": "ln(metered_seconds + 30)",
    "log_dollars": "ln(greatest(metered_dollars, 0) + 1)",
}

# z-score column -> (label, features, reason for a positive residual, reason for a negative residual).
_REGRESSION_SPECS = {
    "route_z": ("log_path", ["log_direct"], "detour", "broken_track"),
    "duration_z": ("log_seconds", ["log_metered"], "too_slow", "too_fast"),
    "dollars_z": (
        "log_dollars",
        ["log_metered", "log_seconds"],
        "overcharged",
        "undercharged",
    ),
}

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826

# Lower bound on the median error, which keeps scores finite when variance is near zero.
_MIN_ERROR = 0.01

REVIEW_THRESHOLD = 5.0


def compute_ride_metrics(reports: DataFrame) -> DataFrame:
    """Compute each ride's direct and path distances, and the distance, duration and fare of its metered legs.

    A leg is *metered* if it has a short time gap and a plausible speed. Excluding the base fare, reporting gaps
    and duplicates keeps rides comparable regardless of how many reports were lost or resent.
    """
    tracks = Tracks.of(
        reports.filter(f"NOT {no_signal_sql('latitude', 'longitude')}"),
        carrying=["meter_increment"],
    )
    is_plausible = f"metres / seconds <= {MAX_PLAUSIBLE_SPEED}"
    return (
        tracks.legs()
        .withColumn("metered", expr(f"{is_plausible} AND seconds <= {MAX_GAP_SECONDS}"))
        .groupBy("ride_id")
        .agg(
            metres_between(
                track_endpoint_sql("min_by"), track_endpoint_sql("max_by")
            ).alias("direct_metres"),
            expr(f"sum(if({is_plausible}, metres, 0)) AS path_metres"),
            expr("sum(if(metered, metres, 0)) AS metered_metres"),
            expr("sum(if(metered, seconds, 0)) AS metered_seconds"),
            dollars_or_zero(decimal_sum(where="metered")).alias("metered_dollars"),
        )
    )


def score_ride_anomalies(
    metrics: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Add a robust z-score per regression to the output of `compute_ride_metrics`.

    `score` is the largest absolute z-score. `reason` is the matching anomaly type, or null below
    `review_threshold`. Rides without a metered leg cannot be evaluated and score 0.
    """
    rides = scored = checkpointed(
        metrics.withColumns({name: expr(sql) for name, sql in _LOG_FEATURES.items()})
    )
    for name, (label, features, *_) in _REGRESSION_SPECS.items():
        fit = fit_robust_regression(
            rides.filter("metered_seconds > 0"), features, label
        )
        if fit is None:
            scored = scored.withColumn(name, lit(0.0))
        else:
            robust_stddev = _MAD_SCALE_FACTOR * max(fit.median_error, _MIN_ERROR)
            residual = expr(f"if(metered_seconds > 0, {label} - expected_{label}, 0)")
            scored = fit.model.transform(scored).withColumn(
                name, residual / robust_stddev
            )
    score_structs = ", ".join(
        f"struct(abs({name}) AS score, if({name} > 0, '{high_reason}', '{low_reason}') AS reason)"
        for name, (_, _, high_reason, low_reason) in _REGRESSION_SPECS.items()
    )
    reason_sql = f"if(worst.score >= {review_threshold}, worst.reason, NULL) AS reason"
    with_max_score = scored.withColumn("worst", expr(f"greatest({score_structs})"))
    return with_max_score.selectExpr(
        *metrics.columns, *_REGRESSION_SPECS, "worst.score", reason_sql
    )
