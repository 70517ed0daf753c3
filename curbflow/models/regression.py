"""Linear regression that is robust to outliers in timestamps, positions and meter readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

# The initial fit excludes rows above this quantile in any column.
_TRIM_QUANTILE = 0.95

# The final fit uses rows whose absolute residual from the initial fit is at most this multiple of the median.
_INLIER_ERROR_FACTOR = 4

_QUANTILE_ERROR = 0.001

# A small L2 penalty keeps the equations solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class RobustFit:
    """A fitted model that adds `expected_<label>`, the label's median, and the initial fit's median absolute error."""

    model: PipelineModel
    median: float
    median_error: float


def fit_robust_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> RobustFit | None:
    """Fit trimmed least squares in a fixed number of passes. Return None for empty input.

    `df` is scanned several times, so it should be materialised or cached.
    """
    columns = [label, *features]
    quantiles = df.approxQuantile(columns, [0.5, _TRIM_QUANTILE], _QUANTILE_ERROR)
    if not quantiles[0]:
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol=f"features_{label}")
    regression = LinearRegression(
        featuresCol=f"features_{label}",
        labelCol=label,
        predictionCol=f"expected_{label}",
        regParam=_RIDGE_PENALTY,
    )
    training = assembler.transform(df)
    trim_filter = " AND ".join(
        f"{column} <= {limit!r}D" for column, (_, limit) in zip(columns, quantiles)
    )
    predictions = regression.fit(training.filter(trim_filter)).transform(training)
    residuals = predictions.withColumn(
        "error", expr(f"abs({label} - expected_{label})")
    ).drop(f"expected_{label}")
    [median_error] = residuals.approxQuantile("error", [0.5], _QUANTILE_ERROR)
    final_model = regression.fit(
        residuals.filter(col("error") <= _INLIER_ERROR_FACTOR * median_error)
    )
    return RobustFit(
        PipelineModel([assembler, final_model]), quantiles[0][0], median_error
    )
