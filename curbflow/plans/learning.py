"""Plans that train models on the stored reports. Predictive models are backtested on the latest reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.models import (
    anomalies,
    corridors,
    forecast,
    nowcast,
    quotes,
    resumption,
    stands,
)
from curbflow.operators import trips
from curbflow.sources.tables import read_reports
from curbflow.storage import new_scratch_path


def fare_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model that predicts the fare from pickup and destination, and score the latest trips."""
    model_path = f"{output or new_scratch_path(spark)}/fare_model"
    predictions = quotes.backtest_quotes(
        read_reports(spark, data_dir), "fare", model_path
    )
    return predictions.selectExpr("ride_id", "fare", "quote AS predicted_fare")


def trip_duration_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model that predicts trip duration at pickup, and score the latest trips."""
    model_path = f"{output or new_scratch_path(spark)}/duration_model"
    predictions = quotes.backtest_quotes(
        read_reports(spark, data_dir), "duration_s", model_path
    )
    return predictions.selectExpr("ride_id", "duration_s", "quote AS predicted_s")


def pickup_stand_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find twelve taxi stand locations that minimize the distance to pickup points."""
    return stands.find_stand_centres(
        trips.get_pickup_points(read_reports(spark, data_dir))
    )


def cell_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each of the last fifteen minutes of the heatmap from the preceding minutes."""
    return forecast.backtest_forecast(read_reports(spark, data_dir))


def dollar_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final revenue of recent event-time windows from the reports received before each window ended."""
    return nowcast.backtest_nowcast(read_reports(spark, data_dir))


def session_resume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recently expired session resumes after a temporary signal loss."""
    return resumption.backtest_resumption(read_reports(spark, data_dir))


def unusual_ride_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ride for route, duration and fare anomalies, to detect detours and meter tampering."""
    return anomalies.score_ride_anomalies(
        anomalies.compute_ride_metrics(read_reports(spark, data_dir))
    )


def common_route_groups(
    spark: SparkSession, data_dir: str, groups: int = corridors.NUM_CLUSTERS
) -> DataFrame:
    """Cluster rides by the shape of their full route, and return them with each cluster's corridor."""
    return corridors.cluster_routes(
        corridors.compute_route_shapes(read_reports(spark, data_dir)), groups
    )
