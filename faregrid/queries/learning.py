"""Model-backed queries over clean and merged trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.models import learn, scores
from faregrid.operators import quality
from faregrid.operators.reports import in_service_area
from faregrid.queries.merging import merged_trips
from faregrid.sources.tables import read_fares, read_trips
from faregrid.sources.workspace import new_run_dir


def fare_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares of months 11 and 12 predicted by a model trained on months 1 to 10."""
    return learn.fare_regression(merged_trips(spark, tables_dir))


def tip_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip probability of card fares of months 11 and 12."""
    return learn.tip_classifier(read_fares(spark, tables_dir))


def duration_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durations of clean trips of months 11 and 12 predicted from distance, position and time."""
    return learn.trip_duration_model(quality.clean_trips(read_trips(spark, tables_dir)))


def pickup_zone_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means demand zones of clean pickups: centre and trip count per zone."""
    zones, _ = learn.pickup_zones(quality.clean_trips(read_trips(spark, tables_dir)), in_service_area())
    return zones


def fare_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merged trip with its expected fare among similar trips and its anomaly score."""
    return scores.fare_anomaly_scores(merged_trips(spark, tables_dir), new_run_dir(spark, "anomaly"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per day and pickup slot forecast for the week after the data."""
    return scores.slot_demand_forecast(quality.clean_trips(read_trips(spark, tables_dir)))
