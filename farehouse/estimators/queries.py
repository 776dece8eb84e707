"""Query entry points that run each estimator against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.estimators import (
    anomalies,
    clusters,
    demand_forecast,
    fare_quotes,
    price_response,
)
from farehouse.plans.silver import read_clean_trips
from farehouse.sources.inputs import read_input


def fit_fare_estimator(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on trips before the cutoff and return quoted and actual fares for the holdout trips."""
    return fare_quotes.quote_holdout_trips(
        read_clean_trips(spark, data_dir), cutoff_date
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Return four weeks of forecast and actual pickups per cell, day and time period."""
    return demand_forecast.forecast_demand(read_clean_trips(spark, data_dir), start)


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 pickup cluster centroids, a data-driven alternative to fixed grid zones."""
    return clusters.cluster_pickups(read_clean_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip's deviation from similar trips in fare, speed, detour and surcharges."""
    return anomalies.score_anomalies(read_clean_trips(spark, data_dir))


def recommend_fare_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price elasticity and a revenue-increasing fare change per cell and hour."""
    trials = read_input(spark, data_dir, "price_trials")
    return price_response.recommend_adjustments(
        read_clean_trips(spark, data_dir), trials
    )


def price_trial_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking lift, revenue lift and its standard error per time period and tested price."""
    return price_response.compute_trial_lift(
        read_input(spark, data_dir, "price_trials")
    )
