"""Run each streaming job as a query by replaying a stored table through it in micro-batches."""

import math
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, percentile_approx, unix_timestamp

from farehouse.files.scratch import create_scratch_dir
from farehouse.operators.frames import union_all
from farehouse.plans.bronze import BRONZE
from farehouse.plans.gold import union_gold_tables
from farehouse.plans.silver import SILVER
from farehouse.pricing.model import PRODUCTION, load_model_by_alias
from farehouse.schemas import LINEAGE_COLUMNS
from farehouse.sources.inputs import get_input_path, read_input
from farehouse.sources.landing import LandingFolder
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import answers, feed, layers
from farehouse.streaming.replay import REPLAY_BATCHES, replay


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze from archived files landed in batches, restarting the stream for each batch."""
    landing = LandingFolder(
        spark, create_scratch_dir(spark, "landing"), escaped_names=True
    )
    job = layers.create_bronze_job(Warehouse.scratch(spark), landing)
    for file_batch in _split_by_delivery_order(
        read_input(spark, data_dir, "trip_files")
    ):
        landing.unpack(file_batch)
        job.catch_up()
    return job.read()


def stream_landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files in batches and return the gold tables plus bronze and silver row counts."""
    landing = LandingFolder(
        spark, create_scratch_dir(spark, "landing"), escaped_names=True
    )
    warehouse = Warehouse.scratch(spark)
    for file_batch in _split_by_delivery_order(
        read_input(spark, data_dir, "trip_files")
    ):
        landing.unpack(file_batch)
        layers.run_landing_to_gold(warehouse, landing)
    tables = {
        job.table: job.read()
        for job in chain(*layers.create_layer_jobs(warehouse, landing))
    }
    row_counts = union_all(
        tables[name].agg(lit(name).alias("table_name"), count("*").alias("trip_count"))
        for name in (BRONZE, SILVER)
    )
    return union_gold_tables(tables.get).unionByName(
        row_counts, allowMissingColumns=True
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table by cleaning and appending trips in micro-batches."""
    trips = _replay_input(spark, data_dir, "trips")
    return (
        layers.silver_job(Warehouse.scratch(spark), trips)
        .catch_up()
        .drop(*LINEAGE_COLUMNS)
    )


def stream_gold_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and revenue per hourly bucket, updating after each micro-batch."""
    trips = _replay_input(spark, data_dir, "trips")
    return layers.hourly_job(Warehouse.scratch(spark), trips).catch_up()


def stream_corrected_vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vendor totals, accounting for duplicate, corrected and voided reports."""
    reports = _replay_input(spark, data_dir, "trip_feed")
    return feed.vendor_totals_job(Warehouse.scratch(spark), reports).catch_up()


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated pickups per zone in one-hour windows that slide every 15 minutes."""
    reports = _replay_input(spark, data_dir, "trip_feed")
    return feed.zone_demand_job(Warehouse.scratch(spark), reports).catch_up()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed duplicates, corrections, invalid reports and delay by hour and vendor."""
    reports = _replay_input(spark, data_dir, "trip_feed")
    return feed.feed_health_job(Warehouse.scratch(spark), reports).catch_up()


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deduplicated requests with the Production model and return one response for each."""
    model = load_model_by_alias(
        read_input(spark, data_dir, "pricing_models"), PRODUCTION
    )
    requests = _replay_input(spark, data_dir, "fare_requests")
    return answers.answers_job(Warehouse.scratch(spark), requests, model).catch_up()


def _replay_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay(spark, get_input_path(data_dir, table))


def _split_by_delivery_order(
    files: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split files into batches of roughly equal count, ordered by delivery time."""
    delivered_at = unix_timestamp("delivered_at")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    split_points = (
        files.agg(percentile_approx(delivered_at, quantiles)).first()[0] or []
    )
    bounds = [-math.inf, *sorted(set(split_points)), math.inf]
    return [
        files.filter((delivered_at > lower) & (delivered_at <= upper))
        for lower, upper in pairwise(bounds)
    ]
