"""CLI command handlers. Each runs one job and returns its result or summary as a DataFrame."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from farehouse.catalog import get_all_queries
from farehouse.files.batch_log import BatchLog
from farehouse.plans import bronze, corrections, gold, silver
from farehouse.plans.refresh import refresh as refresh_layers
from farehouse.pricing import lookup, promotion, scoring, training
from farehouse.pricing.classifiers import (
    GradientBoostingLearner,
    RandomForestLearner,
    LogisticRegressionLearner,
)
from farehouse.pricing.model import PRODUCTION
from farehouse.pricing.store import ModelStore
from farehouse.schemas import FEED_SCHEMA, HISTORY_SCHEMA, REQUEST_SCHEMA
from farehouse.sources.inputs import scan_path
from farehouse.sources.landing import LandingFolder
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import answers, feed, layers
from farehouse.streaming.job import StreamJob
from farehouse.streaming.replay import read_parquet_stream

CLASSIFIERS = {
    "logistic": LogisticRegressionLearner,
    "forest": RandomForestLearner,
    "boosted": GradientBoostingLearner,
}
STREAMS = (
    "bronze",
    "silver",
    "hourly",
    "vendor-totals",
    "zone-demand",
    "feed-health",
    "answers",
)

SCORED_TRIPS = "scored_trips"
ANSWERED_REQUESTS = "answered_requests"


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild bronze, silver and gold from a table of raw trips."""
    return refresh_layers(
        _warehouse(spark, options),
        options.source,
        options.layers,
        source_format=options.source_format,
        row_limit=options.row_limit,
        max_files=options.max_files,
    )


def ingest_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite bronze with the CSV files in a landing folder."""
    warehouse = _warehouse(spark, options)
    landing = LandingFolder(spark, options.input)
    bronze.ingest_files(
        warehouse, landing, row_limit=options.row_limit, max_files=options.max_files
    )
    return warehouse.summary(
        [bronze.BRONZE, bronze.DELIVERED_FILES, bronze.MALFORMED_LINES]
    )


def quarantine(spark: SparkSession, options: Namespace) -> DataFrame:
    """Quarantine bronze rows that fail silver validation, recording the failed rules."""
    warehouse = _warehouse(spark, options)
    silver.build_quarantine(warehouse)
    return warehouse.summary([silver.QUARANTINE])


def publish_lookup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the recommended fare lookup table."""
    warehouse = _warehouse(spark, options)
    lookup.publish_lookup(warehouse)
    return warehouse.summary([lookup.LOOKUP_TABLE])


def apply_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge new and corrected trips into all six gold tables."""
    warehouse = _warehouse(spark, options)
    corrections.apply_feed(warehouse, scan_path(spark, options.input))
    return gold.summarize_gold_tables(warehouse)


def show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Print the first rows of a warehouse table."""
    df = _warehouse(spark, options).read(options.table)
    sort_keys = [key.partition(":") for key in options.order_by]
    sort_cols = [
        desc(name) if direction == "desc" else asc(name)
        for name, _, direction in sort_keys
    ]
    return df.orderBy(*sort_cols) if sort_cols else df


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a fare-band model on silver trips and save it as a new version."""
    store = ModelStore(spark, options.models)
    trips = _warehouse(spark, options).read(silver.SILVER)
    run = training.train(
        trips,
        CLASSIFIERS[options.learner](),
        test_share=options.test_share,
        sample_fraction=options.sample,
        seed=options.seed,
    ).saved_in(store, PRODUCTION if options.promote == "always" else None)
    if options.promote == "if-better":
        return promotion.promote_if_better(store, run)
    return store.overview()


def models(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the saved model versions with their aliases and metrics."""
    return ModelStore(spark, options.models).overview()


def promote(spark: SparkSession, options: Namespace) -> DataFrame:
    """Assign an alias to a saved model version; specify an earlier version to roll back."""
    store = ModelStore(spark, options.models)
    store.set_alias(options.version, options.alias)
    return store.overview()


def score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Predict the fare band of every silver trip and save the results."""
    warehouse = _warehouse(spark, options)
    model = ModelStore(spark, options.models).load(options.alias)
    scored_df = scoring.score_trips(
        warehouse.read(silver.SILVER), model, "trip_id", "pickup_datetime"
    )
    warehouse.replace_rows(SCORED_TRIPS, scored_df)
    return warehouse.read(SCORED_TRIPS)


def answer(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score every JSON request in a log and save the responses."""
    warehouse = _warehouse(spark, options)
    model = ModelStore(spark, options.models).load(options.alias)
    requests = scan_path(spark, options.input)
    warehouse.replace_rows(ANSWERED_REQUESTS, scoring.answer_requests(requests, model))
    return warehouse.read(ANSWERED_REQUESTS)


def stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally process the files added to a folder since the job last ran."""
    job = _build_stream_job(_warehouse(spark, options), options)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
        return job.read()
    return job.catch_up()


def stream_layers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stream new CSV files from a landing folder through bronze and silver into gold."""
    warehouse = _warehouse(spark, options)
    layers.run_landing_to_gold(
        warehouse, LandingFolder(spark, options.input), options.every
    )
    if options.every:
        spark.streams.awaitAnyTermination()
    return gold.summarize_gold_tables(warehouse)


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a data folder without accessing a warehouse."""
    result_df = get_all_queries()[options.query](spark, options.data)
    if not options.output:
        return result_df
    result_df.write.parquet(options.output)
    return scan_path(spark, options.output)


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.schema)


def _build_stream_job(warehouse: Warehouse, options: Namespace) -> StreamJob:
    spark = warehouse.spark
    input_dir = options.input
    retention = options.remember
    if options.job == "bronze":
        return layers.create_bronze_job(warehouse, LandingFolder(spark, input_dir))
    if options.job == "silver" and BatchLog.has_begun(warehouse.storage, input_dir):
        return layers.create_bronze_to_silver_job(warehouse, input_dir)
    if options.job == "silver":
        return layers.silver_job(
            warehouse, read_parquet_stream(spark, input_dir, HISTORY_SCHEMA)
        )
    if options.job == "hourly":
        return layers.hourly_job(
            warehouse, read_parquet_stream(spark, input_dir, HISTORY_SCHEMA)
        )
    if options.job == "answers":
        if not options.model_from:
            raise ValueError("the answers job needs --model-from")
        model = ModelStore(spark, options.model_from).load(options.alias)
        requests = read_parquet_stream(spark, input_dir, REQUEST_SCHEMA)
        return answers.answers_job(warehouse, requests, model, remember=retention)
    reports = read_parquet_stream(spark, input_dir, FEED_SCHEMA)
    if options.job == "zone-demand":
        return feed.zone_demand_job(warehouse, reports, remember=retention)
    if options.job == "feed-health":
        return feed.feed_health_job(warehouse, reports, remember=retention)
    return feed.vendor_totals_job(warehouse, reports)
