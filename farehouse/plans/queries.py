"""Query wrappers that run each warehouse job against a data directory.

Each query runs its job in a temporary warehouse and returns the job's output. Single-layer queries
pass the upstream layer as a temporary view to avoid writing a copy of it.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, expr, lit, to_date

from farehouse.files.scratch import materialize, create_scratch_dir
from farehouse.functions.measures import measures
from farehouse.operators.frames import temporary_view, union_all
from farehouse.operators.selection import limit_scan
from farehouse.plans import bronze, corrections, gold, silver
from farehouse.plans.refresh import refresh
from farehouse.plans.silver import read_clean_trips
from farehouse.schemas import FACT_COLUMNS, FACT_PARTITIONS, LINEAGE_COLUMNS
from farehouse.sources.archive import FileArchive
from farehouse.sources.deliveries import build_manifest, read_files_up_to_limit
from farehouse.sources.inputs import get_input_path, read_input
from farehouse.sources.landing import LandingFolder
from farehouse.sources.warehouse import SchemaMismatchError, Warehouse

log = logging.getLogger(__name__)

TRIAL_ROW_LIMIT = 1_000


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw trips into bronze and return them with their ingestion time and source."""
    warehouse = Warehouse.scratch(spark)
    bronze.ingest_table(warehouse, get_input_path(data_dir, "trips"))
    return warehouse.read(bronze.BRONZE)


def bronze_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived CSV files to a landing folder, ingest them and return bronze."""
    landing = LandingFolder(
        spark, create_scratch_dir(spark, "landing"), escaped_names=True
    )
    landing.unpack(read_input(spark, data_dir, "trip_files"))
    warehouse = Warehouse.scratch(spark)
    bronze.ingest_files(warehouse, landing)
    return warehouse.read(bronze.BRONZE)


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source file with its row count and running total, or its read error."""
    return build_manifest(_read_archive(spark, data_dir).read().files())


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines rejected during ingestion, with their source files, for correction."""
    return _read_archive(spark, data_dir).read().malformed_lines()


def read_to_limit(
    spark: SparkSession,
    data_dir: str,
    row_limits: tuple[int, ...] = (bronze.FILE_ROW_LIMIT, TRIAL_ROW_LIMIT),
) -> DataFrame:
    """For each row limit, read whole trip files in path order until the limit is reached."""
    warehouse = Warehouse.scratch(spark)
    archive = _read_archive(spark, data_dir)

    def load_trips(limit: int) -> DataFrame:
        delivery = read_files_up_to_limit(archive, limit)
        bronze.write_file_report(warehouse, delivery)
        limit_col = lit(limit).alias("row_limit")
        return delivery.trips().select(
            limit_col, "file_path", expr("* EXCEPT (file_path)")
        )

    return union_all(map(load_trips, row_limits))


def limit_rows(
    spark: SparkSession,
    data_dir: str,
    row_limits: tuple[int, ...] = (bronze.TABLE_ROW_LIMIT, TRIAL_ROW_LIMIT),
) -> DataFrame:
    """Return the raw trips that would be ingested under each row limit."""
    trips = read_input(spark, data_dir, "trips")
    return union_all(
        limit_scan(trips, limit).select(lit(limit).alias("row_limit"), *trips.columns)
        for limit in row_limits
    )


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver: valid trips with duration, date parts, unit fares and categories."""
    return _load_and_read_silver(spark, data_dir, "trips")


def write_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver from the feed, merging schemas to keep both old and new columns."""
    return _load_and_read_silver(spark, data_dir, "trips", "trip_feed")


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips rejected from silver, each with the rules it failed."""
    warehouse = Warehouse.scratch(spark)
    with temporary_view(read_input(spark, data_dir, "trips"), "bronze") as bronze_table:
        silver.build_quarantine(warehouse, bronze_table)
    return warehouse.read(silver.QUARANTINE)


def gold_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, revenue and median duration per year, month, day of week and hour."""
    return _publish_and_read_table(spark, data_dir, "gold_by_hour")


def gold_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups, mean distance and revenue per 0.01-degree grid cell, busiest first."""
    return _publish_and_read_table(spark, data_dir, gold.ZONE_TABLE).orderBy(
        desc("pickup_count")
    )


def gold_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, distance, fares, passengers, revenue and tips per vendor."""
    return _publish_and_read_table(spark, data_dir, "gold_by_vendor")


def gold_temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and revenue grouped and sorted by month, day of week and time period."""
    patterns = _publish_and_read_table(spark, data_dir, "gold_temporal_patterns")
    return patterns.orderBy("pickup_month", "pickup_dayofweek", "time_period")


def gold_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment count, mean amount, mean tip and revenue per payment type."""
    return _publish_and_read_table(spark, data_dir, "gold_payment_analysis")


def gold_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip fact table for reporting, partitioned by pickup year and month."""
    return _publish_and_read_table(spark, data_dir, gold.FACT_TABLE).select(
        *FACT_COLUMNS
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six gold tables from one silver table and summarize rows, trips and revenue."""
    warehouse = Warehouse.scratch(spark)
    _load_silver(warehouse, read_input(spark, data_dir, "trips"))
    gold.publish(warehouse)
    return gold.summarize_gold_tables(warehouse)


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return row and column counts for bronze, silver and gold tables."""
    return refresh(Warehouse.scratch(spark), get_input_path(data_dir, "trips"))


def overwrite_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fact table's monthly partitions after each of three overwrite attempts.

    The first writes the historical trips. The second uses the feed with an extra column and fails
    schema validation. The third uses the feed with the correct schema and replaces all historical
    partitions.
    """
    warehouse = Warehouse.scratch(spark)
    feed = silver.clean_trips(read_input(spark, data_dir, "trip_feed"))
    batches = (
        gold.select_fact_columns(read_clean_trips(spark, data_dir)),
        feed.select(*FACT_COLUMNS, "revision"),
        gold.select_fact_columns(feed),
    )
    return union_all(
        _try_overwrite_facts(warehouse, df).select(lit(write_no).alias("write_no"), "*")
        for write_no, df in enumerate(batches, start=1)
    )


def upsert_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected trips and return the fact table with ``trip_id``."""
    warehouse = Warehouse.scratch(spark)
    corrections.write_keyed_facts(warehouse, read_clean_trips(spark, data_dir))
    corrections.merge_into_facts(warehouse, read_input(spark, data_dir, "trip_feed"))
    return warehouse.read(corrections.KEYED_FACT_TABLE).select(
        *corrections.KEYED_FACT_COLUMNS
    )


def update_gold_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the zone table and return it with each cell's change in pickup count."""
    history = read_clean_trips(spark, data_dir)
    feed = read_input(spark, data_dir, "trip_feed")
    return corrections.update_zone_table(Warehouse.scratch(spark), history, feed)


def apply_feed_to_gold(
    spark: SparkSession, data_dir: str, second_batch_start: date = date(2025, 2, 1)
) -> DataFrame:
    """Apply the feed in two batches and return the union of all six gold tables."""
    warehouse = Warehouse.scratch(spark)
    feed = read_input(spark, data_dir, "trip_feed")
    is_first_batch = to_date("received_at") < second_batch_start
    with temporary_view(read_clean_trips(spark, data_dir), "silver") as silver_table:
        for batch in (feed.filter(is_first_batch), feed.filter(~is_first_batch)):
            corrections.apply_feed(warehouse, batch, silver_table)
    return gold.union_gold_tables(warehouse.read)


def _read_archive(spark: SparkSession, data_dir: str) -> FileArchive:
    return FileArchive(read_input(spark, data_dir, "trip_files"))


def _load_silver(warehouse: Warehouse, trips: DataFrame) -> None:
    bronze_df = bronze.add_lineage_columns(trips, warehouse.source_name)
    with temporary_view(bronze_df, "bronze") as bronze_table:
        silver.build_silver(warehouse, bronze_table)


def _load_and_read_silver(
    spark: SparkSession, data_dir: str, *sources: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    for source in sources:
        _load_silver(warehouse, read_input(spark, data_dir, source))
    return warehouse.read(silver.SILVER).drop(*LINEAGE_COLUMNS)


def _publish_and_read_table(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    with temporary_view(read_clean_trips(spark, data_dir), "silver") as silver_table:
        gold.publish(warehouse, [table], silver_table)
    return warehouse.read(table)


def _try_overwrite_facts(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Try to overwrite the fact table and snapshot its partition stats before the next write."""
    accepted = True
    try:
        warehouse.replace_rows(gold.FACT_TABLE, df, FACT_PARTITIONS)
    except SchemaMismatchError as error:
        log.warning("write refused: %s", error)
        accepted = False
    by_month = warehouse.read(gold.FACT_TABLE).groupBy(*FACT_PARTITIONS)
    status = lit(accepted).alias("accepted")
    return materialize(
        by_month.agg(status, count("*").alias("row_count"), *measures("revenue"))
    )
