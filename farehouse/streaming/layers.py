"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farehouse.files.batch_log import BatchLog
from farehouse.files.scratch import materialize, short_lived_scratch
from farehouse.functions.measures import measures
from farehouse.plans import bronze
from farehouse.plans.gold import (
    AGGREGATES,
    FACT_TABLE,
    HOURLY_KEYS,
    HOURLY_MEASURES,
    select_fact_columns,
)
from farehouse.plans.silver import SILVER, clean_trips
from farehouse.schemas import FACT_PARTITIONS
from farehouse.session import run_concurrently
from farehouse.sources.deliveries import Delivery
from farehouse.sources.landing import LandingFolder
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.job import (
    StreamJob,
    create_append_job,
    catch_up_concurrently,
    ensure_not_batch_table,
    create_update_job,
)
from farehouse.streaming.replay import read_parquet_stream

LIVE_HOURLY_TABLE = "live_by_hour"
EMPTY_FILES = "bronze_empty_files"


def create_bronze_job(
    warehouse: Warehouse, landing: LandingFolder, files_per_batch: int | None = None
) -> StreamJob:
    """Create a job that ingests each new landing file into bronze exactly once.

    Each micro-batch also appends file statuses and malformed lines to separate tables. A zero-byte
    file triggers a micro-batch but is not included in it, so empty files are relisted every time.
    """
    ensure_not_batch_table(warehouse, bronze.BRONZE)
    transforms = {
        bronze.DELIVERED_FILES: Delivery.files,
        bronze.MALFORMED_LINES: Delivery.malformed_lines,
        bronze.BRONZE: lambda delivery: bronze.add_lineage_columns(
            delivery.trips(), warehouse.source_name
        ),
    }
    empty_delivery = Delivery.empty(warehouse.spark)
    batch_logs = {
        table: BatchLog(
            warehouse.spark, warehouse.path_of(table), transform(empty_delivery).schema
        )
        for table, transform in transforms.items()
    }

    @short_lived_scratch()
    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        delivery = landing.read(files).stored()

        def append_to_table(table: str) -> None:
            batch_logs[table].publish(transforms[table](delivery), batch_id)

        run_concurrently(warehouse.spark, append_to_table, batch_logs)
        file_statuses = batch_logs[bronze.DELIVERED_FILES].read([batch_id])
        bronze.log_skipped_files(
            file_statuses, warehouse.name_of(bronze.DELIVERED_FILES)
        )
        _report_empty_files(warehouse, landing)

    writer = landing.watch(files_per_batch).writeStream.foreachBatch(ingest_batch)
    return StreamJob(warehouse, bronze.BRONZE, writer, batch_logs[bronze.BRONZE].read)


def _report_empty_files(warehouse: Warehouse, landing: LandingFolder) -> None:
    empty_files = (
        landing.sizes()
        .filter("bytes = 0")
        .select("file_path", lit("").alias("file_text"))
    )
    warehouse.replace(
        EMPTY_FILES, Delivery.from_texts(materialize(empty_files)).files()
    )
    bronze.log_skipped_files(
        warehouse.read(EMPTY_FILES), warehouse.name_of(EMPTY_FILES)
    )


def create_layer_jobs(
    warehouse: Warehouse, landing: LandingFolder
) -> list[list[StreamJob]]:
    """Create the bronze, silver and gold jobs, grouped by layer. Each layer feeds the next.

    Every job has its own checkpoint, so each resumes independently after a restart.
    """
    bronze_to_silver_job = create_bronze_to_silver_job(
        warehouse, warehouse.path_of(bronze.BRONZE)
    )
    # Create the metadata directory up front so readers use silver's file sink log from the start.
    warehouse.storage.make_folder(f"{warehouse.path_of(SILVER)}/_spark_metadata")
    silver_schema = clean_trips(_create_empty_bronze_df(warehouse)).schema
    silver_df = read_parquet_stream(
        warehouse.spark, warehouse.path_of(SILVER), silver_schema
    )
    gold_jobs = [
        *(
            create_update_job(warehouse, name, agg(silver_df), agg.keys)
            for name, agg in AGGREGATES.items()
        ),
        create_append_job(
            warehouse, FACT_TABLE, select_fact_columns(silver_df), FACT_PARTITIONS
        ),
    ]
    return [[create_bronze_job(warehouse, landing)], [bronze_to_silver_job], gold_jobs]


def run_landing_to_gold(
    warehouse: Warehouse, landing: LandingFolder, trigger_interval: str | None = None
) -> None:
    """Process landing files through all layers, and keep running if ``trigger_interval`` is set."""
    for jobs in create_layer_jobs(warehouse, landing):
        if trigger_interval:
            for job in jobs:
                job.start(processingTime=trigger_interval)
        else:
            catch_up_concurrently(jobs)


def create_bronze_to_silver_job(warehouse: Warehouse, bronze_path: str) -> StreamJob:
    """Create a job that cleans committed ``create_bronze_job`` batches into silver, keeping lineage."""
    bronze_schema = _create_empty_bronze_df(warehouse).schema
    bronze_df = read_parquet_stream(
        warehouse.spark, f"{bronze_path}/batch-*", bronze_schema
    )
    return create_append_job(warehouse, SILVER, clean_trips(bronze_df))


def _create_empty_bronze_df(warehouse: Warehouse) -> DataFrame:
    return bronze.add_lineage_columns(
        Delivery.empty(warehouse.spark).trips(), warehouse.source_name
    )


def silver_job(warehouse: Warehouse, trips: DataFrame) -> StreamJob:
    """Create a job that appends cleaned, enriched trips to silver with lineage columns."""
    trips_with_lineage = bronze.add_lineage_columns(trips, warehouse.source_name)
    return create_append_job(warehouse, SILVER, clean_trips(trips_with_lineage))


def hourly_job(warehouse: Warehouse, trips: DataFrame) -> StreamJob:
    """Create a job that aggregates demand and revenue per hourly bucket, including all late data.

    The state holds one row per bucket, about 2,000 for a year of trips.
    """
    hourly_metrics = (
        clean_trips(trips).groupBy(*HOURLY_KEYS).agg(*measures(*HOURLY_MEASURES))
    )
    return create_update_job(warehouse, LIVE_HOURLY_TABLE, hourly_metrics, HOURLY_KEYS)
