"""Bronze layer: raw trips with ingestion timestamp and source lineage columns."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from farehouse.operators.selection import limit_scan
from farehouse.sources.deliveries import (
    Delivery,
    FileSource,
    NoReadableFileError,
    read_files_up_to_limit,
)
from farehouse.sources.inputs import scan_path
from farehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BRONZE = "bronze"
DELIVERED_FILES = "bronze_files"
MALFORMED_LINES = "bronze_malformed_lines"

# Typical row limits for bounded loads from a table and from delivered files.
TABLE_ROW_LIMIT = 5_000_000
FILE_ROW_LIMIT = 4_000_000
_MAX_SKIPPED_FILES_LOGGED = 10


def add_lineage_columns(
    df: DataFrame, source: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the ``_ingested_at`` (default: the query timestamp) and ``_source`` columns."""
    timestamp = current_timestamp() if ingested_at is None else lit(ingested_at)
    return df.withColumns({"_ingested_at": timestamp, "_source": lit(source)})


def write_bronze(
    warehouse: Warehouse, trips_df: DataFrame, max_files: int | None = None
) -> int:
    """Overwrite the bronze table's data and schema, and return the number of rows loaded.

    ``max_files`` also caps write parallelism, so leave it unset for large loads.
    """
    bronze_df = add_lineage_columns(trips_df, warehouse.source_name)
    warehouse.replace(
        BRONZE, bronze_df if max_files is None else bronze_df.coalesce(max_files)
    )
    row_count = warehouse.read(BRONZE).count()
    log.info("loaded %d rows into %s", row_count, warehouse.name_of(BRONZE))
    return row_count


def ingest_table(
    warehouse: Warehouse,
    source_path: str,
    *,
    source_format: str = "parquet",
    row_limit: int | None = None,
    max_files: int | None = None,
) -> int:
    """Load a columnar table, or its first ``row_limit`` rows, into bronze."""
    trips_df = scan_path(warehouse.spark, source_path, source_format)
    if row_limit is not None:
        trips_df = limit_scan(trips_df, row_limit)
    return write_bronze(warehouse, trips_df, max_files)


def ingest_files(
    warehouse: Warehouse,
    source: FileSource,
    *,
    row_limit: int | None = None,
    max_files: int | None = None,
) -> int:
    """Load delivered files into bronze, taking whole files in path order up to ``row_limit`` if set.

    Unreadable and corrupt files are reported and skipped, and malformed lines are quarantined.
    """
    delivery = (
        source.read().stored()
        if row_limit is None
        else read_files_up_to_limit(source, row_limit)
    )
    write_file_report(warehouse, delivery)
    warehouse.replace(MALFORMED_LINES, delivery.malformed_lines())
    return write_bronze(warehouse, delivery.trips(), max_files)


def write_file_report(warehouse: Warehouse, delivery: Delivery) -> None:
    """Write each file's read status, and raise ``NoReadableFileError`` if no file is readable."""
    warehouse.replace(DELIVERED_FILES, delivery.files())
    files_df = warehouse.read(DELIVERED_FILES)
    report_table = warehouse.name_of(DELIVERED_FILES)
    log_skipped_files(files_df, report_table)
    if files_df.filter("readable").isEmpty():
        raise NoReadableFileError(f"no delivered file is readable; see {report_table}")


def log_skipped_files(files_df: DataFrame, report_location: str) -> None:
    """Warn about the first few unreadable files, pointing to ``report_location`` for the full list."""
    skipped_files = (
        files_df.filter("NOT readable")
        .orderBy("file_path")
        .take(_MAX_SKIPPED_FILES_LOGGED)
    )
    if skipped_files:
        examples = "; ".join(
            f"{file.file_path} ({file.error})" for file in skipped_files
        )
        log.warning(
            "skipped unreadable files, all listed in %s: %s", report_location, examples
        )
