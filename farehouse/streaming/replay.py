"""Stream Parquet files from a directory as they arrive, or replay a stored table for a backfill."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.files.scratch import create_scratch_dir
from farehouse.sources.inputs import scan_path
from farehouse.sources.landing import UNLIMITED_FILE_AGE

REPLAY_BATCHES = 3
_MIN_ROWS_PER_TASK = 10_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly added Parquet files in a directory as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay(spark: SparkSession, path: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a stored Parquet table as a stream of roughly ``batches`` micro-batches.

    The table is read in place unless it has fewer files than batches, in which case it is first
    copied to a scratch directory as smaller files.
    """
    df = scan_path(spark, path)
    num_files = _count_files(df)
    if num_files < batches:
        path = f"{create_scratch_dir(spark, 'replay')}/rows"
        rows_per_batch = math.ceil(df.count() / batches)
        num_tasks = min(
            spark.sparkContext.defaultParallelism,
            1 + rows_per_batch // _MIN_ROWS_PER_TASK,
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
        ).parquet(path)
        num_files = _count_files(spark.read.schema(df.schema).parquet(path))
    return read_parquet_stream(spark, path, df.schema, math.ceil(num_files / batches))


def _count_files(df: DataFrame) -> int:
    return df.select("_metadata.file_path").distinct().count()
