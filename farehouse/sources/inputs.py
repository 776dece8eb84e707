"""Read input tables by path."""

from pyspark.sql import DataFrame, SparkSession


def scan_path(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a columnar file or directory using its embedded schema."""
    return spark.read.load(path, format=file_format)


def get_input_path(data_dir: str, table: str) -> str:
    """Return ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, such as ``trips`` or ``fare_requests``, from ``data_dir``."""
    return scan_path(spark, get_input_path(data_dir, table))
