"""Helpers for building and combining DataFrames."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column name."""
    return [F.sum(name).alias(name) for name in names]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return an expression that generates one row per record. Values may be columns or literals."""
    structs = (
        struct(*(lit(v).alias(k) for k, v in record.items())) for record in records
    )
    return inline(array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column position, keeping duplicates."""
    return reduce(DataFrame.unionAll, dfs)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive parsing.

    Text compresses so well that one split can take minutes to process. Larger scans are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


@contextmanager
def temporary_view(rows: DataFrame, purpose: str) -> Iterator[str]:
    """Register ``rows`` as a uniquely named temporary view, yield its name, and drop it on exit."""
    view_name = f"{purpose}_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)
