"""Shared streaming utilities for starting jobs, resuming from checkpoints and deduplicating."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farehouse.files.batch_log import UpdateLog
from farehouse.session import is_local, get_listing_settings, overridden_settings
from farehouse.sources.warehouse import Warehouse

# Late data must never be dropped, so state grows large. RocksDB keeps it off-heap, and changelog
# checkpointing uploads only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to a warehouse table. ``read`` returns its current contents.

    The checkpoint is stored in the warehouse alongside the table, so a recreated job resumes where
    it stopped without losing or duplicating rows.
    """

    warehouse: Warehouse
    table: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume with a Spark trigger, such as ``processingTime="1 minute"``."""
        checkpoint_path = self.warehouse.path_of(f"_checkpoints/{self.table}")
        writer = self.writer.trigger(**trigger) if trigger else self.writer
        with overridden_settings(
            self.warehouse.spark, _get_state_settings(self.warehouse.spark)
        ):
            return writer.start(checkpointLocation=checkpoint_path)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table."""
        catch_up_concurrently([self])
        return self.read()


def catch_up_concurrently(jobs: Sequence[StreamJob]) -> None:
    """Run independent jobs concurrently until they have processed all available data."""
    spark = jobs[0].warehouse.spark
    with overridden_settings(spark, get_listing_settings(spark)), ExitStack() as stack:
        for job in jobs:
            stack.callback(job.start(availableNow=True).awaitTermination)


def ensure_not_batch_table(warehouse: Warehouse, table: str) -> None:
    """Raise if a batch job wrote the table, because appending to it would hide or duplicate rows."""
    if warehouse.was_replaced(table):
        name = warehouse.name_of(table)
        raise ValueError(
            f"{name} belongs to a batch job; stream into another warehouse"
        )


def create_append_job(
    warehouse: Warehouse, table: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Create a job that appends a stream to a table exactly once using Spark's file sink."""
    ensure_not_batch_table(warehouse, table)
    path = warehouse.path_of(table)
    file_format = warehouse.file_format
    writer = (
        df.writeStream.format(file_format)
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        warehouse,
        table,
        writer,
        lambda: warehouse.spark.read.load(path, file_format, df.schema),
    )


def create_update_job(
    warehouse: Warehouse,
    table: str,
    agg_df: DataFrame,
    keys: Sequence[str],
    alive: str = "true",
) -> StreamJob:
    """Create a job that writes only the aggregate rows changed by each micro-batch.

    A group appears in the table only while it satisfies the SQL predicate ``alive``.
    """
    ensure_not_batch_table(warehouse, table)
    update_log = UpdateLog.create(
        warehouse.spark, warehouse.path_of(table), agg_df.schema, keys, alive
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(update_log.write)
    return StreamJob(warehouse, table, writer, update_log.read)


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle or state.

    A stateful operator processes all rows for a key in one task. Deduplicating locally first
    prevents a retry storm for a single report from stalling that task.
    """

    # Nested so that it is pickled by value and executors do not need to import this package.
    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {key: batch[key] for key in keys} | {"_row": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Keep the first row per key across all micro-batches.

    With ``state_ttl``, such as "30 days", a key expires that long after it was first processed,
    which bounds the state size. A duplicate arriving after expiry is emitted again, but no row is
    ever lost.
    """
    df = deduplicate_within_batches(df, keys)
    if not state_ttl:
        return df.dropDuplicates(list(keys))
    watermarked_df = df.withColumn("_seen", current_timestamp()).withWatermark(
        "_seen", state_ttl
    )
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_seen")


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings, capping shuffle partitions at one per core in local mode.

    The cap limits overhead, since every micro-batch opens one state store per shuffle partition.
    """
    if not is_local(spark):
        return _STATE_SETTINGS
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = min(
        int(spark.conf.get(conf_key)), spark.sparkContext.defaultParallelism
    )
    return _STATE_SETTINGS | {conf_key: str(num_partitions)}
