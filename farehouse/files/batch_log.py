"""Parquet tables stored as sequentially numbered batches, one directory per batch."""

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from farehouse.files.storage import Storage

SNAPSHOT_INTERVAL = 100
_LAYOUT_FILE = "_layout.json"


class BatchLog:
    """A log with idempotent batch writes, so replaying a batch after a restart adds no duplicates.

    Readers see only committed batches. Batch IDs are contiguous and start at 0.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._storage = Storage(spark)
        self._path = path
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt."""
        df.select(*self._schema.names).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch atomically for streaming readers, never overwriting a committed one."""
        if not self.has(batch_id):
            staging_dir = f"{self._path}/_draft"
            df.select(*self._schema.names).write.parquet(staging_dir, mode="overwrite")
            self._storage.move(staging_dir, self._folder(batch_id))

    @staticmethod
    def has_begun(storage: Storage, path: str) -> bool:
        """Return whether ``path`` contains a log with at least one committed batch."""
        return storage.exists(f"{path}/batch-{0:010d}/_SUCCESS")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._storage.exists(f"{self._folder(batch_id)}/_SUCCESS")

    def length(self) -> int:
        """Count committed batches, using binary search to avoid a full directory listing."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self.has(batch_id)
        )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = map(
            self._folder, range(self.length()) if batch_ids is None else batch_ids
        )
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch-{batch_id:010d}"


class UpdateLog:
    """A merge-on-read table in which each batch upserts its changed rows, one per key.

    A full snapshot is written every ``snapshot_every`` batches. Readers scan only the latest
    snapshot and subsequent batches, skipping older row versions. A key is treated as deleted if
    its latest row fails the SQL predicate ``alive``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        alive: str = "true",
    ):
        versioned_schema = StructType([*schema, StructField("_batch", LongType())])
        self._changes = BatchLog(spark, f"{path}/changes", versioned_schema)
        self._snapshots = BatchLog(spark, f"{path}/snapshots", versioned_schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._alive = alive

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        alive: str,
    ) -> "UpdateLog":
        """Create a log and persist its schema and keys so that ``find`` can reopen it."""
        storage = Storage(spark)
        metadata_path = f"{path}/{_LAYOUT_FILE}"
        if not storage.exists(metadata_path):
            metadata = {"schema": schema.jsonValue(), "keys": keys, "alive": alive}
            storage.create_text(metadata_path, json.dumps(metadata))
        return cls(spark, path, schema, keys, alive=alive)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "UpdateLog | None":
        """Open the log created at ``path``, or return None if it does not exist."""
        storage = Storage(spark)
        metadata_path = f"{path}/{_LAYOUT_FILE}"
        if not storage.exists(metadata_path):
            return None
        metadata = json.loads(storage.read_text(metadata_path))
        schema = StructType.fromJson(metadata.pop("schema"))
        return cls(spark, path, schema, **metadata)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch of changed rows, overwriting any previous attempt."""
        batch_col = lit(batch_id).cast("long")
        self._changes.write(df.withColumn("_batch", batch_col), batch_id)
        if (batch_id + 1) % self._snapshot_every == 0:
            versions = self._versions(before=batch_id).union(
                self._changes.read([batch_id])
            )
            self._snapshots.write(
                self._newest(versions).withColumn("_batch", batch_col), batch_id
            )

    def append(self, df: DataFrame) -> None:
        """Write changed rows as the next batch after the last committed one."""
        self.write(df, self._changes.length())

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows changed by the given batch."""
        return self._changes.read([batch_id]).drop("_batch")

    def read(
        self,
        before: float = math.inf,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the table state after applying all batches with IDs below ``before``.

        ``narrow`` filters the stored rows to the required keys before the shuffle.
        """
        versions = self._versions(before)
        return self._newest(narrow(versions) if narrow else versions)

    def _versions(self, before: float) -> DataFrame:
        end = min(self._changes.length(), before)
        interval = self._snapshot_every
        candidate_ids = reversed(range(interval - 1, end, interval))
        snapshot_ids = list(islice(filter(self._snapshots.has, candidate_ids), 1))
        change_ids = range(max(snapshot_ids, default=-1) + 1, end)
        return self._snapshots.read(snapshot_ids).union(self._changes.read(change_ids))

    def _newest(self, versions: DataFrame) -> DataFrame:
        columns = versions.drop("_batch").columns
        latest_values = [
            max_by(name, "_batch").alias(name)
            for name in columns
            if name not in self._keys
        ]
        return (
            versions.groupBy(*self._keys)
            .agg(*latest_values)
            .select(*columns)
            .filter(self._alive)
        )
