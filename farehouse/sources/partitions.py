"""Crash-safe overwrite of selected table partitions.

Spark overwrites a partition by deleting it and then moving the new files in. A crash in between
would lose data permanently. To avoid that, the new partitions are written once to a staging
directory and recorded in a manifest. Each is then moved into place, and an interrupted swap is
resumed from the manifest.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from farehouse.files.storage import ManagedDirectory
from farehouse.operators.frames import create_local_dataframe
from farehouse.sources.warehouse import Warehouse

Partition = Sequence[int]


class PartitionedTable:
    """A warehouse table partitioned by integer columns, such as year and month."""

    def __init__(self, warehouse: Warehouse, table: str, partition_by: Sequence[str]):
        self._warehouse = warehouse
        self._table = table
        self._partition_by = list(partition_by)
        # Manifests are stored in the table directory, so a full overwrite invalidates them.
        self._notes = f"{warehouse.path_of(table)}/_swaps"

    def read(self) -> DataFrame:
        """Complete any interrupted partition swaps, then read the table."""
        storage = self._warehouse.storage
        file_names = storage.matching(self._notes, "*")
        for file_name in file_names:
            if file_name.endswith(".json") and f"{file_name}.done" not in file_names:
                self._swap(f"{self._notes}/{file_name}")
        return self._warehouse.read(self._table)

    def replace_partitions(
        self, partitions: Sequence[Partition], df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving files in other partitions untouched."""
        storage = self._warehouse.storage
        staging_dir = ManagedDirectory(
            storage, self._warehouse.path_of("_staged"), self._table
        )
        df.hint("rebalance", *self._partition_by).write.save(
            f"{staging_dir.path}/rows",
            self._warehouse.file_format,
            partitionBy=self._partition_by,
        )
        manifest = {
            "rows": f"{staging_dir.path}/rows",
            "has_rows": {
                partition_dir: storage.exists(
                    f"{staging_dir.path}/rows/{partition_dir}"
                )
                for partition_dir in map(self._folder_of, partitions)
            },
        }
        manifest_path = f"{self._notes}/{staging_dir.path.rpartition('/')[2]}.json"
        storage.create_text(manifest_path, json.dumps(manifest))
        self._swap(manifest_path)
        staging_dir.remove()

    def _folder_of(self, partition: Partition) -> str:
        return "/".join(
            f"{key}={value:d}" for key, value in zip(self._partition_by, partition)
        )

    def _swap(self, manifest_path: str) -> None:
        warehouse = self._warehouse
        storage = self._warehouse.storage
        manifest = json.loads(storage.read_text(manifest_path))
        table_path = warehouse.path_of(self._table)
        if not warehouse.has(self._table):
            raise LookupError(f"{warehouse.name_of(self._table)} has not been written")
        for partition_dir, has_rows in manifest["has_rows"].items():
            staged_path = f"{manifest['rows']}/{partition_dir}"
            target_path = f"{table_path}/{partition_dir}"
            if has_rows and not storage.exists(staged_path):
                continue
            if storage.exists(target_path):
                self._empty(partition_dir.replace("/", ", "))
            if has_rows:
                storage.move(staged_path, target_path)
        warehouse.spark.catalog.recoverPartitions(warehouse.name_of(self._table))
        storage.touch(f"{manifest_path}.done")

    def _empty(self, partition_spec: str) -> None:
        spark = self._warehouse.spark
        name = self._warehouse.name_of(self._table)
        empty_df = create_local_dataframe(
            spark, [], spark.table(name).drop(*self._partition_by).schema
        )
        spark.sql(
            f"INSERT OVERWRITE {name} PARTITION ({partition_spec}) TABLE {{rows}}",
            rows=empty_df,
        )
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition_spec})")
