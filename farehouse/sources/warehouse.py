"""Read, register and overwrite the tables of a catalog schema."""

import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from farehouse.files.batch_log import BatchLog, UpdateLog
from farehouse.files.scratch import create_scratch_dir
from farehouse.files.storage import Storage
from farehouse.operators.frames import union_all

DEFAULT_SCHEMA = "taxis"
_BLUE_GREEN_SLOTS = ("blue", "green")

# Maps each target type to the source types that can be upcast to it without loss.
_NARROWER_TYPES = {
    "smallint": {"tinyint"},
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaMismatchError(ValueError):
    """The incoming schema is incompatible with the target table, which is left unchanged."""


class Warehouse:
    """Manages the tables ``<schema>.<table>``, each stored under ``<location>/<table>``.

    Overwrites are blue-green: the table is written in full to the inactive one of two
    subdirectories, and only then committed as the new version. A failed or interrupted write
    leaves the table unchanged, and queries still reading the previous version can finish.

    The latest version is registered in the catalog on first use, so the layers can run as separate
    applications without a persistent metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str = DEFAULT_SCHEMA,
        *,
        source_name: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.storage = Storage(spark)
        self.location = self.storage.qualify(location)
        self.schema = schema
        self.source_name = source_name or schema.rpartition(".")[2]
        self.file_format = file_format
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) LOCATION :location",
            {"schema": schema, "location": self.location},
        )
        catalog_location = self.storage.qualify(
            unquote(spark.catalog.getDatabase(schema).locationUri)
        )
        if catalog_location != self.location:
            raise ValueError(
                f"schema {schema} is kept in {catalog_location}, not in {self.location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> "Warehouse":
        """Create an empty, isolated warehouse for ``schema`` that lasts until the application exits."""
        temp_schema = f"{schema}_{uuid.uuid4().hex[:12]}"
        return cls(
            spark, create_scratch_dir(spark, schema), temp_schema, source_name=schema
        )

    def name_of(self, table: str) -> str:
        """Return the table's schema-qualified name."""
        return f"{self.schema}.{table}"

    def path_of(self, table: str) -> str:
        """Return the directory of the table's current version."""
        return self._folder(table, self._version(table))

    def has(self, table: str) -> bool:
        """Return whether a committed table exists, registering it in the catalog if needed."""
        catalog = self.spark.catalog
        name = self.name_of(table)
        version = self._version(table)
        if not version:
            return catalog.tableExists(name) or self._find_streamed(table)
        if (
            not catalog.tableExists(name)
            or catalog.getTable(name).description != f"v{version}"
        ):
            self._register(table, version)
        return True

    def was_replaced(self, table: str) -> bool:
        """Return whether a full overwrite wrote the table; False for streaming or missing tables."""
        return self._version(table) > 0

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents from the catalog or from a streaming update log."""
        name = self.name_of(table)
        if self.has(table):
            self.spark.catalog.refreshTable(name)
            return self.spark.table(name)
        if update_log := UpdateLog.find(self.spark, self.path_of(table)):
            return update_log.read()
        raise LookupError(f"{name} has not been written to {self.location}")

    def read_upstream(self, table: str, source_override: str | None) -> DataFrame:
        """Read a job's input: the table or view ``source_override`` if given, otherwise ``table``."""
        return (
            self.spark.table(source_override) if source_override else self.read(table)
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table's data and schema, including all existing partitions."""
        if partition_by:
            # Unlike repartition, a rebalance splits a skewed partition across several tasks.
            df = df.hint("rebalance", *partition_by)
        # has() also repoints the catalog if an interrupted run left it on the inactive slot.
        version = self._version(table) + 1 if self.has(table) else 1
        df.write.save(
            self._folder(table, version),
            self.file_format,
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            partitionOverwriteMode="static",
        )
        metadata = {
            "columns": df.schema.toNullable().toDDL(),
            "partition_by": list(partition_by),
        }
        self.storage.create_text(self._marker(table, version), json.dumps(metadata))
        self._register(table, version)

    def replace_merging_columns(self, table: str, df: DataFrame) -> None:
        """Overwrite with schema merging: fill missing columns with nulls and append new columns."""
        if self.has(table):
            df = _align_to_schema(df, self.read(table).schema, self.name_of(table))
        self.replace(table, df)

    def replace_rows(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite with schema enforcement, raising ``SchemaMismatchError`` on a mismatch."""
        if self.has(table):
            name = self.name_of(table)
            target_schema = self.read(table).schema
            if mismatched_columns := sorted(set(df.columns) ^ set(target_schema.names)):
                raise SchemaMismatchError(
                    f"{name} and the offered rows do not both have {mismatched_columns}"
                )
            df = _align_to_schema(df, target_schema, name)
        self.replace(table, df, partition_by)

    def summary(self, tables: Sequence[str]) -> DataFrame:
        """Return the ``table_name``, ``row_count`` and ``column_count`` of each stored table."""
        table_dfs = {table: self.read(table) for table in tables}
        return union_all(
            df.agg(
                lit(table).alias("table_name"),
                count("*").alias("row_count"),
                lit(len(df.columns)).alias("column_count"),
            )
            for table, df in table_dfs.items()
        )

    def _version(self, table: str) -> int:
        """Return the table's latest committed version, or 0 if there is none."""
        markers = self.storage.matching(
            self._folder(table, 0), f"{{{','.join(_BLUE_GREEN_SLOTS)}}}/_v*.json"
        )
        versions = (
            marker.rpartition("_v")[2].removesuffix(".json") for marker in markers
        )
        return max(map(int, versions), default=0)

    def _folder(self, table: str, version: int) -> str:
        return f"{self.location}/{table}" + (
            f"/{_BLUE_GREEN_SLOTS[version % 2]}" if version else ""
        )

    def _marker(self, table: str, version: int) -> str:
        return f"{self._folder(table, version)}/_v{version}.json"

    def _register(self, table: str, version: int) -> None:
        """Register a version in the catalog. The table is external, so DROP deletes no files."""
        name = self.name_of(table)
        metadata = json.loads(self.storage.read_text(self._marker(table, version)))
        partition_columns = ", ".join(metadata["partition_by"])
        escaped_path = (
            self._folder(table, version).replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({metadata['columns']}) USING {self.file_format} "
            f"{partition_columns and f'PARTITIONED BY ({partition_columns})'} COMMENT 'v{version}' LOCATION '{escaped_path}'"
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(name)

    def _find_streamed(self, table: str) -> bool:
        """Register an append-only streaming table in the catalog; return False if there is none."""
        name = self.name_of(table)
        path = self.path_of(table)
        if self.storage.matching(path, "_spark_metadata") and self.storage.matching(
            path, "[^_.]*"
        ):
            self.spark.catalog.createTable(name, path, self.file_format)
            return True
        if BatchLog.has_begun(self.storage, path):
            self.spark.catalog.createTable(
                name, path, "parquet", recursiveFileLookup="true"
            )
            return True
        return False


def _align_to_schema(
    df: DataFrame, target_schema: StructType, table_name: str
) -> DataFrame:
    """Reorder and cast columns to match ``target_schema``, placing any extra columns last."""
    remaining_dtypes = dict(df.dtypes)
    columns = []
    for field in target_schema:
        target_type = field.dataType.simpleString()
        source_type = remaining_dtypes.pop(field.name, "void")
        if source_type not in {
            target_type,
            "void",
            *_NARROWER_TYPES.get(target_type, ()),
        }:
            raise SchemaMismatchError(
                f"{table_name} stores {field.name} as {target_type}, not as {source_type}"
            )
        column = lit(None) if source_type == "void" else col(field.name)
        columns.append(
            column
            if source_type == target_type
            else column.cast(field.dataType).alias(field.name)
        )
    return df.select(*columns, *remaining_dtypes)
