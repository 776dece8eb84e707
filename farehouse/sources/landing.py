"""List, read and write trip files in the landing directory."""

import math
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    sequence,
    substr,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from farehouse.files.scratch import materialize
from farehouse.files.storage import Storage
from farehouse.operators.frames import create_local_dataframe
from farehouse.sources.deliveries import Delivery
from farehouse.sources.file_tasks import (
    COMPRESSED_FILE_PATTERN,
    LINES_SCHEMA,
    open_folders,
    read_splits,
)

SPLIT_BYTES = 64 * 2**20
# By default, a file stream ignores files that are much older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# When listing the landing directory, subdirectories up to this depth are distributed across tasks.
_LISTING_DEPTH = 3
# File names that Spark ignores when reading a directory.
_HIDDEN_FILE_PATTERN = r"(^|/)[._]|\._COPYING_$"


class LandingFolder:
    """A landing directory with files at any depth; each ``file_path`` is relative to ``root``.

    Spark ignores names that start with a dot or an underscore, so producers can upload under such
    a name and rename when done. With ``escaped_names``, stored names are percent-encoded, so
    ``unpack`` can write arbitrary paths without creating hidden files or allowing path traversal.
    """

    def __init__(self, spark: SparkSession, root: str, escaped_names: bool = False):
        self.spark = spark
        self.root = Storage(spark).qualify(root)
        self.escaped_names = escaped_names

    def read(self, files: DataFrame | None = None) -> Delivery:
        """Read all current files, or only those in ``files`` (rows from ``sizes`` or ``watch``).

        Files ending in .gz, .bz2, .lz4 or .zst are decompressed, and skipped entirely if corrupt.
        """
        read_fn = partial(read_splits, system=self._arrow_location()[0])
        lines = self.splits(self.sizes() if files is None else files).mapInArrow(
            read_fn, LINES_SCHEMA
        )
        return Delivery.from_lines(lines.withColumn("line", col("line").cast("string")))

    def splits(self, files: DataFrame) -> DataFrame:
        """Distribute files across tasks, splitting large uncompressed files into byte ranges."""
        files = materialize(files)
        (total_bytes,) = files.agg(zeroifnull(F.sum("bytes"))).first()
        num_partitions = max(
            math.ceil(total_bytes / SPLIT_BYTES),
            self.spark.sparkContext.defaultParallelism,
        )
        is_uncompressed = ~col("path").rlike(COMPRESSED_FILE_PATTERN)
        max_offset = when(is_uncompressed, files.bytes).otherwise(0)
        offsets = sequence(lit(0), max_offset, lit(SPLIT_BYTES))
        length = when(is_uncompressed, SPLIT_BYTES).alias("length")
        splits = files.select(
            "file_path", "path", explode(offsets).alias("start"), length
        )
        return splits.repartition(num_partitions)

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream with the same columns as ``sizes`` and one row per non-empty file."""
        reader = self.spark.readStream.options(
            recursiveFileLookup="true", maxFileAge=UNLIMITED_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        schema = "path string, modificationTime timestamp, length long, content binary"
        root_depth = len([segment for segment in self.root.split("/") if segment])
        stored_path = regexp_replace("path", rf"^(?:[^/]+/+){{{root_depth}}}", "")
        return reader.load(self.root, "binaryFile", schema).select(
            self._file_path(stored_path).alias("file_path"),
            col("length").alias("bytes"),
            concat_ws("/", lit(self._arrow_location()[1]), stored_path).alias("path"),
        )

    def sizes(self) -> DataFrame:
        """List the ``file_path``, ``bytes`` and full ``path`` of every file.

        The listing is distributed and breadth-first, with a repartition after each level.
        """
        filesystem, base_path = self._arrow_location()
        entries = create_local_dataframe(
            self.spark, [(base_path, None)], "path string, bytes long"
        )
        for depth in range(_LISTING_DEPTH + 1):
            list_children = partial(
                open_folders, system=filesystem, recursive=depth == _LISTING_DEPTH
            )
            entries = entries.mapInArrow(list_children, entries.schema)
            entries = entries.repartition(
                self.spark.sparkContext.defaultParallelism, "path"
            )
        stored_path = substr("path", lit(len(base_path) + 2))
        files = entries.filter(
            isnotnull("bytes") & ~stored_path.rlike(_HIDDEN_FILE_PATTERN)
        )
        return files.select(
            self._file_path(stored_path).alias("file_path"), "bytes", "path"
        )

    def unpack(self, files: DataFrame, suffix: str = "") -> int:
        """Write each row's ``file_text`` to its ``file_path`` and return the number of files.

        Tasks write to a hidden temporary file and rename it, so readers never see a partial file
        and task retries are idempotent. ``suffix``, such as ".gz", is appended to every name.
        """
        if not self.escaped_names:
            raise ValueError(
                "paths from a table can only be unpacked with escaped_names=True"
            )
        filesystem, base_path = self._arrow_location()

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, content in zip(batch["path"], batch["content"]):
                    target_path = f"{base_path}/{path.as_py()}"
                    parent_dir = target_path.rpartition("/")[0]
                    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                    filesystem.create_dir(parent_dir)
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(content.as_py() or b"")
                    filesystem.move(temp_path, target_path)
                yield pa.record_batch({"files": [batch.num_rows]})

        contents = files.select(
            concat(_encode_path(col("file_path")), lit(suffix)).alias("path"),
            col("file_text").cast("binary").alias("content"),
        )
        return (
            contents.mapInArrow(write_files, "files long")
            .agg(F.sum("files"))
            .first()[0]
            or 0
        )

    def _file_path(self, stored_path: Column) -> Column:
        return _decode_path(stored_path) if self.escaped_names else stored_path

    def _arrow_location(self) -> tuple[arrow_fs.FileSystem, str]:
        scheme, _, rest = self.root.partition(":")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        return arrow_fs.FileSystem.from_uri(uri)


def _encode_path(path: Column) -> Column:
    """Percent-encode a path, preserving single slashes between segments as directory separators.

    A segment too long for the file system is split with a comma and continues in a subdirectory.
    The trailing tilde prevents a file from colliding with a directory of the same name or being
    treated as compressed.
    """
    encoded = regexp_replace(url_encode(path), "(?<!^)(?<!%2F)%2F", "/")
    chunked = regexp_replace(encoded, "[^/]{200}(?=[^/])", "$0,/")
    dots_escaped = regexp_replace(chunked, r"(^|/)\.", "$1%2E")
    return concat(regexp_replace(dots_escaped, "(^|/)_", "$1%5F"), lit("~"))


def _decode_path(stored_path: Column) -> Column:
    return url_decode(regexp_replace(stored_path, ",/|~", ""))
