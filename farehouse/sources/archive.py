"""File source backed by an archive table with one row per delivered file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull

from farehouse.sources.deliveries import Delivery


@dataclass(frozen=True)
class FileArchive:
    """A table of ``file_path`` and full ``file_text``, with the same interface as a landing folder."""

    table: DataFrame

    def read(self, files: DataFrame | None = None) -> Delivery:
        """Read all files, or only ``files``: rows of ``sizes()`` contiguous in path order."""
        if files is None:
            return Delivery.from_texts(self.table)
        min_path, max_path = files.agg(F.min("file_path"), F.max("file_path")).first()
        return Delivery.from_texts(
            self.table.filter(col("file_path").between(min_path, max_path))
        )

    def sizes(self) -> DataFrame:
        """Return the ``file_path`` and size in ``bytes`` of every file."""
        size = zeroifnull(octet_length("file_text"))
        return self.table.select("file_path", size.alias("bytes"))
