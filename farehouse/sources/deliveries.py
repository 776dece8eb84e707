"""Parse trips delivered as CSV files: unquoted, one header line, columns matched by position.

A file is readable if its header has as many fields as the trip schema; header names are ignored.
Files may come from a folder (see ``landing``) or a table (see ``archive``).
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    format_string,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    size,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from farehouse.files.scratch import materialize
from farehouse.functions.rules import all_of
from farehouse.operators.frames import repartition_small_scan, union_all
from farehouse.operators.running import (
    find_first_row_reaching_total,
    with_running_total,
    with_sorted_blocks,
)
from farehouse.schemas import TRIP_SCHEMA

EMPTY_FILE = "the file is empty"
# Lines of files above this size are repartitioned across all tasks before parsing.
LARGE_TEXT_BYTES = 8 * 2**20
# Size of a line whose fields are all empty: the delimiters plus the newline.
_MIN_LINE_BYTES = len(TRIP_SCHEMA)
_MAX_GROWTH_FACTOR = 16

# Accepted text format for each type. Spark's casts alone would also accept "1d" or " 7".
_TYPE_PATTERNS = {
    StringType(): r"[^,]+",
    IntegerType(): r"[-+]?\d+",
    LongType(): r"[-+]?\d+",
    DoubleType(): r"[-+]?(?:(?:\d++\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|(?i:nan|inf(?:inity)?))",
    TimestampNTZType(): r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?",
}
_TRIP_FIELDS_PATTERN = ",".join(
    f"(?:{_TYPE_PATTERNS[field.dataType]})?+" for field in TRIP_SCHEMA
)
_TRIP_LINE_PATTERN = rf"\A{_TRIP_FIELDS_PATTERN}\z"


class NoReadableFileError(ValueError):
    """Raised when none of the delivered files can be read."""


@dataclass(frozen=True)
class Delivery:
    """Parsed lines from a set of files, with at least one row per file.

    A row of ``lines`` has an ``error`` if its file is unreadable. In readable files it has either a
    ``trip`` or a ``malformed_line``, or neither if it is the header or blank. ``not_reached`` holds
    the ``file_path`` of each file excluded by a row limit.
    """

    lines: DataFrame
    not_reached: DataFrame | None = None

    @classmethod
    def empty(cls, spark: SparkSession) -> "Delivery":
        """Create a delivery with no files."""
        schema_ddl = (
            f"file_path string, error string, trip {TRIP_SCHEMA.simpleString()}"
        )
        return cls(
            spark.createDataFrame([], f"{schema_ddl}, malformed_line string").limit(0)
        )

    @classmethod
    def from_texts(cls, files: DataFrame) -> "Delivery":
        """Parse a table with one row per file: ``file_path`` and the full ``file_text``."""
        is_large = octet_length("file_text") > LARGE_TEXT_BYTES
        small_file_lines = _split_into_lines(
            repartition_small_scan(files.filter(~is_large.eqNullSafe(True)))
        )
        large_file_lines = _split_into_lines(files.filter(is_large)).repartition(
            "file_path", "line_no"
        )
        metadata_columns = {
            "is_header": col("line_no") == 0,
            "failure": lit(None).cast("string"),
        }
        return cls.from_lines(
            small_file_lines.union(large_file_lines).withColumns(metadata_columns)
        )

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Delivery":
        """Parse rows of ``file_path``, ``line`` and ``is_header``.

        Each row must also include its file's ``header_fields`` (null for an empty file) and
        ``failure`` (the read error, if any).
        """
        return cls(_mask_headers_and_unreadable_files(_parse_lines(lines)))

    def stored(self) -> "Delivery":
        """Return a materialized copy of this delivery, so lines are parsed only once."""
        return Delivery(materialize(self.lines), self.not_reached)

    def trips(self) -> DataFrame:
        """Return one trip per well-formed line, with its ``file_path``."""
        # Use a generator: a filter on the trip would be pushed down and repeat the parsing.
        trip_array = when(col("trip").isNotNull(), array("trip"))
        return self.lines.select(inline(trip_array), "file_path")

    def malformed_lines(self) -> DataFrame:
        """Return the lines of readable files that failed to parse, with their ``file_path``."""
        line_array = when(col("malformed_line").isNotNull(), array("malformed_line"))
        return self.lines.select("file_path", explode(line_array).alias("line"))

    def files(self) -> DataFrame:
        """Return one row per file with its ``readable`` flag, row counts and any ``error``.

        ``status`` is "loaded", "skipped" or "not_reached". Only the path is known for
        "not_reached" files.
        """
        files = (
            self.lines.groupBy("file_path", "error")
            .agg(
                count("trip").alias("row_count"),
                count("malformed_line").alias("malformed"),
            )
            .select(
                "file_path",
                isnull("error").alias("readable"),
                "row_count",
                col("malformed").alias("malformed_lines"),
                "error",
                when(isnull("error"), "loaded").otherwise("skipped").alias("status"),
            )
        )
        if self.not_reached is None:
            return files
        remaining = self.not_reached.selectExpr(
            "file_path", "NULL", "0", "0", "NULL", "'not_reached'"
        )
        return files.union(remaining)


class FileSource(Protocol):
    """Interface for listing and reading delivered files."""

    def sizes(self) -> DataFrame:
        """Return the ``file_path`` and size in ``bytes`` of every file."""

    def read(self, files: DataFrame | None = None) -> Delivery:
        """Read all files, or only ``files``: rows of ``sizes()`` contiguous in path order."""


def read_files_up_to_limit(source: FileSource, row_limit: int) -> Delivery:
    """Read whole files in path order until ``row_limit`` is reached; the last file may exceed it.

    Files are read in parallel in a few batches, each file only once. Each batch is sized from the
    number of rows still needed and the previous batch's rows per byte, so a small load does not
    scan a large backlog. Batch boundaries do not affect what is loaded or reported.
    """
    if row_limit < 1:
        raise ValueError(
            f"a load of whole files needs a row limit of at least 1, not {row_limit}"
        )
    blocks = with_sorted_blocks(source.sizes(), "file_path")
    weight = col("bytes") + 1
    queue = materialize(with_running_total(blocks, weight, "file_path", col("block")))
    end = col("running_total")
    batches = [Delivery.empty(queue.sparkSession).lines]
    total_rows = 0
    offset = 0
    byte_limit = row_limit * _MIN_LINE_BYTES
    while (
        batch_end := queue.filter((end > offset) & (end - weight < byte_limit))
        .agg(F.max(end))
        .first()[0]
    ):
        batch = source.read(queue.filter(end.between(offset + 1, batch_end))).stored()
        batches.append(batch.lines)
        batch_rows = batch.lines.filter("trip IS NOT NULL").count()
        if total_rows + batch_rows >= row_limit:
            last_file = find_first_row_reaching_total(
                batch.files(), "row_count", "file_path", row_limit - total_rows
            )
            is_included = col("file_path") <= last_file.file_path
            return Delivery(
                union_all(batches).filter(is_included), queue.filter(~is_included)
            )
        total_rows += batch_rows
        growth_factor = (
            min((row_limit - total_rows) / batch_rows, _MAX_GROWTH_FACTOR)
            if batch_rows
            else 2
        )
        offset, byte_limit = batch_end, batch_end + (batch_end - offset) * growth_factor
    return Delivery(union_all(batches))


def build_manifest(files: DataFrame) -> DataFrame:
    """Build a manifest from ``Delivery.files``, with a cumulative row count in path order."""
    blocks = with_sorted_blocks(files, "file_path")
    return with_running_total(
        blocks, col("row_count"), "file_path", col("block")
    ).select(
        "file_path",
        "readable",
        "row_count",
        "malformed_lines",
        col("running_total").alias("running_rows"),
        "error",
    )


def _split_into_lines(files: DataFrame) -> DataFrame:
    text = col("file_text")
    header_fields = when(text != "", size(split(substring_index(text, "\n", 1), ",")))
    lines = posexplode_outer(split(text, "\n")).alias("line_no", "line")
    with_header = files.withColumn("header_fields", header_fields)
    return with_header.select("file_path", "header_fields", lines)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its ``field_count`` and either ``trip`` or ``malformed_line``."""
    line = col("line")
    fields = col("fields")
    trip = col("trip")
    typed_fields = (
        _cast_field(get(fields, index), field)
        for index, field in enumerate(TRIP_SCHEMA)
    )
    # A field that matches its pattern can still overflow its type or be an invalid date.
    casts_succeeded = all_of(
        trip[field.name].isNotNull() | (get(fields, index) == "")
        for index, field in enumerate(TRIP_SCHEMA)
        if isinstance(field.dataType, (IntegralType, TimestampNTZType))
    )
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return (
        lines.withColumn("line", stripped_line)
        .withColumn("fields", split(line, ","))
        .withColumn("trip", when(line.rlike(_TRIP_LINE_PATTERN), struct(*typed_fields)))
        .withColumn("sound", trip.isNotNull() & casts_succeeded)
        .withColumns(
            {
                "field_count": size(fields),
                "trip": when(col("sound"), trip),
                "malformed_line": when(~col("sound") & (line != ""), line),
            }
        )
        .drop("line", "fields", "sound")
    )


def _cast_field(text: Column, field: StructField) -> Column:
    """Cast ``text`` to the field's data type, treating an empty string as null."""
    is_string = field.dataType == StringType()
    value = nullif(text, lit("")) if is_string else text.try_cast(field.dataType)
    return value.alias(field.name)


def _mask_headers_and_unreadable_files(lines: DataFrame) -> DataFrame:
    """Null out headers and the lines of unreadable files, based on each file's ``header_fields``."""
    actual = col("header_fields")
    expected = len(TRIP_SCHEMA)
    is_data_line = (actual == expected) & ~col("is_header")
    error = when(actual.isNull(), EMPTY_FILE).when(
        actual != expected,
        format_string(f"the first line has %d fields instead of {expected}", actual),
    )
    return lines.select(
        "file_path",
        coalesce("failure", error).alias("error"),
        when(is_data_line, col("trip")).alias("trip"),
        when(is_data_line, col("malformed_line")).alias("malformed_line"),
    )
