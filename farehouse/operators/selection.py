"""Row selection: sampling, train/test splits, limits, top-N per group and latest revisions.

Sampling and splitting use row hashes instead of a random number generator, so results are
deterministic across input ordering, partitioning and task retries.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    regexp_replace,
    shiftrightunsigned,
    struct,
    when,
    width_bucket,
    xxhash64,
)

from farehouse.files.scratch import materialize
from farehouse.operators.joins import fits_broadcast
from farehouse.operators.running import find_first_row_reaching_total

DEFAULT_SEED = 42
SAMPLE_FRACTION = 0.82
TEST_FRACTION = 0.2
_DOUBLE_BITS = 53
_ID_RANGE_COUNT = 16
# Spark formats file URIs inconsistently, with either one or three slashes after the scheme.
_URI_SCHEME_PATTERN = "^[^/]*/+"


def hash_to_uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = xxhash64(lit(f"{salt}/{seed}"), *keys)
    return shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def sample_rows(
    rows: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Sample each row with probability ``fraction``.

    Rows with the same ``keys`` (default: all columns) are kept or dropped together.
    """
    _validate_fraction(fraction)
    return rows.filter(hash_to_uniform(keys or rows.columns, seed, "sample") < fraction)


def split_train_test(
    rows: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = ("trip_id",),
) -> DataFrame:
    """Add ``split`` ("train" or "test"). Rows with the same ``keys`` share a split to avoid leakage."""
    _validate_fraction(test_share)
    is_test = hash_to_uniform(keys, seed, "split") < test_share
    return rows.withColumn("split", when(is_test, "test").otherwise("train"))


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")


def limit_scan(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of an unfiltered file scan, taking files in path order.

    ``DataFrame.limit`` moves all selected rows through one task. This instead counts rows in batches
    of files, starting with one file and doubling until the limit is reached, then applies the limit
    as a file filter and truncates the last file. This avoids shuffling the rows and never opens the
    rest of the table.
    """
    if limit < 0:
        raise ValueError(f"a row limit cannot be negative: {limit}")
    file_path = regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")
    paths = sorted(re.sub(_URI_SCHEME_PATTERN, "", path) for path in df.inputFiles())
    offset = 0
    while batch_paths := paths[offset : 2 * offset + 1]:
        batch_df = df.filter(file_path.between(batch_paths[0], batch_paths[-1]))
        counts_df = materialize(
            batch_df.groupBy(file_path.alias("file")).agg(count("*").alias("rows"))
        )
        row_count = counts_df.agg(F.sum("rows")).first()[0] or 0
        if row_count > limit:
            cutoff = find_first_row_reaching_total(counts_df, "rows", "file", limit)
            remaining = limit - cutoff.running_total + cutoff.rows
            return df.filter(file_path < cutoff.file).union(
                _limit_single_file(df.filter(file_path == cutoff.file), remaining)
            )
        if row_count == limit:
            return df.filter(file_path <= batch_paths[-1])
        limit = limit - row_count
        offset = offset + len(batch_paths)
    return df


def _limit_single_file(file_df: DataFrame, rows: int) -> DataFrame:
    """Limit one file's rows, using the Parquet row index if available to avoid a single-task limit."""
    if "row_index" in file_df.select("_metadata").schema[0].dataType.names:
        return file_df.filter(col("_metadata.row_index") < rows)
    return file_df.limit(rows)


def get_top_n_per_group(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark applies the group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def get_latest_revisions(updates_df: DataFrame) -> DataFrame:
    """Deduplicate by ``trip_id``, keeping the row with the highest ``revision``."""
    latest_record = max_by(struct(*updates_df.columns), "revision").alias("newest")
    return updates_df.groupBy("trip_id").agg(latest_record).select("newest.*")


def filter_to_reported_trips(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Filter ``target_df`` to the trips in ``updates_df``, at a cost that scales with the updates.

    ID range predicates are pushed down so that the scan skips files between new trips and a few
    corrected older ones. Small ID sets are broadcast to avoid shuffling ``target_df``. Larger sets
    are rebalanced in a separate shuffle, without which adaptive query execution could not split
    skewed partitions of ``target_df``.
    """
    ids_df = updates_df.select("trip_id")
    trip_id = col("trip_id")
    id_count, min_id, max_id = ids_df.agg(
        count("*"), F.min(trip_id), F.max(trip_id)
    ).first()
    bucket = width_bucket(trip_id, lit(min_id), lit(max_id), _ID_RANGE_COUNT)
    id_ranges = ids_df.groupBy(bucket).agg(F.min(trip_id), F.max(trip_id)).collect()
    range_filter = reduce(
        or_, (trip_id.between(low, high) for _, low, high in id_ranges), lit(False)
    )
    ids_df = (
        broadcast(ids_df)
        if fits_broadcast(id_count, columns=1)
        else ids_df.distinct().hint("rebalance")
    )
    return target_df.filter(range_filter).join(ids_df, "trip_id", "left_semi")
