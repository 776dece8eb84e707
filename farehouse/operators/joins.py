"""Joins against lookup tables whose size is only known at runtime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, struct, zeroifnull

from farehouse.files.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
_FIELD_BYTES = 8


def fits_broadcast(rows: int, columns: int, variable_width_bytes: int = 0) -> bool:
    """Return whether the estimated size of a flat table is within the broadcast threshold."""
    return rows * (columns + 1) * _FIELD_BYTES + variable_width_bytes <= BROADCAST_BYTES


def is_broadcastable(table: DataFrame) -> bool:
    """Check if a flat table is small enough to broadcast. This scans it, so materialize it first."""
    variable_width_columns = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    size_exprs = [
        zeroifnull(F.sum(octet_length(name))) for name in variable_width_columns
    ]
    row_count, *column_bytes = table.agg(count("*"), *size_exprs).first()
    return fits_broadcast(row_count, len(table.columns), sum(column_bytes))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table ``is_broadcastable``, else a sort-merge join.

    In a sort-merge join, adaptive query execution (AQE) splits skewed partitions, provided that the
    next operation does not group by the join key.
    """
    return table.hint("broadcast" if is_broadcastable(table) else "merge")


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    join_key = struct(*keys)
    right_df = table.withColumn("_key", join_key).drop(*keys)
    return rows.withColumn("_key", join_key).join(right_df, "_key", how).drop("_key")


def join_lookup_table(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize and join a lookup table, broadcasting it if small to avoid shuffling ``rows``."""
    return null_safe_join(rows, broadcast_if_small(materialize(table)), keys, how)


def with_group_totals(
    rows: DataFrame, by: Sequence[str], **measures: Column | str
) -> DataFrame:
    """Add a column with the group sum of each measure, named after its keyword argument.

    Unlike a window function, this never requires a whole group in one task. ``rows`` is read twice,
    so pass a materialized table or the direct result of an aggregation, whose shuffle Spark reuses.
    """
    sum_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return null_safe_join(rows, rows.groupBy(*by).agg(*sum_exprs), by)
