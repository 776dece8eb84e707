"""Exact ranks and quantiles.

Spark's ``percentile`` holds every distinct value of a group in a single task's memory. This module
instead counts rows per value, which pre-aggregates skewed values before the shuffle, and then ranks
the values with a blockwise running total of the counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnan,
    log1p,
    nanvl,
    signum,
    when,
    zeroifnull,
)

from farehouse.operators.frames import alias_columns
from farehouse.operators.running import with_running_total

# Each block's width is about 3% of its magnitude, so fewer than 46,000 blocks cover all doubles.
_BLOCKS_PER_LOG_UNIT = 32


def value_counts(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the row count (``copies``) and ``aggregates`` per group and value of ``column``.

    NaN is counted as null. If ``weight`` is given, that column is used as a frequency weight.
    """
    value = when(~isnan(column), col(column)).alias(column)
    frequency = F.sum(weight) if weight else count("*")
    return df.groupBy(*by, value).agg(
        frequency.alias("copies"), *alias_columns(aggregates)
    )


def with_ranks(
    counts_df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    block_width: float | None = None,
) -> DataFrame:
    """Add ``running_total``, the number of rows at or below each value, to ``value_counts`` output.

    ``group_total`` is the number of ranked rows in the group; nulls are not ranked. Blocks are
    log-scaled by default, which suits amounts. For values concentrated in a narrow range, such as
    coordinates within one city, pass a fixed ``block_width``.
    """
    value = col(column)
    non_null_count = when(value.isNotNull(), col("copies")).otherwise(0)
    log_scaled = signum(value) * log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT
    block_id = floor(value / block_width if block_width else log_scaled)
    return with_running_total(counts_df, non_null_count, column, block_id, by)


def quantile(column: str, probability: float) -> Column:
    """Return an aggregate over ``with_ranks`` output that interpolates at position ``(n - 1) * p``."""
    position = (col("group_total") - 1) * float(probability)
    lower, upper = (
        F.min(when(col("running_total") > index, col(column)))
        for index in (floor(position), ceil(position))
    )
    # Interpolation only yields NaN when a bound is infinite; use the lower bound in that case.
    return nanvl(lower + (upper - lower) * F.max(position % 1), lower)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
    block_width: float | None = None,
) -> DataFrame:
    """Return one row per group with ``row_count`` and a quantile column per named probability.

    Quantiles ignore null and NaN. Without ``by``, one row is returned even for empty input.
    """
    quantiles = {name: quantile(column, p) for name, p in probabilities.items()}
    return (
        with_ranks(value_counts(df, column, by, weight), column, by, block_width)
        .groupBy(*by)
        .agg(zeroifnull(F.sum("copies")).alias("row_count"), *alias_columns(quantiles))
    )
