"""Distributed running totals that avoid sorting a whole group in one task.

Ordered rows are split into blocks that are summed independently. Only the block sums are shuffled
to a single task, and each block's running total is then offset by the sum of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, struct

from farehouse.files.scratch import materialize


def with_running_total(
    df: DataFrame,
    value: Column,
    order_by: str,
    block_id: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive ``running_total`` and a ``group_total`` of ``value`` for each ``by`` group.

    ``block_id`` must be non-decreasing in ``order_by``. ``df`` is read twice, so pass a materialized
    table or the direct result of an aggregation, whose shuffle Spark reuses.
    """
    blocks_df = df.withColumn("_block", struct(*by, block_id.alias("number")))
    group_window = Window.partitionBy(*(f"_block.{key}" for key in by))
    offsets_df = (
        blocks_df.groupBy("_block")
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_block",
            (
                F.sum("_sum").over(group_window.orderBy("_block.number")) - col("_sum")
            ).alias("_start"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    block_running_total = F.sum(value).over(
        Window.partitionBy("_block").orderBy(order_by)
    )
    return (
        blocks_df.withColumn("_inside", block_running_total)
        .join(offsets_df, "_block")
        .select(*df.columns, expr("_start + _inside AS running_total"), "group_total")
    )


def with_sorted_blocks(df: DataFrame, order_by: str) -> DataFrame:
    """Add a ``block`` column by range partitioning, for keys with no natural buckets, such as strings.

    Spark samples the data to pick range boundaries, so the result is materialized to keep them stable.
    """
    partitioned_df = df.repartitionByRange(order_by)
    return materialize(partitioned_df.withColumn("block", spark_partition_id()))


def find_first_row_reaching_total(
    df: DataFrame, value_column: str, order_by: str, target: int
) -> Row | None:
    """Return the first row whose running total reaches ``target``, or None if there is none.

    The row includes its ``running_total``. Values in ``value_column`` must be non-negative.
    """
    blocks_df = with_sorted_blocks(df, order_by)
    totals_df = with_running_total(blocks_df, col(value_column), order_by, col("block"))
    return totals_df.filter(col("running_total") >= target).orderBy(order_by).first()
