"""Incremental gold refresh that reprocesses only the changed monthly partitions.

Partial aggregates (counts and sums) are stored per month. A changed month's partials are recomputed
from its trips, which removes the contribution of replaced trips without numerical drift. The five
aggregate tables are then rolled up from the monthly partials.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.geo import zone_columns
from farehouse.functions.measures import MEASURES
from farehouse.plans.gold import (
    AGGREGATES,
    FACT_TABLE,
    SKETCH_SETTINGS,
    Aggregate,
    select_fact_columns,
)
from farehouse.schemas import FACT_PARTITIONS
from farehouse.session import overridden_settings, run_concurrently
from farehouse.sources.partitions import Partition, PartitionedTable
from farehouse.sources.warehouse import Warehouse


def get_month_partitions(facts_df: DataFrame) -> list[Partition]:
    """Collect the sorted, distinct (year, month) partitions. There are at most twelve per year."""
    return sorted(map(tuple, facts_df.select(*FACT_PARTITIONS).distinct().collect()))


def build_month_filter(months: Sequence[Partition]) -> Column:
    """Return a predicate that matches the given (year, month) partitions."""
    return expr("pickup_year * 12 + pickup_month").isin([y * 12 + m for y, m in months])


def publish_all_months(warehouse: Warehouse, silver_df: DataFrame) -> None:
    """Overwrite all six gold tables and the monthly partials that ``publish_months`` requires."""
    warehouse.replace_rows(FACT_TABLE, select_fact_columns(silver_df), FACT_PARTITIONS)
    _roll_up(warehouse, None)


def publish_months(
    warehouse: Warehouse, months: Sequence[Partition], trips: DataFrame
) -> None:
    """Overwrite the given fact table partitions with ``trips`` and refresh the five aggregates."""
    fact_table = PartitionedTable(warehouse, FACT_TABLE, FACT_PARTITIONS)
    fact_table.replace_partitions(months, trips.select(*fact_table.read().columns))
    _roll_up(warehouse, build_month_filter(months))


def _roll_up(warehouse: Warehouse, month_filter: Column | None) -> None:
    facts_df = warehouse.read(FACT_TABLE)

    def write_aggregate(name: str) -> None:
        table = AGGREGATES[name]
        partials_table = f"{name}_months"
        if month_filter is None:
            partials_df = _compute_monthly_partials(table, facts_df)
        else:
            partials_df = _compute_monthly_partials(
                table, facts_df.filter(month_filter)
            )
            partials_df = partials_df.unionByName(
                warehouse.read(partials_table).filter(~month_filter)
            )
        warehouse.replace(partials_table, partials_df)
        final_exprs = [
            expr(f"{_get_partial_and_final_exprs(measure)[1]} AS {measure}")
            for measure in table.measures
        ]
        warehouse.replace_rows(
            name, warehouse.read(partials_table).groupBy(*table.keys).agg(*final_exprs)
        )

    with overridden_settings(warehouse.spark, SKETCH_SETTINGS):
        run_concurrently(warehouse.spark, write_aggregate, AGGREGATES)


def _compute_monthly_partials(table: Aggregate, facts_df: DataFrame) -> DataFrame:
    keys = dict.fromkeys([*FACT_PARTITIONS, *table.keys])
    partial_exprs = [
        expr(f"{_get_partial_and_final_exprs(measure)[0]} AS {measure}")
        for measure in table.measures
    ]
    return facts_df.select("*", *zone_columns()).groupBy(*keys).agg(*partial_exprs)


def _get_partial_and_final_exprs(measure: str) -> tuple[str, str]:
    """Return the SQL expressions for a measure's monthly partial aggregate and its final rollup."""
    agg_function, _, args_sql = MEASURES[measure].partition("(")
    if agg_function == "avg":
        partial_expr = f"struct(sum({args_sql} AS total, count({args_sql} AS known)"
        return partial_expr, f"try_divide(sum({measure}.total), sum({measure}.known))"
    # Medians cannot be rolled up, so they are only published for groups within a single month.
    return (
        MEASURES[measure],
        f"{'sum' if agg_function in ('count', 'sum') else 'max'}({measure})",
    )
