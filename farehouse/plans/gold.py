"""Gold layer: the aggregate tables and fact table used by dashboards."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from farehouse.functions.geo import PICKUP_ZONE, zone_columns
from farehouse.functions.measures import MEASURES, measures
from farehouse.operators.frames import sum_columns, union_all
from farehouse.plans.silver import SILVER
from farehouse.schemas import FACT_COLUMNS, FACT_PARTITIONS
from farehouse.session import overridden_settings, run_concurrently
from farehouse.sources.warehouse import Warehouse

FACT_TABLE = "gold_fact_table"
ZONE_TABLE = "gold_by_zone"

HOURLY_KEYS = ("pickup_year", "pickup_month", "pickup_dayofweek", "pickup_hour")
HOURLY_MEASURES = (
    "total_trips",
    "avg_distance",
    "avg_fare",
    "total_revenue",
    "avg_passengers",
)
VENDOR_MEASURES = (*HOURLY_MEASURES[:3], "avg_passengers", "total_revenue", "avg_tip")
# The year is omitted to aggregate across years.
TEMPORAL_PATTERN_KEYS = ("pickup_month", "pickup_dayofweek", "time_period")
_COMMON_MEASURES = ("trip_count", "revenue", "avg_amount")

# By default, sketch aggregates fall back to sort-based aggregation above 128 groups per task.
# A year has only 2,016 hourly groups, so raise the threshold.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "25000"}


@dataclass(frozen=True)
class Aggregate:
    """A gold table of ``measures`` grouped by ``keys``. Vendors and payment types are not normalized."""

    keys: Sequence[str]
    measures: Sequence[str]

    def __call__(self, silver_df: DataFrame) -> DataFrame:
        """Aggregate a batch or streaming DataFrame of trips."""
        keys = zone_columns() if self.keys == PICKUP_ZONE else self.keys
        return silver_df.groupBy(*keys).agg(*measures(*self.measures))

    def name_for(self, measure: str) -> str | None:
        """Return this table's column name for ``measure``, or None if it has no equivalent."""
        return next(
            (name for name in self.measures if MEASURES[name] == MEASURES[measure]),
            None,
        )


by_hour = Aggregate(HOURLY_KEYS, (*HOURLY_MEASURES, "median_duration"))
by_zone = Aggregate(PICKUP_ZONE, ("pickup_count", "avg_distance", "total_revenue"))
by_vendor = Aggregate(("vendor_id",), VENDOR_MEASURES)
temporal_patterns = Aggregate(
    TEMPORAL_PATTERN_KEYS, ("trip_count", "avg_fare", "revenue")
)
payment_analysis = Aggregate(
    ("payment_type",), ("payment_count", "avg_amount", "avg_tip", "total_revenue")
)

AGGREGATES = {
    "gold_by_hour": by_hour,
    ZONE_TABLE: by_zone,
    "gold_by_vendor": by_vendor,
    "gold_temporal_patterns": temporal_patterns,
    "gold_payment_analysis": payment_analysis,
}
GOLD_TABLES = (*AGGREGATES, FACT_TABLE)


def select_fact_columns(silver_df: DataFrame) -> DataFrame:
    """Select the reporting columns of the fact table, with one row per trip."""
    return silver_df.select(*FACT_COLUMNS)


def publish(
    warehouse: Warehouse,
    tables: Sequence[str] = GOLD_TABLES,
    silver_table: str | None = None,
) -> None:
    """Overwrite the given gold tables from a single snapshot of silver.

    ``silver_table`` names a table or view to read instead of the warehouse's silver table. If a
    table's schema differs from the new data, it is left unchanged and ``SchemaMismatchError`` is raised.
    """
    silver_df = warehouse.read_upstream(SILVER, silver_table)

    def write_table(name: str) -> None:
        if name == FACT_TABLE:
            warehouse.replace_rows(
                name, select_fact_columns(silver_df), FACT_PARTITIONS
            )
        else:
            warehouse.replace_rows(name, AGGREGATES[name](silver_df))

    with overridden_settings(warehouse.spark, SKETCH_SETTINGS):
        run_concurrently(warehouse.spark, write_table, tables)


def summarize_gold_tables(warehouse: Warehouse) -> DataFrame:
    """Return each gold table's row count, trip count and revenue.

    Trip count and revenue should reconcile across all tables.
    """
    return union_all(
        _normalize_measure_names(name, warehouse.read(name)).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum("trip_count")).alias("trip_count"),
            zeroifnull(F.sum("revenue")).alias("revenue"),
        )
        for name in GOLD_TABLES
    )


def union_gold_tables(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Union the aggregate tables and the fact table's monthly totals, tagged with ``table_name``."""
    tables = {
        name: _normalize_measure_names(name, read_table(name)) for name in GOLD_TABLES
    }
    monthly_df = (
        tables[FACT_TABLE]
        .groupBy(*FACT_PARTITIONS)
        .agg(*sum_columns(["trip_count", "revenue"]))
    )
    tagged_dfs = (
        df.withColumn("table_name", lit(name))
        for name, df in (tables | {FACT_TABLE: monthly_df}).items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    keys = [*HOURLY_KEYS, "time_period", *PICKUP_ZONE, "vendor_id", "payment_type"]
    other_measures = ["avg_distance", "avg_passengers", "avg_tip", "median_duration"]
    return combined_df.select("table_name", *keys, *_COMMON_MEASURES, *other_measures)


def _normalize_measure_names(table_name: str, df: DataFrame) -> DataFrame:
    """Standardize a gold table's column names for trip count, revenue and average amount."""
    if table_name == FACT_TABLE:
        return df.withColumns({"trip_count": lit(1), "revenue": col("total_amount")})
    rename_map = {
        AGGREGATES[table_name].name_for(measure): measure
        for measure in _COMMON_MEASURES
    }
    return df.toDF(*(rename_map.get(column, column) for column in df.columns))
