"""Silver layer: validated trips with derived columns for reporting and modeling."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from farehouse.functions import rules
from farehouse.functions.trips import (
    calendar_parts,
    time_period,
    trip_duration_minutes,
    trip_type,
    unit_fare,
)
from farehouse.operators.frames import alias_columns
from farehouse.plans.bronze import BRONZE
from farehouse.sources.inputs import read_input
from farehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SILVER = "silver"
QUARANTINE = "quarantine"


def clean_trips(trips: DataFrame) -> DataFrame:
    """Filter to valid trips and add the nine derived columns without a shuffle.

    Source columns are unchanged and rows are not deduplicated. Supports streaming DataFrames.
    """
    fare = col("fare_amount")
    miles = col("trip_distance")
    time_cols = {
        "trip_duration_minutes": trip_duration_minutes(),
        **calendar_parts(col("pickup_datetime")),
    }
    pricing_cols = {
        "fare_per_mile": unit_fare(fare, miles),
        "fare_per_minute": unit_fare(fare, col("trip_duration_minutes")),
        "trip_type": trip_type(miles),
        "time_period": time_period(col("pickup_hour")),
    }
    return (
        trips.filter(rules.passes_rules())
        .withColumns(time_cols)
        .withColumns(pricing_cols)
    )


def get_rejected_trips(trips: DataFrame) -> DataFrame:
    """Return exactly the trips that ``clean_trips`` drops, each with its ``failed_rules``."""
    failed_rules = rules.matching_condition_names(rules.rule_violations())
    return trips.filter(rules.is_rejected()).withColumn("failed_rules", failed_rules)


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver rows lazily from a data directory, allowing column pruning."""
    return clean_trips(read_input(spark, data_dir, "trips"))


def build_silver(
    warehouse: Warehouse, bronze_table: str | None = None
) -> dict[str, int]:
    """Overwrite silver from bronze and return the row count remaining after each rule group.

    ``bronze_table`` names a table or view to read instead of the warehouse's bronze table. Counts
    are observed during the write, so the source is scanned only once.
    """
    funnel = Observation()
    observed_df = warehouse.read_upstream(BRONZE, bronze_table).observe(
        funnel, *alias_columns(rules.funnel_counts())
    )
    warehouse.replace_merging_columns(SILVER, clean_trips(observed_df))
    log.info("wrote %s; rows per stage: %s", warehouse.name_of(SILVER), funnel.get)
    return funnel.get


def build_quarantine(warehouse: Warehouse, bronze_table: str | None = None) -> None:
    """Overwrite the quarantine table with the bronze rows that fail validation."""
    warehouse.replace(
        QUARANTINE, get_rejected_trips(warehouse.read_upstream(BRONZE, bronze_table))
    )
