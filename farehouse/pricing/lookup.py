"""Build, publish and backtest the lookup table of recommended fares."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from farehouse.files.scratch import materialize
from farehouse.functions.bands import fare_label
from farehouse.functions.measures import measures
from farehouse.functions.numeric import is_finite
from farehouse.functions.trips import picked_up_before, time_period
from farehouse.operators.joins import join_lookup_table
from farehouse.operators.quantiles import quantile, value_counts, with_ranks
from farehouse.plans.silver import SILVER
from farehouse.pricing.fares import FARE, Bands, compute_fare_bands, is_model_row
from farehouse.sources.warehouse import Warehouse

LOOKUP_TABLE = "gold_pricing_lookup"
LOOKUP_KEYS = ("pickup_dayofweek", "pickup_hour", "trip_type", "vendor_id")
RECOMMENDED = "recommended_fare_per_mile"


def build_pricing_lookup(silver_df: DataFrame) -> DataFrame:
    """Compute the median fare per mile and its class by day of week, hour, trip type and vendor.

    A single scan produces the fare counts for both the medians and the class thresholds.
    """
    model_row_count = count_if(is_model_row())
    counts = materialize(
        value_counts(silver_df, FARE, LOOKUP_KEYS, model_copies=model_row_count)
    )
    bands = Bands.of(compute_fare_bands(counts, weight="model_copies"))
    # Medians and thresholds are interpolated; round to six decimals so equal values compare equal.
    p33, p66 = (
        F.round(lit(threshold).cast("double"), 6) for threshold in bands.thresholds
    )
    return _compute_median_fares(counts).select(
        "pickup_dayofweek",
        "pickup_hour",
        time_period(col("pickup_hour")).alias("time_period"),
        "trip_type",
        "vendor_id",
        "trip_count",
        RECOMMENDED,
        fare_label(F.round(RECOMMENDED, 6), p33, p66).alias("fare_label"),
    )


def publish_lookup(warehouse: Warehouse, silver_table: str | None = None) -> None:
    """Overwrite the pricing lookup table from silver, or from ``silver_table`` if given."""
    silver_df = warehouse.read_upstream(SILVER, silver_table)
    warehouse.replace_rows(LOOKUP_TABLE, build_pricing_lookup(silver_df))


def backtest(silver_df: DataFrame, split_date: date) -> DataFrame:
    """Quote trips on or after ``split_date`` from earlier trips' medians and summarize errors."""
    is_train = picked_up_before(split_date)
    fare = col("fare_amount")
    lookup = _compute_median_fares(
        value_counts(silver_df.filter(is_train), FARE, LOOKUP_KEYS)
    ).drop("trip_count")
    quote = col("trip_distance") * col(RECOMMENDED)
    return (
        join_lookup_table(
            silver_df.filter(~is_train & is_finite(fare)), lookup, LOOKUP_KEYS
        )
        .groupBy("trip_type", "time_period")
        .agg(
            *measures("trip_count"),
            count(quote).alias("quoted_trips"),
            F.sum(when(quote.isNotNull(), fare)).alias("charged_fares"),
            F.sum(quote).alias("quoted_fares"),
            avg(F.abs(quote - fare)).alias("mean_abs_error"),
        )
    )


def _compute_median_fares(counts: DataFrame) -> DataFrame:
    """Compute ``trip_count`` and the exact median fare per mile for each lookup key."""
    return (
        with_ranks(counts, FARE, LOOKUP_KEYS)
        .groupBy(*LOOKUP_KEYS)
        .agg(
            F.sum("copies").alias("trip_count"), quantile(FARE, 0.5).alias(RECOMMENDED)
        )
    )
