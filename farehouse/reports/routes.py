"""Origin-destination reports for routes between grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftleft,
    substring_index,
)

from farehouse.files.scratch import materialize
from farehouse.functions.clock import month_start
from farehouse.functions.geo import PICKUP_ZONE, grid_cell_id, zone_columns
from farehouse.functions.measures import measures
from farehouse.operators.frames import sum_columns
from farehouse.operators.joins import with_group_totals

COVERAGE_TABLE = "route_coverage_sketches"

# Duration quantiles have a relative rank error of at most 1/1,000.
_DURATION_ACCURACY = 1_000
# 2 ** 14 buckets: about 16 KB per sketch and a standard error below 1%.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = ("pickup_cells", "routes")


def compute_route_flows(silver: DataFrame) -> DataFrame:
    """Build the origin-destination table, with each route's share of the trips from its origin."""
    routes = silver.groupBy(*zone_columns("pickup"), *zone_columns("dropoff")).agg(
        *measures("trip_count", "avg_distance", "avg_duration", "total_revenue")
    )
    return with_group_totals(
        materialize(routes), PICKUP_ZONE, origin_trips="trip_count"
    ).select(*routes.columns, expr("trip_count / origin_trips AS origin_share"))


def estimate_duration_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile duration in minutes per route and time period."""
    quantiles = percentile_approx(
        "trip_duration_minutes", [0.5, 0.9], _DURATION_ACCURACY
    )
    return silver.groupBy(
        *zone_columns("pickup"), *zone_columns("dropoff"), "time_period"
    ).agg(
        *measures("trip_count"),
        quantiles[0].alias("median_duration"),
        quantiles[1].alias("p90_duration"),
    )


def build_monthly_sketches(silver: DataFrame) -> DataFrame:
    """Compute monthly trip counts and bounded-size HyperLogLog sketches of cells and routes."""
    # Spark evaluates sketch arguments in interpreted mode, so precompute the IDs in a projection.
    encoded_trips = silver.select(
        month_start(col("pickup_datetime")).alias("month_start"),
        grid_cell_id("pickup").alias("pickup_cells"),
        (shiftleft(grid_cell_id("pickup"), 32) + grid_cell_id("dropoff")).alias(
            "routes"
        ),
    )
    sketches = [
        hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in _SKETCH_COLUMNS
    ]
    return encoded_trips.groupBy("month_start").agg(*measures("trip_count"), *sketches)


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cells and routes per month, per year and overall from sketches alone."""
    month = col("month_start").cast("string")
    periods = array(
        substring_index(month, "-", 2), substring_index(month, "-", 1), lit("All")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    ]
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*sum_columns(["trip_count"]), *estimates)
    )
