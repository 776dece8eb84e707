"""Query entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans import queries as warehouse_queries
from farehouse.plans.silver import read_clean_trips
from farehouse.reports import demand, quality, revenue, routes
from farehouse.sources.inputs import read_input
from farehouse.sources.warehouse import Warehouse


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips remaining after each group of quality rules."""
    return quality.funnel(read_input(spark, data_dir, "trips"))


def quality_by_vendor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected trips and violations of each rule per vendor and month."""
    return quality.count_failures_by_vendor_month(read_input(spark, data_dir, "trips"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, NaN and distinct counts and the range of each raw column."""
    return quality.compute_column_profile(read_input(spark, data_dir, "trips"))


def repeated_trips_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trips that reach silver and the resulting overcounted revenue."""
    return quality.find_duplicate_trips(read_input(spark, data_dir, "trips"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver trips per time period and per trip type, sorted by feature and category."""
    silver = read_clean_trips(spark, data_dir)
    counts = quality.count_categories(silver, ["time_period", "trip_type"])
    return counts.orderBy("feature", "category")


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences in cents between totals and itemized charges, per vendor and month."""
    return quality.fare_reconciliation(read_clean_trips(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trips and revenue by vendor, payment type, trip type and time period."""
    return revenue.cube(read_clean_trips(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's daily, 7-day and month-to-date revenue and week-over-week ratio."""
    return revenue.compute_daily_trend(read_clean_trips(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip share, revenue and tip rate for the five payment methods."""
    return revenue.compute_payment_mix(read_clean_trips(spark, data_dir))


def fact_quarter_comparison(
    spark: SparkSession, data_dir: str, year: int = 2024, quarter: int = 4
) -> DataFrame:
    """Compare a quarter year over year, reading six months of the stored fact table."""
    facts = warehouse_queries.gold_fact_table(spark, data_dir)
    return revenue.compare_quarter_year_over_year(facts, year, quarter)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue that the feed removes and adds, per vendor and month."""
    feed = read_input(spark, data_dir, "trip_feed")
    return revenue.compute_restatement(read_clean_trips(spark, data_dir), feed)


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup cells and their share of all trips."""
    return demand.get_top_zones(read_clean_trips(spark, data_dir))


def top_zones_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup cells per day of week and time period."""
    return demand.top_zones_by_period(read_clean_trips(spark, data_dir))


def zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drop-offs with pickups per cell and hour of day."""
    return demand.compute_zone_balance(read_clean_trips(spark, data_dir))


def demand_surge_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's hourly pickups with the same hour in the previous four weeks."""
    return demand.surge_index(read_clean_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per vendor and day."""
    return demand.compute_peak_concurrent_trips(read_clean_trips(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of busy 0.001-degree cells, with their pickups and revenue."""
    return demand.find_hotspot_regions(read_clean_trips(spark, data_dir))


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, distance, duration and revenue per origin-destination cell pair."""
    return routes.compute_route_flows(read_clean_trips(spark, data_dir))


def approx_route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and 90th percentile trip durations per route and time period."""
    return routes.estimate_duration_quantiles(read_clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cells and routes by month, year and overall from stored monthly sketches."""
    warehouse = Warehouse.scratch(spark)
    sketches = routes.build_monthly_sketches(read_clean_trips(spark, data_dir))
    warehouse.replace_rows(routes.COVERAGE_TABLE, sketches)
    return routes.estimate_coverage(warehouse.read(routes.COVERAGE_TABLE))
