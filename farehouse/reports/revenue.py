"""Revenue reports by calendar period, vendor and payment method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from farehouse.files.scratch import materialize
from farehouse.functions.clock import month_start
from farehouse.functions.measures import measures
from farehouse.functions.numeric import is_finite
from farehouse.functions.rules import passes_rules
from farehouse.functions.trips import payment_method
from farehouse.operators.frames import alias_columns, sum_columns
from farehouse.operators.joins import broadcast_if_small
from farehouse.operators.selection import get_latest_revisions

CUBE_DIMENSIONS = ("vendor_id", "payment_type", "trip_type", "time_period")


def cube(silver: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and miles for every subset of the dimensions.

    The ``rolled_up`` bitmask distinguishes subtotals from groups with a null key. Trips are
    pre-aggregated at the finest grain before being expanded into the 16 grouping sets.
    """
    metrics = ("trip_count", "total_revenue", "total_miles")
    return (
        silver.groupBy(*CUBE_DIMENSIONS)
        .agg(*measures(*metrics))
        .cube(*CUBE_DIMENSIONS)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sum_columns(metrics))
        .withColumn("avg_fare", col("total_revenue") / col("trip_count"))
        .select(
            "rolled_up",
            *CUBE_DIMENSIONS,
            "trip_count",
            "total_revenue",
            "avg_fare",
            "total_miles",
        )
    )


def compute_daily_trend(silver: DataFrame) -> DataFrame:
    """Compute each vendor's daily, 7-day and month-to-date revenue and week-over-week ratio.

    The windows run over daily totals, so each partition has one row per calendar day.
    """
    daily_totals = silver.groupBy(
        "vendor_id", to_date("pickup_datetime").alias("pickup_date")
    ).agg(*measures("trip_count", "revenue"))
    day_number = unix_date("pickup_date")
    vendor_window = Window.partitionBy("vendor_id").orderBy(day_number)
    month_window = Window.partitionBy(
        "vendor_id", trunc("pickup_date", "month")
    ).orderBy(day_number)
    revenue = F.sum("revenue")
    return daily_totals.withColumns(
        {
            "revenue_7d": revenue.over(vendor_window.rangeBetween(-6, 0)),
            "revenue_month_to_date": revenue.over(month_window),
            "week_ratio": try_divide(
                "revenue", revenue.over(vendor_window.rangeBetween(-7, -7))
            ),
        }
    )


def compute_payment_mix(silver: DataFrame) -> DataFrame:
    """Compute trip share, revenue and tip-to-fare ratio per month and payment method."""
    fare = col("fare_amount")
    tip = col("tip_amount")
    has_valid_amounts = is_finite(fare) & is_finite(tip) & (fare > 0)
    # Aggregate by raw payment type first, so each spelling is normalized only once per month.
    payment_totals = silver.groupBy(
        month_start(col("pickup_datetime")).alias("month_start"), "payment_type"
    ).agg(
        *measures("trip_count", "revenue"),
        F.sum(when(has_valid_amounts, tip)).alias("tips"),
        F.sum(when(has_valid_amounts, fare)).alias("fares"),
    )
    month_trips = F.sum("trip_count").over(Window.partitionBy("month_start"))
    return (
        payment_totals.withColumn("payment_method", payment_method(col("payment_type")))
        .groupBy("month_start", "payment_method")
        .agg(*sum_columns(["trip_count", "revenue", "tips", "fares"]))
        .select(
            "month_start",
            "payment_method",
            "trip_count",
            (col("trip_count") / month_trips).alias("trip_share"),
            "revenue",
            try_divide("tips", "fares").alias("tip_rate"),
        )
    )


def compare_quarter_year_over_year(
    facts: DataFrame, year: int, quarter: int
) -> DataFrame:
    """Compare a quarter with the same quarter of the prior year, per vendor and trip type.

    Partition pruning limits the scan of a stored fact table to six months.
    """
    if quarter not in range(1, 5):
        raise ValueError(f"a quarter is numbered 1 to 4, not {quarter}")
    in_quarter = col("pickup_month").between(3 * quarter - 2, 3 * quarter)
    metrics = {}
    for prefix, target_year in (("", year), ("prior_", year - 1)):
        in_year = col("pickup_year") == target_year
        metrics[f"{prefix}trip_count"] = count_if(in_year)
        metrics[f"{prefix}revenue"] = F.sum(
            when(in_year, col("total_amount")).otherwise(0.0)
        )
    return (
        facts.filter(col("pickup_year").isin(year, year - 1) & in_quarter)
        .groupBy("vendor_id", "trip_type")
        .agg(*alias_columns(metrics))
        .withColumn("revenue_ratio", try_divide("revenue", "prior_revenue"))
    )


def compute_restatement(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the trips and revenue that the feed would remove and add, per month and vendor.

    Previews which published months will change, and by how much, without modifying any table.
    """
    latest_revisions = materialize(get_latest_revisions(feed))
    feed_trip_ids = broadcast_if_small(latest_revisions.select("trip_id"))
    changes = {
        "removed": silver.join(feed_trip_ids, "trip_id", "left_semi"),
        "added": latest_revisions.filter(passes_rules()),
    }
    month = month_start(col("pickup_datetime")).alias("month_start")
    change_dfs, metrics = [], {}
    for action, trips in changes.items():
        change_dfs.append(
            trips.select(month, "vendor_id", col("total_amount").alias(action))
        )
        metrics |= {
            f"{action}_trips": count(action),
            f"{action}_revenue": zeroifnull(F.sum(action)),
        }
    return (
        DataFrame.unionByName(*change_dfs, allowMissingColumns=True)
        .groupBy("month_start", "vendor_id")
        .agg(*alias_columns(metrics))
        .withColumn("revenue_change", col("added_revenue") - col("removed_revenue"))
    )
