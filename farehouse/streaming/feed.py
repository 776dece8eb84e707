"""Streaming aggregations over the trip feed, where reports may be resent, corrected or voided."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, to_date, when, window

from farehouse.functions.clock import hour_start, seconds_between
from farehouse.functions.geo import PICKUP_ZONE, zone_columns
from farehouse.functions.measures import measures
from farehouse.functions.numeric import combine_partial_sums, split_retractable_parts
from farehouse.functions.rules import is_rejected, passes_rules
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.job import StreamJob, create_update_job, deduplicate_stream
from farehouse.streaming.revisions import build_revision_changelog

VENDOR_TOTALS_TABLE = "live_vendor_totals"
ZONE_DEMAND_TABLE = "live_zone_demand"
FEED_HEALTH_TABLE = "live_feed_health"


def vendor_totals_job(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Create a job that computes daily vendor totals from the highest revision of each trip."""
    keys = ["vendor_id", "pickup_date"]
    reports = feed.select(
        "trip_id",
        "revision",
        (~is_rejected()).alias("counts"),
        "vendor_id",
        to_date("pickup_datetime").alias("pickup_date"),
        "total_amount",
    )
    sign = col("sign")
    amount_parts = split_retractable_parts("total_amount")
    totals = (
        build_revision_changelog(reports)
        .filter("counts")
        .groupBy(*keys)
        .agg(
            F.sum(sign).alias("trip_count"),
            F.sum(when(col("revision") > 0, sign).otherwise(0)).alias(
                "corrected_trips"
            ),
            *(F.sum(sign * part).alias(name) for name, part in amount_parts.items()),
        )
        .withColumn("revenue", combine_partial_sums("total_amount"))
        .drop(*amount_parts)
    )
    return create_update_job(
        warehouse, VENDOR_TOTALS_TABLE, totals, keys, alive="trip_count > 0"
    )


def zone_demand_job(
    warehouse: Warehouse,
    feed: DataFrame,
    length: str = "60 minutes",
    every: str = "15 minutes",
    remember: str | None = None,
) -> StreamJob:
    """Create a job that aggregates pickups and revenue per zone over sliding windows.

    Only the first valid original report (revision 0) of each trip is counted.
    """
    original_reports = feed.filter((col("revision") == 0) & passes_rules()).select(
        "trip_id", *zone_columns(), "pickup_datetime", "total_amount"
    )
    windowed_demand = (
        deduplicate_stream(original_reports, ["trip_id"], remember)
        .groupBy(*PICKUP_ZONE, window("pickup_datetime", length, every))
        .agg(*measures("pickups", "revenue"))
        .selectExpr(
            *PICKUP_ZONE,
            "window.start AS window_start",
            "window.end AS window_end",
            "pickups",
            "revenue",
        )
    )
    return create_update_job(
        warehouse, ZONE_DEMAND_TABLE, windowed_demand, [*PICKUP_ZONE, "window_start"]
    )


def feed_health_job(
    warehouse: Warehouse, feed: DataFrame, remember: str | None = None
) -> StreamJob:
    """Create a job that computes feed health metrics per arrival hour and vendor.

    Tracks counts of rows, distinct reports, corrections and rejects, plus the maximum delay.
    """
    keys = ["received_hour", "vendor_id"]
    received_at = col("received_at")
    delay = seconds_between(col("dropoff_datetime"), received_at)
    reports = feed.select(
        hour_start(received_at).alias("received_hour"),
        "vendor_id",
        "trip_id",
        "revision",
        is_rejected().alias("rejected"),
        when((col("revision") == 0) & passes_rules(), delay).alias("delay"),
    )
    # Union the deduplicated reports with just the grouping keys of every row, so one aggregation
    # can count both distinct reports and total rows.
    unique_reports = deduplicate_stream(reports, ["trip_id", "revision"], remember)
    metrics = (
        unique_reports.unionByName(reports.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count_if(isnull("rejected")).alias("row_count"),
            count("rejected").alias("reports"),
            count_if(col("revision") > 0).alias("corrections"),
            count_if("rejected").alias("rejected_reports"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return create_update_job(warehouse, FEED_HEALTH_TABLE, metrics, keys)
