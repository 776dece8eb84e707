"""Taxi demand reports by location and time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    dayofweek,
    desc,
    explode,
    floor,
    hour,
    lit,
    max_by,
    min_by,
    row_number,
    shiftleft,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from farehouse.files.scratch import materialize
from farehouse.functions.clock import hour_start, to_epoch_seconds
from farehouse.functions.geo import (
    PICKUP_ZONE,
    cell_coordinates,
    grid_cell_id,
    grid_width,
    zone_columns,
)
from farehouse.functions.measures import measures
from farehouse.operators.components import aggregate_components
from farehouse.operators.frames import explode_records, sum_columns
from farehouse.operators.joins import null_safe_join
from farehouse.operators.selection import get_top_n_per_group
from farehouse.plans.gold import by_zone

_SWEEP_BLOCK_SECONDS = 900


def _order_by_pickups_desc() -> list[Column | str]:
    return [desc("pickup_count"), *PICKUP_ZONE]


def get_top_zones(silver: DataFrame, count: int = 5) -> DataFrame:
    """Return the busiest pickup cells in rank order, with their share of all trips."""
    zones = materialize(by_zone(silver))
    share = col("pickup_count") / zones.agg(F.sum("pickup_count")).scalar()
    top_zones = zones.orderBy(*_order_by_pickups_desc()).limit(count)
    return (
        get_top_n_per_group(top_zones, _order_by_pickups_desc(), count, "zone_rank")
        .select("zone_rank", *zones.columns, share.alias("trip_share"))
        .orderBy("zone_rank")
    )


def top_zones_by_period(
    silver: DataFrame,
    count: int = 5,
    period: Sequence[str] = ("pickup_dayofweek", "time_period"),
) -> DataFrame:
    """Return the busiest pickup cells per period, with their share of that period's trips."""
    zones = silver.groupBy(*period, *zone_columns()).agg(*measures("pickup_count"))
    totals = zones.groupBy(*period).agg(F.sum("pickup_count").alias("trips"))
    top_zones = get_top_n_per_group(
        zones, _order_by_pickups_desc(), count, "zone_rank", by=period
    )
    return null_safe_join(top_zones, totals, period).selectExpr(
        *period,
        "zone_rank",
        *PICKUP_ZONE,
        "pickup_count",
        "pickup_count / trips AS trip_share",
    )


def compute_zone_balance(silver: DataFrame) -> DataFrame:
    """Compute net inflow (drop-offs minus pickups) per cell and hour of day.

    A high net inflow shows where cabs accumulate.
    """

    def build_event(endpoint: str, **counts: int) -> dict[str, Column | int]:
        lat, lng = zone_columns(endpoint)
        return {
            "zone_lat": lat,
            "zone_lng": lng,
            "hour_of_day": hour(f"{endpoint}_datetime"),
        } | counts

    events = [
        build_event("pickup", pickups=1, dropoffs=0),
        build_event("dropoff", pickups=0, dropoffs=1),
    ]
    return (
        silver.select(explode_records(events))
        .groupBy("zone_lat", "zone_lng", "hour_of_day")
        .agg(*sum_columns(["pickups", "dropoffs"]))
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )


def surge_index(silver: DataFrame, weeks: int = 4) -> DataFrame:
    """Divide each cell's hourly pickups by its mean for the same hour in the preceding weeks.

    Each window partition covers one cell and one hour of the week, so it has one row per week.
    """
    start = col("hour_start")
    baseline_window = (
        Window.partitionBy(*PICKUP_ZONE, dayofweek(start), hour(start))
        .orderBy(unix_date(start.cast("date")))
        .rangeBetween(-7 * weeks, -7)
    )
    return (
        silver.groupBy(
            *zone_columns(), hour_start(col("pickup_datetime")).alias("hour_start")
        )
        .agg(*measures("pickups"))
        .withColumn(
            "usual_pickups", zeroifnull(F.sum("pickups").over(baseline_window)) / weeks
        )
        .withColumn("surge_index", try_divide("pickups", "usual_pickups"))
    )


def compute_peak_concurrent_trips(silver: DataFrame) -> DataFrame:
    """Find the peak concurrent trips at any pickup, and its first occurrence, per vendor and day.

    Uses a sweep line: concurrency is the running total of starts minus ends, so each trip produces
    two events regardless of duration. Each 15-minute block is independently reduced to one row.
    Only those rows (about 35,000 a year) enter the per-vendor window that accumulates the total
    across blocks.
    """
    events = [
        {"instant": col("pickup_datetime"), "pickups": 1, "change": 1},
        {"instant": col("dropoff_datetime"), "pickups": 0, "change": -1},
    ]
    event_totals = (
        silver.select("vendor_id", explode_records(events))
        .groupBy("vendor_id", "instant")
        .agg(*sum_columns(["pickups", "change"]))
    )
    cumulative_window = Window.partitionBy("vendor_id").orderBy("block")
    block_offset = F.sum("change").over(cumulative_window) - col("change")
    return (
        _aggregate_sweep_blocks(event_totals)
        .withColumn("under_way", block_offset + col("rise"))
        .filter("pickups > 0")
        .groupBy("vendor_id", to_date("instant").alias("pickup_date"))
        .agg(
            *sum_columns(["pickups"]),
            F.max("under_way").alias("peak_trips"),
            min_by("instant", struct(-col("under_way"), "instant")).alias("peak_at"),
        )
    )


def _aggregate_sweep_blocks(event_totals: DataFrame) -> DataFrame:
    """Aggregate events per vendor and 15-minute block.

    Returns the block totals, the maximum running total at a pickup (``rise``) and its timestamp.
    """
    block = floor(to_epoch_seconds(col("instant")) / _SWEEP_BLOCK_SECONDS)
    block_window = Window.partitionBy("block", "vendor_id").orderBy("instant")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sweep_columns = {
        "rise": when(col("pickups") > 0, F.sum("change").over(cumulative_window)),
        "step": row_number().over(cumulative_window),
    }
    # Prefer the highest rise, then the earliest step. Pack both into one number, because a struct
    # key would disable codegen for the aggregation.
    peak_sort_key = shiftleft("rise", 31) - col("step")
    return (
        event_totals.withColumn("block", block)
        .withColumns(sweep_columns)
        .groupBy("vendor_id", "block")
        .agg(
            *sum_columns(["pickups", "change"]),
            F.max("rise").alias("rise"),
            max_by("instant", peak_sort_key).alias("instant"),
        )
    )


def find_hotspot_regions(silver: DataFrame, places: int = 3) -> DataFrame:
    """Find connected components of adjacent cells with above-average pickup counts.

    Each region is identified by the coordinates of its busiest cell.
    """
    cells = materialize(
        silver.groupBy(grid_cell_id(places=places).alias("node")).agg(
            *measures("pickup_count", "total_revenue")
        )
    )
    busy_cells = cells.filter(
        col("pickup_count") > cells.agg(avg("pickup_count")).first()[0]
    )

    # Checking only the eastern and three northern neighbours yields each adjacent pair once.
    width = grid_width(places)
    neighbours = array(
        *(col("node") + offset for offset in (1, width - 1, width, width + 1))
    )
    edges = busy_cells.select("node", explode(neighbours).alias("neighbour")).join(
        busy_cells.select(col("node").alias("neighbour")), "neighbour", "left_semi"
    )

    metrics = ["cell_count", "pickup_count", "total_revenue"]
    peak = struct((-col("pickup_count")).alias("negated"), col("node").alias("cell"))
    regions = aggregate_components(
        busy_cells.withColumns({"cell_count": lit(1).cast("long"), "peak": peak}),
        edges,
        [*sum_columns(metrics), F.min("peak").alias("peak")],
    )
    lat, lng = cell_coordinates(col("peak.cell"), places)
    return regions.select(lat.alias("peak_lat"), lng.alias("peak_lng"), *metrics)
