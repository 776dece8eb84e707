"""Incremental gold table updates from a change feed of new, late-arriving and corrected trips.

The highest ``revision`` of each trip takes precedence. It replaces all existing rows with that
``trip_id``, or deletes them if it fails the data quality rules.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from farehouse.files.batch_log import UpdateLog
from farehouse.files.scratch import materialize, short_lived_scratch
from farehouse.functions.geo import PICKUP_ZONE, zone_columns
from farehouse.functions.rules import is_rejected
from farehouse.operators.joins import broadcast_if_small
from farehouse.operators.revisable_totals import IncrementalTotals
from farehouse.operators.selection import get_latest_revisions, filter_to_reported_trips
from farehouse.plans.gold import FACT_TABLE, ZONE_TABLE
from farehouse.plans.months import (
    build_month_filter,
    get_month_partitions,
    publish_all_months,
    publish_months,
)
from farehouse.plans.silver import SILVER, clean_trips
from farehouse.schemas import FACT_COLUMNS, FACT_PARTITIONS
from farehouse.sources.partitions import Partition, PartitionedTable
from farehouse.sources.warehouse import Warehouse

KEYED_FACT_TABLE = "gold_fact_table_by_trip"
KEYED_FACT_COLUMNS = ("trip_id", *FACT_COLUMNS)


def apply_feed(
    warehouse: Warehouse, feed: DataFrame, silver_table: str | None = None
) -> None:
    """Apply a change feed to all six gold tables, keeping them consistent with each other.

    The first feed after a silver build or gold publish bootstraps from silver, or from the table or
    view ``silver_table``. To recover from an interrupted run, apply the same feed again.
    """
    marker_paths = [
        f"{warehouse.path_of(table)}/_takes_feeds" for table in (SILVER, FACT_TABLE)
    ]
    if not all(map(warehouse.storage.exists, marker_paths)):
        write_keyed_facts(warehouse, warehouse.read_upstream(SILVER, silver_table))
        publish_all_months(warehouse, warehouse.read(KEYED_FACT_TABLE))
        for table in (SILVER, FACT_TABLE):
            warehouse.storage.touch(f"{warehouse.path_of(table)}/_takes_feeds")
    merge_into_facts(warehouse, feed, partial(publish_months, warehouse))


def write_keyed_facts(warehouse: Warehouse, silver_df: DataFrame) -> None:
    """Overwrite the keyed fact table, which retains ``trip_id`` as the merge key for corrections."""
    warehouse.replace_rows(
        KEYED_FACT_TABLE, silver_df.select(*KEYED_FACT_COLUMNS), FACT_PARTITIONS
    )


@short_lived_scratch()
def merge_into_facts(
    warehouse: Warehouse,
    feed: DataFrame,
    pass_on: Callable[[list[Partition], DataFrame], None] | None = None,
) -> list[Partition]:
    """Upsert and delete trips by ``trip_id``, and return the rewritten (year, month) partitions.

    Unaffected partitions are not rewritten. Merged revisions are logged with the table, so replaying
    a feed or receiving a lower revision later is a no-op.

    The ``pass_on`` callback receives the changed partitions and their new rows before the table is
    written. Revisions are logged last, so a merge interrupted at any point is safe to retry.
    """
    table = PartitionedTable(warehouse, KEYED_FACT_TABLE, FACT_PARTITIONS)
    target_df = table.read()
    revisions_df = feed.select("trip_id", "revision")
    log_dir = f"{warehouse.path_of(KEYED_FACT_TABLE)}/_revisions"
    revision_log = UpdateLog(warehouse.spark, log_dir, revisions_df.schema, ["trip_id"])

    applied_df = revision_log.read(narrow=lambda df: filter_to_reported_trips(df, feed))
    updates_df = materialize(
        get_latest_revisions(feed)
        .join(applied_df.toDF("trip_id", "merged_revision"), "trip_id", "left")
        .filter("merged_revision IS NULL OR revision > merged_revision")
    )
    upserts_df = clean_trips(updates_df).select(*target_df.columns)
    changed_months = get_month_partitions(
        upserts_df.unionByName(filter_to_reported_trips(target_df, updates_df))
    )
    if changed_months:
        updated_ids_df = broadcast_if_small(updates_df.select("trip_id"))
        unchanged_df = target_df.filter(build_month_filter(changed_months)).join(
            updated_ids_df, "trip_id", "left_anti"
        )
        if pass_on:
            pass_on(changed_months, unchanged_df.unionByName(upserts_df))
        table.replace_partitions(changed_months, unchanged_df.unionByName(upserts_df))
    revision_log.append(updates_df.select(*revisions_df.columns))
    return changed_months


def update_zone_table(
    warehouse: Warehouse, history_df: DataFrame, feed: DataFrame
) -> DataFrame:
    """Apply a change feed to the zone table only, and return it with each zone's ``count_change``.

    Use this when no other gold table is published; ``apply_feed`` keeps all six in sync.
    ``history_df`` is the silver data that the feed corrects. The first call after a silver build
    initializes the zone table from it, and later calls aggregate only the trips in the feed.
    Previously applied revisions are ignored, even if feeds arrive out of order.
    """
    measures = ("trip_distance", "total_amount")
    columns = ("trip_id", *zone_columns(), *measures)
    updates_df = feed.select(*columns, "revision", (~is_rejected()).alias("counts"))
    history_df = history_df.select(*columns)
    state_dir = _get_silver_sidecar_path(warehouse, "zone_totals")
    totals = IncrementalTotals(state_dir, updates_df, PICKUP_ZONE, measures)
    if not totals.steps():
        totals.open_with(history_df)
        warehouse.replace_rows(ZONE_TABLE, _to_zone_table(totals.read()))

    last_batch_id = totals.steps()[-1]
    totals.apply(updates_df, last_batch_id + 1, history_df)
    warehouse.replace_rows(ZONE_TABLE, _to_zone_table(totals.read()))

    previous_counts_df = totals.read(last_batch_id).select(*PICKUP_ZONE, "trips")
    return (
        warehouse.read(ZONE_TABLE)
        .join(previous_counts_df, list(PICKUP_ZONE), "left")
        .withColumn("count_change", col("pickup_count") - zeroifnull("trips"))
        .drop("trips")
    )


def _get_silver_sidecar_path(warehouse: Warehouse, name: str) -> str:
    """Return a path under silver that readers ignore and that is deleted when silver is overwritten."""
    return f"{warehouse.path_of(SILVER)}/_{name}"


def _to_zone_table(totals_df: DataFrame) -> DataFrame:
    return totals_df.selectExpr(
        *PICKUP_ZONE,
        "trips AS pickup_count",
        "trip_distance / trips AS avg_distance",
        "total_amount AS total_revenue",
    )
