"""Tests for merging correction feeds into warehouse tables."""

from datetime import datetime
from unittest.mock import patch

import pytest
from farehouse.plans import bronze, corrections, gold, months, queries, silver
from farehouse.sources.partitions import PartitionedTable
from tests.compare import assert_same_rows
from tests.samples import make_df, report, trip

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2024, month, 5) for month in range(1, 5))
HISTORY = [
    trip(1, JANUARY),
    trip(2, JANUARY),
    trip(2, JANUARY),
    trip(3, FEBRUARY),
    trip(4, MARCH),
]
# Moves both duplicates of trip 2 to April and invalidates the only February trip.
FEED = [
    report(2, 1, at=APRIL),
    report(3, 1, at=FEBRUARY),
    report(3, 2, trip_distance=0.0),
]
EXPECTED_FACTS = [(1, 1), (2, 4), (4, 3)]


@pytest.fixture
def history(spark, warehouse):
    clean_df = silver.clean_trips(make_df(spark, HISTORY))
    corrections.write_keyed_facts(warehouse, clean_df)
    return clean_df


def merge(warehouse, feed_records):
    return corrections.merge_into_facts(
        warehouse, make_df(warehouse.spark, feed_records, "trip_feed")
    )


def read_facts(warehouse):
    return warehouse.read(corrections.KEYED_FACT_TABLE).select(
        "trip_id", "pickup_month"
    )


def test_merge_rewrites_only_affected_partitions(warehouse, history):
    files_before = set(read_facts(warehouse).inputFiles())
    assert merge(warehouse, FEED) == [(2024, 1), (2024, 2), (2024, 4)]
    assert_same_rows(read_facts(warehouse), EXPECTED_FACTS)
    [unchanged_file] = files_before & set(read_facts(warehouse).inputFiles())
    assert "pickup_month=3" in unchanged_file


def test_merge_ignores_duplicate_and_stale_revisions(warehouse, history):
    merge(warehouse, FEED)
    assert merge(warehouse, FEED) == []
    assert merge(warehouse, [report(2, 0, at=JANUARY), report(3, 1, at=FEBRUARY)]) == []
    assert_same_rows(read_facts(warehouse), EXPECTED_FACTS)


def test_merge_recovers_all_rows_after_interrupted_partition_swap(
    warehouse, history, monkeypatch
):
    def fail_after_clearing_january(table, manifest):
        table._empty("pickup_year=2024, pickup_month=1")
        raise InterruptedError

    with monkeypatch.context() as patcher:
        patcher.setattr(PartitionedTable, "_swap", fail_after_clearing_january)
        with pytest.raises(InterruptedError):
            merge(warehouse, FEED)
    assert_same_rows(read_facts(warehouse), [(3, 2), (4, 3)])

    merge(warehouse, FEED)
    assert_same_rows(read_facts(warehouse), EXPECTED_FACTS)


def test_zone_table_handles_out_of_order_revisions(spark, warehouse):
    history_df = silver.clean_trips(
        make_df(spark, [trip(1), trip(2, pickup_latitude=10.0)])
    )

    def update_zones(*feed_records):
        feed_df = make_df(spark, list(feed_records), "trip_feed")
        zones_df = corrections.update_zone_table(warehouse, history_df, feed_df)
        return zones_df.select(
            "pickup_zone_lat", "pickup_count", "total_revenue", "count_change"
        )

    zone_change = report(2, 2, total_amount=7.5)
    assert_same_rows(update_zones(zone_change), [(38.6, 2, 20.0, 1)])
    assert_same_rows(
        update_zones(zone_change, report(2, 1, pickup_latitude=20.0)),
        [(38.6, 2, 20.0, 0)],
    )
    assert_same_rows(update_zones(report(2, 3, minutes=0)), [(38.6, 1, 12.5, -1)])


def test_correction_state_resets_after_silver_rebuild(spark, warehouse):
    feed_df = make_df(spark, FEED, "trip_feed")
    for trips in (HISTORY, [*HISTORY, trip(5, MARCH)]):
        bronze.write_bronze(warehouse, make_df(spark, trips))
        silver.build_silver(warehouse)
        corrections.apply_feed(warehouse, feed_df)
    assert_same_rows(read_facts(warehouse), [*EXPECTED_FACTS, (5, 3)])
    assert warehouse.read(gold.ZONE_TABLE).first().pickup_count == 4
    assert warehouse.read(silver.SILVER).count() == 6


def test_gold_tables_are_consistent_after_failure_and_feed_replay(spark, warehouse):
    bronze.write_bronze(warehouse, make_df(spark, HISTORY))
    silver.build_silver(warehouse)
    feed_df = make_df(spark, FEED, "trip_feed")
    corrections.apply_feed(warehouse, feed_df.limit(0))
    files_before = set(warehouse.read(gold.FACT_TABLE).inputFiles())
    with patch.object(months, "_roll_up", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            corrections.apply_feed(warehouse, feed_df)
    for _ in range(2):
        corrections.apply_feed(warehouse, feed_df)
        totals_df = gold.summarize_gold_tables(warehouse).select(
            "trip_count", "revenue"
        )
        assert_same_rows(totals_df, [(3, 37.5)] * 6)
    [unchanged_file] = files_before & set(warehouse.read(gold.FACT_TABLE).inputFiles())
    assert "pickup_month=3" in unchanged_file
