"""Tests for the silver layer's validation rules and derived columns."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from farehouse.functions.rules import REQUIRED_COLUMNS
from farehouse.plans import bronze, gold, silver
from tests.compare import assert_same_rows, collect_rows
from tests.samples import edge_case_trips, make_df, trip

VALID_CASES = [
    {"passenger_count": 1},
    {"passenger_count": 8},
    {"total_amount": 0.0},
    {"trip_distance": math.nan},
    {"pickup_latitude": 90.0, "pickup_longitude": 180.0},
    {"dropoff_latitude": -90.0, "dropoff_longitude": -180.0},
    {"pickup_latitude": 0.0, "pickup_longitude": 0.0},
    {"fare_amount": None, "vendor_id": None, "payment_type": None},
    {"at": datetime(2024, 1, 7, 8, 0, 0, 900_000), "minutes": 0.2 / 60},
]
REJECTED_CASES = [
    ({"passenger_count": None}, ["passengers"]),
    ({"passenger_count": 0}, ["passengers"]),
    ({"passenger_count": 9}, ["passengers"]),
    ({"trip_distance": 0.0}, ["distance"]),
    ({"total_amount": -0.01}, ["total"]),
    ({"pickup_latitude": 90.01}, ["coordinates"]),
    ({"dropoff_longitude": None}, ["coordinates"]),
    ({"minutes": 0}, ["duration"]),
    ({"dropoff_datetime": None}, ["duration"]),
    ({"at": datetime(2024, 1, 7, 8, 0, 0, 100_000), "minutes": 0.8 / 60}, ["duration"]),
    ({"minutes": -1, "trip_distance": None}, ["distance", "duration"]),
]


def test_clean_trips_adds_nine_derived_columns(spark):
    raw_df = make_df(spark, [trip()])
    derived_df = silver.clean_trips(raw_df).drop(*raw_df.columns)
    assert collect_rows(derived_df) == [
        (10.0, 2024, 1, 1, 8, 5.0, 1.0, "Medium", "Morning_Rush")
    ]


def test_boundary_values_pass_validation(spark):
    raw_df = make_df(
        spark,
        [trip(trip_id, **overrides) for trip_id, overrides in enumerate(VALID_CASES)],
    )
    assert_same_rows(silver.clean_trips(raw_df).select(*raw_df.columns), raw_df)
    assert silver.get_rejected_trips(raw_df).isEmpty()


def test_rejected_trips_list_failed_rules(spark):
    raw_df = make_df(
        spark,
        [
            trip(trip_id, **overrides)
            for trip_id, (overrides, _) in enumerate(REJECTED_CASES)
        ],
    )
    expected = [(trip_id, rules) for trip_id, (_, rules) in enumerate(REJECTED_CASES)]
    assert_same_rows(
        silver.get_rejected_trips(raw_df).select("trip_id", "failed_rules"), expected
    )
    assert silver.clean_trips(raw_df).isEmpty()


def test_union_of_valid_and_rejected_trips_equals_input(spark):
    raw_df = make_df(spark, edge_case_trips())
    valid_df = silver.clean_trips(raw_df)
    rejected_df = silver.get_rejected_trips(raw_df)
    assert_same_rows(
        valid_df.select(*raw_df.columns).union(rejected_df.select(*raw_df.columns)),
        raw_df,
    )


@pytest.mark.parametrize(
    "fare, miles, per_mile",
    [(2.01, 2.0, 1.01), (-5.0, 2.0, -2.5), (170.0, 0.01, 17_000.0)],
)
def test_fare_per_mile_is_computed_for_edge_case_fares(spark, fare, miles, per_mile):
    raw_df = make_df(spark, [trip(fare_amount=fare, trip_distance=miles)])
    assert silver.clean_trips(raw_df).first().fare_per_mile == per_mile


def test_pickup_on_cell_boundary_rounds_away_from_zero(spark):
    raw_df = make_df(spark, [trip(pickup_latitude=38.575, pickup_longitude=-41.285)])
    assert gold.by_zone(silver.clean_trips(raw_df)).first()[:2] == (38.58, -41.29)


def test_timezone_aware_timestamps_are_accepted(spark):
    raw_df = make_df(spark, [trip()])
    time_cols = ("pickup_datetime", "dropoff_datetime")
    tz_aware_df = raw_df.withColumns(
        {name: col(name).cast("timestamp") for name in time_cols}
    )
    assert_same_rows(
        silver.clean_trips(tz_aware_df).drop(*time_cols),
        silver.clean_trips(raw_df).drop(*time_cols),
    )


def test_build_silver_reports_row_counts_after_each_validation_stage(spark, warehouse):
    incomplete = [trip(**{name: None}) for name in REQUIRED_COLUMNS]
    out_of_range = [trip(passenger_count=None), trip(dropoff_latitude=None)]
    trips = [*incomplete, *out_of_range, trip(minutes=0), trip(), trip()]
    bronze.write_bronze(
        warehouse, make_df(spark, trips).withColumn("note", lit("kept"))
    )

    counts = silver.build_silver(warehouse)

    assert counts == {"raw": 11, "required": 5, "valid": 3, "positive_duration": 2}
    silver_df = warehouse.read(silver.SILVER)
    assert collect_rows(silver_df.select("note", "_source")) == [("kept", "taxis")] * 2
