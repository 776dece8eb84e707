"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from math import log, nan

import pytest

from farehouse.catalog import get_all_queries
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import SUNDAY_MORNING, payload, record, report, make_request, trip

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
# The odds of the three classes are 1 : 1 : 6 for the first trip type, and 4 : 1 : 6 and 16 : 1 : 6
# for the next two. The model encodes trip types in the order Local, Long, Medium, Very_Long.
TRIP_TYPE_MODEL = samples.saved_models()[1] | {
    "intercepts": [0.0, 0.0, log(6)],
    "weights": [[0.0, log(4), *[0.0] * 5], [0.0] * 7, [0.0] * 7],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        data_dir = samples.write_data_folder(
            tmp_path, pricing_models=[TRIP_TYPE_MODEL], **tables
        )
        return get_all_queries()[name](spark, data_dir)

    return run_query


def test_category_codes_are_assigned_in_sorted_order(run):
    payment_types = ["Credit", "Credit", "Cash", "CASH", None]
    result_df = run(
        "category_codes", trips=[trip(payment_type=value) for value in payment_types]
    )
    assert_same_rows(
        result_df.filter("feature IN ('payment_type', 'trip_type')"),
        [
            ("payment_type", "CASH", 0, 1, None),
            ("payment_type", "Cash", 1, 1, 1),
            ("payment_type", "Credit", 2, 2, 0),
            ("trip_type", "Medium", 0, 4, 1),
        ],
    )


def test_calibration_reports_confidence_and_accuracy(run):
    local_trips = [
        trip(trip_distance=0.5, fare_amount=fare) for fare in (10.0, 10.0, 10.0, 1.0)
    ]
    medium_trips = [trip(fare_amount=fare) for fare in (6.0, 10.0)]
    result_df = run(
        "model_calibration", trips=[*local_trips, *medium_trips, trip(vendor_id="V9")]
    )
    assert_same_rows(result_df, [(2, 0.7, 4, 6 / 8, 0.75), (0, 0.6, 2, 16 / 23, 0.5)])


def test_unknown_categories_are_counted_for_each_feature(run):
    later = datetime(2024, 3, 1, 8)
    trips = [
        trip(),
        trip(vendor_id="V9"),
        trip(at=later, vendor_id="V9", payment_type=None),
    ]
    assert_same_rows(
        run("unknown_categories", trips=trips),
        [
            ("vendor_id", "V9", 2, SUNDAY_MORNING, later),
            ("payment_type", None, 1, later, later),
        ],
    )


def test_revenue_restatement_reflects_updated_voided_and_new_trips(run):
    rescheduled_trip = report(1, 2, at=datetime(2024, 2, 3), total_amount=20.0)
    feed = [
        rescheduled_trip,
        report(1, 1, total_amount=99.0),
        report(2, 1, minutes=0),
        report(9),
        report(9),
    ]
    assert_same_rows(
        run(
            "revenue_restatement",
            trips=[trip(1), trip(1), trip(2), trip(3)],
            trip_feed=feed,
        ),
        [
            (JANUARY, "V1", 3, 37.5, 1, 12.5, -25.0),
            (FEBRUARY, "V1", 0, 0.0, 1, 20.0, 20.0),
        ],
    )


def test_reconciliation_measures_discrepancies_in_rounded_cents(run):
    trips = [trip(total_amount=total) for total in (12.5, 12.504, 12.505, 13.0, 12.0)]
    result_df = run(
        "fare_reconciliation", trips=[*trips, trip(extra=None), trip(tip_amount=nan)]
    )
    assert_same_rows(result_df, [("V1", JANUARY, 7, 2, 3, 51, 50)])


def test_daily_trend_windows_use_date_ranges_not_row_offsets(run):
    daily_totals = {(1, 26): 10.0, (1, 27): 4.0, (2, 2): 30.0}
    trips = [
        trip(at=datetime(2024, *day), total_amount=total)
        for day, total in daily_totals.items()
    ]
    assert_same_rows(
        run("daily_revenue_trend", trips=trips),
        [
            ("V1", date(2024, 1, 26), 1, 10.0, 10.0, 10.0, None),
            ("V1", date(2024, 1, 27), 1, 4.0, 14.0, 14.0, None),
            ("V1", date(2024, 2, 2), 1, 30.0, 34.0, 30.0, 3.0),
        ],
    )


def test_revenue_cube_distinguishes_null_vendor_from_rollup(run):
    result_df = run(
        "revenue_cube", trips=[trip(), trip(vendor_id=None, total_amount=7.5)]
    )
    assert result_df.count() == 8 * 2 + 8
    assert_same_rows(
        result_df.filter("rolled_up IN (7, 14, 15)"),
        [
            (7, "V1", None, None, None, 1, 12.5, 12.5, 2.0),
            (7, None, None, None, None, 1, 7.5, 7.5, 2.0),
            (14, None, None, None, "Morning_Rush", 2, 20.0, 10.0, 4.0),
            (15, None, None, None, None, 2, 20.0, 10.0, 4.0),
        ],
    )


def test_pricing_lookup_contains_median_fare_per_mile_and_label(run):
    # The valid fares per mile are 2, 3, 9 and 12, so the class thresholds are 2.99 and 8.88.
    fares = [
        ("V1", 4.0),
        ("V1", 6.0),
        ("V1", nan),
        ("V2", 18.0),
        ("V2", 24.0),
        ("V3", None),
    ]
    trips = [trip(vendor_id=vendor, fare_amount=fare) for vendor, fare in fares]
    key_prefix = (1, 8, "Morning_Rush", "Medium")
    assert_same_rows(
        run("gold_pricing_lookup", trips=trips),
        [
            (*key_prefix, "V1", 3, 2.5, 0),
            (*key_prefix, "V2", 2, 10.5, 2),
            (*key_prefix, "V3", 1, None, None),
        ],
    )


def test_backtest_estimates_later_fares_from_earlier_trips(run):
    sunday = datetime(2024, 10, 6, 8)
    night = datetime(2024, 10, 6, 2)
    trips = [trip(fare_amount=8.0), trip(fare_amount=12.0), trip(at=night)]
    trips += [trip(at=sunday, trip_distance=3.0), trip(at=sunday, fare_amount=11.0)]
    trips += [trip(at=sunday, vendor_id="V2"), trip(at=sunday, fare_amount=nan)]
    assert_same_rows(
        run("lookup_backtest", trips=trips),
        [
            ("Medium", "Morning_Rush", 3, 2, 21.0, 25.0, 3.0),
            ("Medium", "Night", 1, 0, *[None] * 3),
        ],
    )


def test_feature_drift_is_total_variation_distance(run):
    body = payload(record(), record(vendor_id=1), record(vendor_id=1, pickup_hour=24))
    trips = [trip(), trip(), trip(), trip(vendor_id="v1")]
    result_df = run(
        "request_feature_drift", trips=trips, fare_requests=[make_request(1, body)] * 2
    )
    assert_same_rows(
        result_df.filter("feature = 'vendor_id'").drop("feature"),
        [("V1", 0.75, 0.5, 0.5), ("V2", 0.0, 0.5, 0.5), ("v1", 0.25, 0.0, 0.5)],
    )


def test_documented_codes_swap_medium_and_long_relative_to_model(run):
    body = payload(record(trip_type=1), record(trip_type=1), record(trip_type=2))
    unknown_payment_body = payload(record(trip_type=0, payment_type=3))
    requests = [make_request(1, body), make_request(2, unknown_payment_body)]
    assert_same_rows(
        run("request_code_mismatch", fare_requests=requests),
        [(1, 2, 0, 2, 0.5), (2, 0, 2, 1, 0.25), (0, 2, None, 1, 0.25)],
    )
