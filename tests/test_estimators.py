"""Tests that evaluate the estimators using held-out trips, naive baselines and injected effects."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col

from farehouse.estimators import queries
from farehouse.estimators.anomalies import score_anomalies
from farehouse.estimators.clusters import cluster_pickups
from farehouse.estimators.demand_forecast import forecast_demand
from farehouse.estimators.fare_quotes import fit_quoter
from farehouse.estimators.price_response import (
    recommend_adjustments,
    compute_trial_lift,
)
from farehouse.functions.trips import picked_up_before
from farehouse.plans.silver import clean_trips, read_clean_trips
from tests.compare import assert_same_rows, to_pandas, rounded
from tests.samples import (
    make_df,
    make_valid_trips,
    make_trial,
    make_trials_with_elasticity,
    trip,
)

CUT_OVER = pd.Timestamp(2024, 10, 1)
FORECAST_START = pd.Timestamp(2024, 12, 4)
SLOT_COLUMNS = ["pickup_zone_lat", "pickup_zone_lng", "time_period"]


@pytest.fixture(scope="module", params=["city_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def silver(spark, data) -> pd.DataFrame:
    return to_pandas(read_clean_trips(spark, data))


def test_quotes_beat_flat_rate_baseline_on_held_out_trips(spark, data, silver):
    valid_pdf = silver.query("trip_distance < inf and 0 < fare_amount < inf")
    is_train = valid_pdf.pickup_datetime < CUT_OVER
    quotes_pdf = to_pandas(queries.fit_fare_estimator(spark, data))
    assert sorted(quotes_pdf.trip_id) == sorted(valid_pdf.trip_id[~is_train])
    assert np.isfinite(quotes_pdf.quoted_fare).all()
    baseline = quotes_pdf.trip_distance * valid_pdf.fare_per_mile[is_train].median()
    maes = [
        (quote - quotes_pdf.fare_amount).abs().mean()
        for quote in (quotes_pdf.quoted_fare, baseline)
    ]
    assert maes[0] < maes[1]


def test_forecast_covers_all_slots_and_is_no_worse_than_mean_baseline(
    spark, data, silver
):
    trips_pdf = silver.assign(
        pickup_zone_lat=silver.pickup_latitude.map(rounded),
        pickup_zone_lng=silver.pickup_longitude.map(rounded),
        pickup_date=silver.pickup_datetime.dt.date,
    )
    last_year_pdf = trips_pdf[
        (trips_pdf.pickup_datetime - FORECAST_START).dt.days.between(-364, -1)
    ]
    key_columns = [*SLOT_COLUMNS, "pickup_date"]
    forecast_pdf = (
        to_pandas(queries.forecast_zone_demand(spark, data))
        .join(
            (last_year_pdf.groupby(SLOT_COLUMNS).size() / 364).rename("plain"),
            on=SLOT_COLUMNS,
        )
        .join(trips_pdf.groupby(key_columns).size().rename("seen"), on=key_columns)
        .fillna({"plain": 0, "seen": 0})
    )
    assert len(forecast_pdf) == len(last_year_pdf.groupby(SLOT_COLUMNS[:2])) * 28 * 4
    assert not forecast_pdf.duplicated(key_columns).any()
    assert forecast_pdf.actual_pickups.eq(forecast_pdf.seen).all()
    assert forecast_pdf.forecast_pickups.between(0, np.inf, inclusive="left").all()
    sse = (
        forecast_pdf[["forecast_pickups", "plain"]]
        .sub(forecast_pdf.seen, axis=0)
        .pow(2)
        .sum()
    )
    assert sse.forecast_pickups <= 1.02 * sse.plain


def test_forecast_captures_seasonality_seen_only_in_older_years(spark):
    timestamps = [datetime(2021, 1, 1, 8) + timedelta(day) for day in range(1433)]
    pickup_times = [
        ts for ts in timestamps if not datetime(2023, 11, 1) < ts < datetime(2024, 2, 1)
    ]
    trips = [
        trip(at=ts) for ts in pickup_times for _ in range(30 if ts.month == 12 else 20)
    ]
    # Simulate a stuck clock: this spike of identical timestamps must not count as demand.
    trips += [trip(at=datetime(2024, 6, 1, 8))] * 9000
    forecast_df = forecast_demand(
        clean_trips(make_df(spark, trips)), date(2024, 12, 4), days=21
    )
    assert forecast_df.agg(F.sum("forecast_pickups")).first()[0] == pytest.approx(
        21 * 30, rel=0.07
    )


def test_quotes_are_accurate_for_historical_rates_and_long_trips(spark):
    trips = [
        trip(
            at=datetime(year, 1, 7, 8),
            trip_distance=miles,
            fare_amount=rate * (1 + miles),
        )
        for year, rate in [(2015, 1.0), (2019, 2.0), (2024, 4.0)]
        for miles in [1.0, 9.0, 99.0, 900.0] * 200
    ]
    silver_df = clean_trips(make_df(spark, trips))
    quotes_pdf = to_pandas(fit_quoter(silver_df).with_quotes(silver_df.distinct()))
    assert list(quotes_pdf.quoted_fare) == pytest.approx(
        list(quotes_pdf.fare_amount), rel=0.02
    )


def test_future_trips_do_not_leak_into_forecast(spark, awkward_data):
    trips_df = read_clean_trips(spark, awkward_data)
    start_date = date(2024, 11, 1)
    with_future_df, without_future_df = (
        forecast_demand(input_df, start_date).drop("actual_pickups")
        for input_df in (trips_df, trips_df.where(picked_up_before(start_date)))
    )
    assert_same_rows(with_future_df, without_future_df)


def test_each_centroid_is_mean_of_its_nearest_pickups(spark, data, silver):
    points = silver[["pickup_latitude", "pickup_longitude"]].to_numpy()
    points = points[(np.abs(points - np.median(points, axis=0)) <= 0.5).all(axis=1)]
    clusters_pdf = to_pandas(queries.pickup_clusters(spark, data)).sort_values(
        "cluster_id"
    )
    assert list(clusters_pdf.cluster_id) == list(range(20))

    centroids = clusters_pdf[["centre_lat", "centre_lng"]].to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for cluster_id, cluster in enumerate(clusters_pdf.itertuples()):
        in_cluster = squared_distances.argmin(axis=1) == cluster_id
        assert cluster.pickup_count == in_cluster.sum() > 0
        assert cluster.squared_distance == pytest.approx(
            squared_distances[in_cluster, cluster_id].sum()
        )
        assert (
            np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[cluster_id])
            <= 0.001
        )
    assert (
        clusters_pdf.squared_distance.sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 5
    )


def test_close_points_get_separate_clusters_when_fewer_than_k_are_distinct(spark):
    latitudes = [38.60001] * 5 + [38.60002] * 2 + [38.7, 0.0]
    trips_df = clean_trips(
        make_df(spark, [trip(pickup_latitude=lat) for lat in latitudes])
    )
    clusters = cluster_pickups(trips_df).select("centre_lat", "pickup_count").collect()
    assert sorted(row.pickup_count for row in clusters) == [1, 2, 5]


def test_flags_only_injected_anomalies_with_expected_reasons(spark):
    normal_trips = make_valid_trips(3000)
    base_trip = next(row for row in normal_trips if 2 < row["trip_distance"] < 3)
    changes_by_reason = {
        "high_fare": {"fare_amount": 60.0, "total_amount": 62.5},
        "high_speed": {
            "dropoff_datetime": base_trip["pickup_datetime"] + timedelta(seconds=20)
        },
        "high_detour": {"dropoff_latitude": base_trip["pickup_latitude"]},
        "high_surcharge": {"total_amount": 95.0},
        "unusable_fare": {"fare_amount": None},
        "unusable_total": {"total_amount": np.inf},
        "unusable_distance": {"trip_distance": np.nan},
    }
    anomalies = [
        base_trip | changes | {"vendor_id": reason}
        for reason, changes in changes_by_reason.items()
    ]
    scored_df = score_anomalies(clean_trips(make_df(spark, normal_trips + anomalies)))
    flagged_df = scored_df.where("is_anomaly").select("vendor_id", "reasons")
    assert_same_rows(flagged_df, [(reason, [reason]) for reason in changes_by_reason])


def test_every_clean_trip_gets_a_finite_anomaly_score(spark, data, silver):
    scored_pdf = to_pandas(queries.trip_anomaly_scores(spark, data))
    assert sorted(scored_pdf.trip_id) == sorted(silver.trip_id)
    assert np.isfinite(scored_pdf.anomaly_score).all()
    missing_fare_pdf = scored_pdf[scored_pdf.fare_amount.isna()]
    assert len(missing_fare_pdf) and all(
        "unusable_fare" in reasons for reasons in missing_fare_pdf.reasons
    )


def test_filtering_scores_does_not_divide_by_zero_on_rejected_rows(spark, awkward_data):
    scored_df = queries.trip_anomaly_scores(spark, awkward_data)
    assert (
        scored_df.where(
            "array_contains(reasons, 'high_fare') AND size(reasons) = 1"
        ).count()
        > 0
    )


def test_elastic_and_inelastic_zones_get_opposite_adjustments_that_increase_revenue(
    spark,
):
    true_elasticities = {38.6: -0.3, 38.7: -2.0}
    trials = [
        *make_trials_with_elasticity(-0.3, 50_000, 0),
        *make_trials_with_elasticity(-2.0, 50_000, 5, pickup_zone_lat=38.7),
    ]
    trips = [trip(pickup_latitude=lat) for lat in (*true_elasticities, 38.8)]
    trips += [trip(pickup_latitude=38.7, at=datetime(2024, 1, 7, 15))]
    trips += [trip(pickup_latitude=0.0, pickup_longitude=0.0)]
    adjustments_df = recommend_adjustments(
        clean_trips(make_df(spark, trips)), make_df(spark, trials, "price_trials")
    )
    adjustments = {
        (row.pickup_zone_lat, row.pickup_hour): row for row in adjustments_df.collect()
    }
    assert set(adjustments) == {(38.6, 8), (38.7, 8), (38.8, 8), (38.7, 15)}
    for (lat, elasticity), direction in zip(true_elasticities.items(), (1, -1)):
        row = adjustments[lat, 8]
        assert (
            row.elasticity == pytest.approx(elasticity, abs=0.05)
            and row.own_share > 0.99
        )
        assert 0 < row.fare_change * direction <= 0.1
        true_gain = 10 * (
            (1 + row.fare_change) * np.exp(elasticity * row.fare_change) - 1
        )
        assert row.revenue_gain == pytest.approx(true_gain, rel=0.05) and true_gain > 0
    assert adjustments[38.8, 8].own_share == adjustments[38.7, 15].own_share == 0
    assert adjustments[38.7, 15].elasticity < -1.5


def test_recommends_no_adjustment_without_price_variation(spark):
    single_price_df = make_df(spark, [make_trial(1, 1.1, 900, 400)], "price_trials")
    [adjustment] = recommend_adjustments(
        clean_trips(make_df(spark, [trip()])), single_price_df
    ).collect()
    assert (adjustment.elasticity, adjustment.fare_change, adjustment.revenue_gain) == (
        None,
        0,
        0,
    )


def test_trial_lift_uses_controls_from_same_hour(spark):
    trials = [
        make_trial(1, 1.0, 100, 50),
        make_trial(2, 1.2, 50, 20),
        make_trial(2, 1.2, 50, 20),
    ]
    trials += [
        make_trial(3, 1.0, 10, 10, pickup_hour=9),
        make_trial(4, 1.2, 70, 70, pickup_hour=7),
    ]
    standard_error = 1.2 * 0.8 * (1 / 20 + 50 * 0.5**2 / 25**2) ** 0.5
    expected = [("Morning_Rush", 1.2, 1, 50, 20, 25.0, -0.2, -0.04, standard_error)]
    assert_same_rows(
        compute_trial_lift(make_df(spark, trials, "price_trials")), expected
    )


def test_adjustments_are_bounded_with_non_negative_expected_gain(spark, data):
    adjustments_df = queries.recommend_fare_adjustments(spark, data)
    is_valid = (F.abs("fare_change") <= 0.1) & col("revenue_gain").between(0, np.inf)
    assert adjustments_df.agg(bool_and(is_valid)).first()[0]


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_zone_demand,
        queries.pickup_clusters,
        queries.trip_anomaly_scores,
        queries.recommend_fare_adjustments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()
