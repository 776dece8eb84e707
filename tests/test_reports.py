"""Test reports that have no exact SQL equivalent against brute-force implementations."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from farehouse.plans import gold
from farehouse.plans.silver import clean_trips, read_clean_trips
from farehouse.pricing.queries import approx_fare_quantiles
from farehouse.reports import demand, queries
from tests.compare import assert_same_rows, to_pandas, rounded, collect_rows
from tests.samples import make_df, trip

ROUTE_COLUMNS = [
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
]


@pytest.fixture(scope="module", params=["city_data", "awkward_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def silver(spark, data) -> pd.DataFrame:
    return to_pandas(read_clean_trips(spark, data))


@pytest.fixture(scope="module")
def in_cells(silver) -> pd.DataFrame:
    return silver.assign(**{name: silver[name].map(rounded) for name in ROUTE_COLUMNS})


def rank_error(values: np.ndarray, estimate: float, target_rank: float) -> float:
    """Return the distance from the target rank to the estimate's nearest 1-based rank."""
    min_rank = np.sum(values < estimate) + 1
    max_rank = np.sum(values <= estimate)
    assert min_rank <= max_rank, f"{estimate} is not among the values"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def flood_filled_regions(silver: pd.DataFrame) -> list[tuple]:
    cells = defaultdict(list)
    for *point, amount in silver[[*ROUTE_COLUMNS[:2], "total_amount"]].itertuples(
        index=False
    ):
        cells[tuple(round(rounded(degrees, 3) * 1000) for degrees in point)].append(
            amount
        )
    unvisited = {cell for cell in cells if len(cells[cell]) * len(cells) > len(silver)}
    regions = []
    while unvisited:
        region = [unvisited.pop()]
        for y, x in region:
            neighbours = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbours
            region.extend(neighbours)
        y, x = min(region, key=lambda cell: (-len(cells[cell]), cell))
        amounts = [amount for cell in region for amount in cells[cell]]
        regions.append((y / 1000, x / 1000, len(region), len(amounts), sum(amounts)))
    return regions


def test_approx_fare_quantiles_are_within_rank_error_bound(spark, data, silver):
    pdf = silver.dropna(subset=["vendor_id", "payment_type", "fare_per_mile"])
    groups = dict(
        list(pd.concat([pdf, pdf.assign(trip_type="All")]).groupby("trip_type"))
    )
    actual = collect_rows(approx_fare_quantiles(spark, data))
    assert len(actual) == 4 * len(groups)
    for group, percentile, count, fare in actual:
        fares = groups[group].fare_per_mile.to_numpy()
        assert count == len(fares)
        assert rank_error(fares, fare, count * percentile / 100) <= count / 1000 + 1


def test_approx_route_durations_are_within_rank_error_bound(spark, data, in_cells):
    route_indices = in_cells.groupby([*ROUTE_COLUMNS, "time_period"]).indices
    all_durations = in_cells.trip_duration_minutes.to_numpy()
    actual = collect_rows(queries.approx_route_durations(spark, data))
    assert len(actual) == len(route_indices)
    for *route, count, median, p90 in actual:
        durations = all_durations[route_indices[tuple(route)]]
        assert count == len(durations)
        assert rank_error(durations, median, math.ceil(count / 2)) <= count / 100 + 0.5
        assert (
            rank_error(durations, p90, math.ceil(9 * count / 10)) <= count / 100 + 0.5
        )


def test_approx_distinct_routes_are_within_five_percent(spark, data, in_cells):
    period_formats = ["%Y-%m", "%Y", "All"]
    periods = pd.concat(
        [
            in_cells.assign(period=in_cells.pickup_datetime.dt.strftime(fmt))
            for fmt in period_formats
        ]
    ).groupby("period")
    actual = collect_rows(queries.approx_distinct_routes(spark, data))
    assert len(actual) == len(periods)
    for period, count, *estimates in actual:
        trips_pdf = periods.get_group(period)
        exact = [
            len(trips_pdf.drop_duplicates(keys))
            for keys in (ROUTE_COLUMNS[:2], ROUTE_COLUMNS)
        ]
        assert count == len(trips_pdf)
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_hotspot_regions_match_flood_fill(spark, data, silver):
    assert_same_rows(queries.hotspot_regions(spark, data), flood_filled_regions(silver))


def test_hotspots_connect_long_diagonals_but_do_not_cross_antimeridian(spark):
    diagonal = [(step / 1000, step / 1000) for step in range(-300, 300)]
    antidiagonal = [(10 + step / 1000, -step / 1000) for step in range(600)]
    hotspot_points = [
        *diagonal,
        *antidiagonal,
        (5.0, 180.0),
        (5.0, -180.0),
        (5.001, -180.0),
    ]
    points = [*hotspot_points, *hotspot_points, (50.0, 50.0)]
    trips = [trip(pickup_latitude=lat, pickup_longitude=lng) for lat, lng in points]
    regions_df = demand.find_hotspot_regions(clean_trips(make_df(spark, trips)))
    assert_same_rows(
        regions_df.select("peak_lat", "peak_lng", "cell_count"),
        [(-0.3, -0.3, 600), (10.0, 0.0, 600), (5.0, 180.0, 1), (5.0, -180.0, 2)],
    )


def test_median_duration_of_high_volume_hour_is_within_rank_error_bound(spark):
    count = 300_001
    constants = [
        f"1 AS {name}" for name in (*gold.HOURLY_KEYS, "trip_distance", "total_amount")
    ]
    single_hour_df = spark.range(count, numPartitions=7).selectExpr(
        *constants,
        "1 AS passenger_count",
        f"double(id * 7919 % {count}) AS trip_duration_minutes",
    )
    median = gold.by_hour(single_hour_df).first().median_duration
    assert (
        rank_error(np.arange(count), median, math.ceil(count / 2))
        <= count / 10_000 + 0.5
    )
