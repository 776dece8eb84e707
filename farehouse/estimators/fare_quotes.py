"""Fare prediction in dollars using features available before the trip starts."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    expr,
    get,
    hour,
    least,
    lit,
    ln,
    log1p,
    tanh,
    weekday,
    when,
    year,
)

from farehouse.files.scratch import materialize
from farehouse.functions.numeric import clamp, double_array_literal, is_finite
from farehouse.functions.trips import TARIFFS, distance_band, picked_up_before, tariff
from farehouse.operators.frames import alias_columns

_DISTANCE_BANDS = 24
_HOUR_SLOTS = 48
_MAX_LOG_FARE = 700.0

# L2 regularization strength, expressed as an equivalent number of trips.
_PRIOR_TRIPS = 1.0
# The second fit soft-clips the first fit's log-fare residuals to this magnitude.
_MAX_RESIDUAL = 0.3


@dataclass(frozen=True)
class FareQuoter:
    """A ridge regression of log fare on distance, tariff, hour of the week and month.

    Each training month in ``months`` has its own price level. Unseen months use the closest earlier
    training month, so quotes reflect the latest fare increase. Unknown rate codes share one tariff,
    and quotes are always finite.
    """

    months: Sequence[int]
    intercept: float
    coefficients: Sequence[float]

    def with_quotes(self, trips: DataFrame) -> DataFrame:
        """Add ``quoted_fare`` to trips that have a distance, a rate code and a pickup time."""
        coefficients = double_array_literal(self.coefficients)
        offset = 0
        log_fare = lit(self.intercept)
        for index, size, value in _terms(self.months):
            log_fare += get(coefficients, expr(index) + offset) * expr(value)
            offset += size
        quote = exp(least(log_fare, lit(_MAX_LOG_FARE))).alias("quoted_fare")
        return trips.withColumns(_build_features(self.months)).select(
            *trips.columns, quote
        )


def filter_priced_trips(silver_df: DataFrame) -> DataFrame:
    """Select trips with a finite distance and a finite, positive fare for training or evaluation."""
    fare = col("fare_amount")
    return silver_df.filter(
        is_finite(col("trip_distance")) & is_finite(fare) & (fare > 0)
    )


def fit_quoter(trips: DataFrame) -> FareQuoter:
    """Fit a fare model to the output of ``filter_priced_trips``.

    A second fit with soft-clipped residuals limits the influence of mistyped fares.
    """
    months = sorted(
        month for (month,) in trips.select(_month_index()).distinct().collect()
    )
    if not months:
        raise ValueError("there are no priced trips to learn from")
    initial_model = _fit(trips, ln("fare_amount"), months)
    log_quote = ln("quoted_fare")
    residual = _MAX_RESIDUAL * tanh((ln("fare_amount") - log_quote) / _MAX_RESIDUAL)
    return _fit(initial_model.with_quotes(trips), log_quote + residual, months)


def quote_holdout_trips(silver_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on trips before ``cutoff_date`` and return quoted and actual fares for the rest."""
    trips = filter_priced_trips(silver_df)
    is_train = picked_up_before(cutoff_date)
    quoter = fit_quoter(trips.filter(is_train))
    return quoter.with_quotes(trips.filter(~is_train)).select(
        "trip_id", "pickup_datetime", "trip_distance", "fare_amount", "quoted_fare"
    )


def _terms(months: Sequence[int]) -> list[tuple[str, int, str]]:
    """Return each term as (coefficient index SQL, number of coefficients, feature value SQL)."""
    return [
        ("0", 1, "log_miles"),
        ("band", _DISTANCE_BANDS, "1D"),
        ("tariff", TARIFFS, "1D"),
        ("tariff", TARIFFS, "log_miles"),
        ("price_level", len(months), "1D"),
        ("hour_slot", _HOUR_SLOTS, "1D"),
    ]


def _month_index() -> Column:
    return year("pickup_datetime") * 12 + F.month("pickup_datetime")


def _build_features(months: Sequence[int]) -> dict[str, Column]:
    pickup = col("pickup_datetime")
    miles = col("trip_distance")
    month_range = range(months[0], months[-1] + 1)
    price_levels = double_array_literal(
        bisect_right(months, month) - 1 for month in month_range
    ).cast("array<int>")
    return {
        "log_miles": log1p(miles),
        "band": distance_band(miles, per_doubling=3, bands=_DISTANCE_BANDS),
        "tariff": tariff(),
        "price_level": get(
            price_levels, clamp(_month_index(), months[0], months[-1]) - months[0]
        ),
        "hour_slot": hour(pickup) + when(weekday(pickup) >= 5, 24).otherwise(0),
    }


def _fit(trips: DataFrame, log_fare: Column, months: Sequence[int]) -> FareQuoter:
    features = _build_features(months)
    aggregations = {
        "log_miles": avg(features.pop("log_miles")),
        "label": avg(log_fare),
        "trips": count("*"),
    }
    train_df = materialize(
        trips.groupBy(*alias_columns(features)).agg(*alias_columns(aggregations))
    )
    (total_trips,) = train_df.agg(F.sum("trips")).first()
    feature_blocks = (
        expr(
            f"transform(sequence(0, {size - 1}), slot -> if(slot = {index}, {value}, 0D))"
        )
        for index, size, value in _terms(months)
    )
    model = LinearRegression(
        weightCol="trips", standardization=False, regParam=_PRIOR_TRIPS / total_trips
    ).fit(train_df.withColumn("features", array_to_vector(concat(*feature_blocks))))
    return FareQuoter(months, model.intercept, model.coefficients.toArray().tolist())
