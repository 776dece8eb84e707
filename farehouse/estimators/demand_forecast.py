"""Pickup demand forecasting by grid cell, day and time period.

Each forecast is the cell's baseline for that weekday and period, multiplied by a citywide daily
factor. Sparse cells are smoothed towards the citywide weekly profile. The factor comes from a
robust regression of citywide daily pickups on trend, weekday and seasonality. Both components use
the full history: cell baselines apply exponential decay, while seasonality weights years equally.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from farehouse.files.scratch import materialize
from farehouse.functions.geo import PICKUP_ZONE, zone_columns
from farehouse.functions.numeric import double_array_literal
from farehouse.functions.trips import TIME_PERIODS, picked_up_before
from farehouse.operators.frames import explode_records, create_local_dataframe

WEEKS_PER_YEAR = 52
YEAR_LAG_DAYS = 7 * WEEKS_PER_YEAR

_DAYS_PER_YEAR = 365.25
# Half-life of a trip's weight in its cell's baseline.
_HALF_LIFE_DAYS = 365
# Trip count at which a cell's own weekly profile and the citywide prior have equal weight.
_WEEKLY_PROFILE_PRIOR_TRIPS = 150
_FOURIER_ORDER = 12
# Prior standard deviations of the effects and noise in log daily pickups.
_WEEKDAY = 0.3
_GROWTH = 0.3
_CHANGE_OF_GROWTH = 0.05
_SEASON = 0.15
_CHANCE = 0.1
# Residual, in standard deviations, that halves a day's robust weight (e.g. a stuck clock or outage).
_OUTLIER_THRESHOLD = 4.0
_ROBUST_ITERATIONS = 10
# A data gap with this many expected trips has a 50% probability of being an outage.
_OUTAGE_THRESHOLD_TRIPS = 20


def forecast_demand(
    silver_df: DataFrame, start_date: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual pickups for ``days`` days from ``start_date``.

    Only cells active in the preceding year are included. Data on or after ``start_date`` is
    excluded from training to prevent leakage.
    """
    day = col("day")
    counts_df = materialize(
        silver_df.filter(picked_up_before(start_date + timedelta(days)))
        .withColumn("day", datediff("pickup_datetime", lit(start_date)))
        .groupBy(*zone_columns(), "day", "time_period")
        .agg(count("*").alias("pickups"))
    )
    daily_totals = counts_df.filter(day < 0).groupBy("day").sum("pickups").collect()
    past_days, pickups = np.array(sorted(daily_totals) or [(-1, 1)]).T
    weights, factors = _fit_city_model(past_days, pickups, days)

    weights_df = create_local_dataframe(
        silver_df.sparkSession, zip(past_days, weights), "day long, weight double"
    )
    history_df = counts_df.join(broadcast(weights_df), "day").select(
        *PICKUP_ZONE,
        "day",
        pmod(day, 7).alias("weekday"),
        "time_period",
        expr("pickups * weight AS trips"),
    )
    return (
        _compute_weekly_profile(history_df)
        .withColumn("day", explode(sequence("weekday", lit(days + 6), lit(7))))
        .filter(day < days)
        .join(counts_df.filter(day >= 0), [*PICKUP_ZONE, "day", "time_period"], "left")
        .withColumn("factor", get(double_array_literal(factors), day))
        .select(
            *PICKUP_ZONE,
            date_add(lit(start_date), day).alias("pickup_date"),
            "time_period",
            zeroifnull("pickups").alias("actual_pickups"),
            expr("usual * factor AS forecast_pickups"),
        )
    )


def _fit_city_model(
    past_days: np.ndarray, pickups: np.ndarray, days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-trip weights for past days and demand factors for forecast days.

    Factors are relative to the preceding year's demand. The weighted trip counts sum to that year's
    total after dampening outlier spikes.
    """
    features, prior_stddevs = _terms(
        np.concatenate([past_days, np.arange(-YEAR_LAG_DAYS, days)])
    )
    train_features = features[: len(past_days)]
    log_pickups = np.log(pickups)
    fitted = np.full(len(past_days), np.median(log_pickups))
    for _ in range(_ROBUST_ITERATIONS):
        variance = np.exp(-np.maximum(log_pickups, fitted)) + _CHANCE**2
        robust_weights = 1 / (
            1 + (log_pickups - fitted) ** 2 / (variance * _OUTLIER_THRESHOLD**2)
        )
        weighted = (
            train_features.T
            * robust_weights**2
            / (np.exp(-np.minimum(log_pickups, fitted)) + _CHANCE**2)
        )
        coefs = np.linalg.solve(
            weighted @ train_features + np.diag(prior_stddevs**-2.0),
            weighted @ log_pickups,
        )
        fitted = train_features @ coefs

    adjusted_pickups = np.exp(
        log_pickups - (1 - robust_weights) ** 2 * np.maximum(log_pickups - fitted, 0)
    )
    decayed = adjusted_pickups * 0.5 ** (
        (past_days.max() - past_days) / _HALF_LIFE_DAYS
    )
    weights = (
        decayed
        / pickups
        * adjusted_pickups[past_days >= -YEAR_LAG_DAYS].sum()
        / decayed.sum()
    )
    # Exclude weekday effects because each cell has its own weekly profile.
    demand = np.exp(features[len(past_days) :, 7:] @ coefs[7:])
    return weights, demand[YEAR_LAG_DAYS:] / np.mean(
        demand[:YEAR_LAG_DAYS] * _estimate_daily_coverage(past_days, adjusted_pickups)
    )


def _estimate_daily_coverage(past_days: np.ndarray, pickups: np.ndarray) -> np.ndarray:
    """Estimate daily coverage for the preceding year: near 0 during likely outages, else near 1."""
    edges = np.concatenate(
        [[-YEAR_LAG_DAYS - 1], past_days[past_days >= -YEAR_LAG_DAYS], [0]]
    )
    days = np.arange(-YEAR_LAG_DAYS, 0)
    gap_lengths = np.where(
        np.isin(days, past_days), 0, np.diff(edges)[edges.searchsorted(days) - 1] - 1
    )
    return 1 / (
        1
        + (
            gap_lengths
            * pickups[past_days >= -YEAR_LAG_DAYS].sum()
            / YEAR_LAG_DAYS
            / _OUTAGE_THRESHOLD_TRIPS
        )
        ** 4
    )


def _terms(days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the daily design matrix and each coefficient's prior standard deviation.

    The first seven columns are weekday indicators.
    """
    years = days / _DAYS_PER_YEAR
    terms = [(days % 7 == weekday, _WEEKDAY) for weekday in range(7)]
    terms += [(np.ones(len(days)), np.inf), (years, _GROWTH)]
    for year in np.unique(np.floor(years[years < 0])):
        terms.append(((years - year).clip(0, 1), _CHANGE_OF_GROWTH))
    for harmonic in range(1, _FOURIER_ORDER + 1):
        terms += [
            (fn(2 * np.pi * harmonic * years), _SEASON / harmonic)
            for fn in (np.sin, np.cos)
        ]
    columns, prior_stddevs = zip(*terms)
    return np.column_stack(columns), np.array(prior_stddevs)


def _compute_weekly_profile(history_df: DataFrame) -> DataFrame:
    """Compute each cell's baseline pickups (``usual``) for all 28 weekday and time period pairs."""
    slot_keys = ["weekday", "time_period"]
    city_trips = {
        row[:2]: row[2] for row in history_df.groupBy(*slot_keys).sum("trips").collect()
    }
    total_trips = sum(city_trips.values()) or 1
    city_profile = [
        {
            "weekday": d,
            "time_period": period,
            "city_share": city_trips.get((d, period), 0) / total_trips,
        }
        for d in range(7)
        for period in TIME_PERIODS
    ]
    active_cells_df = (
        history_df.groupBy(*PICKUP_ZONE)
        .agg(F.sum("trips").alias("cell_trips"), F.max("day").alias("last_used"))
        .filter(col("last_used") >= -YEAR_LAG_DAYS)
    )
    observed_df = history_df.groupBy(*PICKUP_ZONE, *slot_keys).agg(
        F.sum("trips").alias("trips")
    )
    smoothed_trips = (
        zeroifnull("trips") + col("city_share") * _WEEKLY_PROFILE_PRIOR_TRIPS
    )
    share = smoothed_trips / (col("cell_trips") + _WEEKLY_PROFILE_PRIOR_TRIPS)
    return (
        active_cells_df.select("*", explode_records(city_profile))
        .join(observed_df, [*PICKUP_ZONE, *slot_keys], "left")
        .select(
            *PICKUP_ZONE,
            *slot_keys,
            (share * col("cell_trips") / WEEKS_PER_YEAR).alias("usual"),
        )
    )
