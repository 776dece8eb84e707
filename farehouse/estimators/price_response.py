"""Estimate the price elasticity of demand and recommend fare changes that increase revenue.

Observed fares vary mostly with traffic, which is also correlated with demand, so trip data is
confounded. Estimates come instead from trials in which riders are shown a randomized price.
Comparisons are stratified by grid cell and hour because assignment probabilities vary across them.

Booking probability is modeled as proportional to ``exp(elasticity * price_factor)``, so revenue
is maximized at a price factor of ``-1 / elasticity``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    get,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from farehouse.estimators.fare_quotes import filter_priced_trips
from farehouse.files.scratch import materialize
from farehouse.functions.geo import PICKUP_ZONE, has_gps_fix, zone_columns
from farehouse.functions.numeric import clamp, double_array_literal
from farehouse.functions.trips import time_period
from farehouse.operators.frames import sum_columns

# The elasticity at which the baseline fare maximizes revenue.
NEUTRAL_ELASTICITY = -1.0
SEGMENT_KEYS = (*PICKUP_ZONE, "pickup_hour")

# Prior standard deviations of elasticity: an hour around neutral, a cell around the citywide value,
# and a segment around the value predicted by its hour and cell.
_HOUR_SPREAD = 1.0
_CELL_SPREAD = 0.5
_SEGMENT_SPREAD = 0.2


def aggregate_valid_trials(trials: DataFrame) -> DataFrame:
    """Drop incomplete, invalid and duplicate trials, then aggregate by cell, hour and price."""
    is_valid = (
        col("price_factor").between(0.5, 2)
        & (col("quotes") > 0)
        & col("bookings").between(0, col("quotes"))
        & col("pickup_hour").between(0, 23)
        & ((col("pickup_zone_lat") != 0) | (col("pickup_zone_lng") != 0))
    )
    deduplicated = trials.dropna().filter(is_valid).distinct()
    return deduplicated.groupBy(*SEGMENT_KEYS, "price_factor").agg(
        count("*").alias("trial_count"), *sum_columns(["quotes", "bookings"])
    )


def compute_trial_lift(trials: DataFrame) -> DataFrame:
    """Compute booking and revenue lift over the baseline fare per time period and price.

    Each trial is compared with the controls in the same cell and hour, and is excluded if there are
    none. The standard error accounts for sampling variance in both treatment and control.
    """
    trial_totals = materialize(aggregate_valid_trials(trials))
    is_control = col("price_factor") == 1
    controls = trial_totals.filter(is_control).selectExpr(
        *SEGMENT_KEYS, "quotes AS control_quotes", "bookings AS control_bookings"
    )
    scale = col("quotes") / col("control_quotes")
    ratio = try_divide("bookings", "expected_bookings")
    factor = col("price_factor")
    relative_variance = expr(
        "try_divide(1, bookings) + try_divide(noise, pow(expected_bookings, 2))"
    )
    return (
        trial_totals.filter(~is_control)
        .join(controls, list(SEGMENT_KEYS))
        .groupBy(time_period(col("pickup_hour")).alias("time_period"), "price_factor")
        .agg(
            *sum_columns(["trial_count", "quotes", "bookings"]),
            F.sum(scale * col("control_bookings")).alias("expected_bookings"),
            F.sum(scale**2 * col("control_bookings")).alias("noise"),
        )
        .withColumn("booking_lift", ratio - 1)
        .withColumn("revenue_lift", factor * ratio - 1)
        .withColumn("revenue_lift_error", factor * ratio * sqrt(relative_variance))
        .drop("noise")
    )


def recommend_adjustments(
    silver: DataFrame, trials: DataFrame, max_change: float = 0.1
) -> DataFrame:
    """Return the elasticity, recommended fare change and expected revenue per pickup cell and hour.

    Segments with few trials are shrunk towards a prior built from the cell's other hours and the
    same hour across all cells. ``own_share`` is the weight given to the segment's own trials. If
    none of the pooled segments tested two prices, the elasticity is null and the change is zero.
    Otherwise the revenue-maximizing change is capped at ``max_change`` and scaled by the confidence
    in the estimate. Trips without a pickup GPS fix are excluded.
    """
    segments = (
        filter_priced_trips(silver)
        .filter(has_gps_fix("pickup"))
        .groupBy(*zone_columns(), "pickup_hour")
        .agg(count("*").alias("trip_count"), F.sum("fare_amount").alias("fare_revenue"))
    )
    estimates = _add_elasticities(
        segments, materialize(_compute_likelihood_derivatives(trials))
    )
    elasticity = col("elasticity")
    change = col("fare_change")
    # Assume that higher prices never increase demand.
    optimal_change = when(elasticity < 0, -1 / elasticity - 1).otherwise(max_change)
    squared_deviation = (elasticity - NEUTRAL_ELASTICITY) ** 2
    confidence = zeroifnull(
        squared_deviation / (squared_deviation + col("elasticity_error") ** 2)
    )
    demand_factor = exp(zeroifnull(elasticity) * change)
    return (
        estimates.withColumn(
            "fare_change", confidence * clamp(optimal_change, -max_change, max_change)
        )
        .withColumn("expected_trips", col("trip_count") * demand_factor)
        .withColumn(
            "expected_revenue", col("fare_revenue") * (1 + change) * demand_factor
        )
        .withColumn("revenue_gain", col("expected_revenue") - col("fare_revenue"))
    )


def _compute_likelihood_derivatives(trials: DataFrame) -> DataFrame:
    """Compute each segment's log-likelihood gradient (``pull``) and curvature (``weight``).

    Both are evaluated at the neutral elasticity. Their ratio estimates the segment's deviation from
    neutral using only its own trials.
    """
    price_delta = col("price_factor") - 1
    exposure = col("quotes") * exp(NEUTRAL_ELASTICITY * price_delta)
    mean, mean_square = (
        F.sum(exposure * price_delta**power) / F.sum(exposure) for power in (1, 2)
    )
    return (
        aggregate_valid_trials(trials)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            (F.sum(col("bookings") * price_delta) - F.sum("bookings") * mean).alias(
                "pull"
            ),
            (F.sum("bookings") * (mean_square - mean**2)).alias("weight"),
            count("*").alias("prices"),
        )
        .filter("prices > 1")
        .drop("prices")
    )


def _add_elasticities(segments: DataFrame, derivatives: DataFrame) -> DataFrame:
    hourly_rows = derivatives.groupBy("pickup_hour").sum("pull", "weight").collect()
    by_hour = {hour: (0.0, 0.0) for hour in range(24)} | {
        row[0]: row[1:] for row in hourly_rows
    }
    hour_gradient, hour_weight = (
        get(double_array_literal(sums), "pickup_hour")
        for sums in zip(*by_hour.values())
    )
    hour_variance = 1 / (hour_weight + _HOUR_SPREAD**-2)
    gradient = zeroifnull("pull")
    weight = zeroifnull("weight")

    def sum_other_hours(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy(*PICKUP_ZONE)) - value

    cell_variance = 1 / (sum_other_hours(weight) + _CELL_SPREAD**-2)
    cell_effect = (
        sum_other_hours(gradient - weight * hour_gradient * hour_variance)
        * cell_variance
    )
    prior = hour_gradient * hour_variance + cell_effect
    precision = weight + 1 / (hour_variance + cell_variance + _SEGMENT_SPREAD**2)
    elasticity = NEUTRAL_ELASTICITY + prior + (gradient - weight * prior) / precision
    has_trial_data = hour_weight + sum_other_hours(weight) > 0
    return (
        segments.join(derivatives, list(SEGMENT_KEYS), "full")
        .select(
            *segments.columns,
            when(has_trial_data, elasticity).alias("elasticity"),
            when(has_trial_data, precision**-0.5).alias("elasticity_error"),
            (weight / precision).alias("own_share"),
        )
        .filter("trip_count IS NOT NULL")
    )
