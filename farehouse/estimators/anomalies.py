"""Anomaly detection for meter faults and overcharging missed by the static data quality rules."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    ln,
    rint,
    try_divide,
    when,
)

from farehouse.functions.geo import straight_miles
from farehouse.functions.numeric import double_array_literal, is_finite
from farehouse.functions.rules import matching_condition_names
from farehouse.functions.trips import TARIFFS, distance_band, speed_mph, tariff
from farehouse.operators.frames import explode_records, alias_columns
from farehouse.operators.quantiles import exact_quantiles

# Flag a trip when any check's absolute robust z-score within its peer group exceeds this value.
ANOMALY_THRESHOLD = 6.0

# Weight of the global baseline, in trips, when shrinking a peer group's statistics towards it.
_PRIOR_SAMPLE_SIZE = 5
_METRIC_COLUMNS = {
    "fare": "fare_amount",
    "total": "total_amount",
    "distance": "trip_distance",
}
_RESOLUTION = 0.01
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_GLOBAL_GROUP_ID = -1

# A metric's median and robust standard deviation, keyed by peer group ID.
Baselines = dict[int, tuple[float, float]]


@dataclass(frozen=True)
class AnomalyCheck:
    """A log-scale trip metric, compared across trips with the same ``peers`` group ID.

    ``least_spread`` is a floor on the standard deviation. It prevents small deviations in a nearly
    constant metric, such as a flat fare, from being flagged.
    """

    measure: Column
    peers: Column
    least_spread: float


def get_anomaly_checks() -> dict[str, AnomalyCheck]:
    """Return the anomaly checks, keyed by name."""
    miles = col("trip_distance")
    fare = col("fare_amount")
    fare_group_id = distance_band(miles, per_doubling=4, bands=24) * TARIFFS + tariff()
    # Add a mile for the base fare, so distances without peers are comparable to the global baseline.
    fare_per_mile = try_divide(fare, miles + 1)
    detour_ratio = try_divide(miles + 0.25, straight_miles() + 0.25)
    surcharges = col("total_amount") - fare - col("tip_amount") - col("tolls_amount")
    return {
        "fare": AnomalyCheck(asinh(fare_per_mile), fare_group_id, 0.08),
        "speed": AnomalyCheck(
            ln(speed_mph()), distance_band(miles, per_doubling=1, bands=5), 0.2
        ),
        "detour": AnomalyCheck(ln(detour_ratio), tariff(), 0.1),
        "surcharge": AnomalyCheck(asinh(surcharges), col("pickup_hour"), 0.3),
    }


def score_anomalies(
    silver_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each trip's robust z-score per check and the largest magnitude as its anomaly score.

    Baselines use each peer group's median and quartiles in the input, making them robust to the
    outliers being detected. ``reasons`` lists every check that exceeds the threshold with its
    direction, such as "high_fare", and is null for normal trips. A null or non-finite fare, total
    or distance is also an anomaly, such as "unusable_fare", and scores at least twice the
    threshold.
    """
    checks = get_anomaly_checks()
    metrics_df = silver_df.select(
        "trip_id",
        "vendor_id",
        "pickup_datetime",
        "trip_distance",
        "trip_duration_minutes",
        "fare_amount",
        "total_amount",
        *alias_columns(
            {f"{name}_measure": check.measure for name, check in checks.items()}
        ),
        *alias_columns(
            {f"{name}_peers": check.peers for name, check in checks.items()}
        ),
    )
    baselines = _compute_baselines(metrics_df, list(checks))
    deviations = {
        f"{name}_deviation": _deviation(name, baselines[name], check.least_spread)
        for name, check in checks.items()
    }
    outlier_flags = {
        f"{direction}_{name}": col(f"{name}_deviation") * sign > threshold
        for name in checks
        for sign, direction in ((1, "high"), (-1, "low"))
    }
    invalid_flags = {
        f"unusable_{name}": ~is_finite(col(column))
        for name, column in _METRIC_COLUMNS.items()
    }
    min_score = when(greatest(*invalid_flags.values()), 2 * threshold).otherwise(0.0)
    reasons = matching_condition_names(invalid_flags | outlier_flags)
    is_anomaly = col("anomaly_score") > threshold
    return (
        metrics_df.withColumns(deviations)
        .drop(
            *(f"{name}_{suffix}" for name in checks for suffix in ("measure", "peers"))
        )
        .withColumn("anomaly_score", greatest(*map(F.abs, deviations), min_score))
        .withColumns({"is_anomaly": is_anomaly, "reasons": when(is_anomaly, reasons)})
    )


def _compute_baselines(
    metrics_df: DataFrame, check_names: list[str]
) -> dict[str, Baselines]:
    """Compute baselines for all checks in one scan. Only about 200 peer groups are collected."""
    exploded_metrics = explode_records(
        {"check": index, "peers": col(f"{name}_peers"), "value": col(f"{name}_measure")}
        for index, name in enumerate(check_names)
    )
    value = col("value")
    histogram_df = (
        metrics_df.select(exploded_metrics)
        .filter(is_finite(value))
        .groupBy(
            "check", "peers", (rint(value / _RESOLUTION) * _RESOLUTION).alias("value")
        )
        .count()
        .withColumn("peers", explode(array("peers", lit(_GLOBAL_GROUP_ID))))
    )
    quartiles = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    quartiles_df = exact_quantiles(
        histogram_df, "value", quartiles, ["check", "peers"], weight="count"
    )
    baselines = {name: {} for name in check_names}
    group_stats = quartiles_df.collect()
    global_stats = {
        group.check: group for group in group_stats if group.peers == _GLOBAL_GROUP_ID
    }
    for group in group_stats:
        baselines[check_names[group.check]][group.peers] = _shrink_to_global(
            group, global_stats[group.check]
        )
    return baselines


def _shrink_to_global(group: Row, global_stats: Row) -> tuple[float, float]:
    """Shrink a group's median and scale towards the global values; smaller groups shrink more."""
    weight = group.row_count / (group.row_count + _PRIOR_SAMPLE_SIZE)
    stddevs = [
        (stats.upper - stats.lower) / _IQR_PER_STDDEV for stats in (group, global_stats)
    ]
    shift = (1 - weight) * (global_stats.median - group.median)
    variance = weight * stddevs[0] ** 2 + (1 - weight) * stddevs[1] ** 2 + shift**2
    return group.median + shift, math.sqrt(variance)


def _deviation(name: str, baselines: Baselines, min_stddev: float) -> Column:
    """Return the robust z-score within the peer group, or null for a null or non-finite metric."""
    fallback = baselines.get(_GLOBAL_GROUP_ID, (0.0, min_stddev))
    lookup = [
        baselines.get(group_id, fallback)
        for group_id in range(max(baselines, default=0) + 1)
    ] + [fallback]
    group_id = least(f"{name}_peers", lit(len(lookup) - 1))
    metric = col(f"{name}_measure")
    group_median = get(double_array_literal(median for median, _ in lookup), group_id)
    scale = get(
        double_array_literal(max(stddev, min_stddev) for _, stddev in lookup), group_id
    )
    return when(is_finite(metric), (metric - group_median) / scale)
