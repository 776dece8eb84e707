"""Data quality rules that a trip must pass to enter the silver layer.

A null input fails the rule. Following Spark semantics, NaN compares greater than any number.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    expr,
    isnotnull,
    when,
)

from farehouse.functions.trips import trip_seconds

# Columns that must be non-null in every trip record.
REQUIRED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "pickup_latitude",
    "pickup_longitude",
    "total_amount",
)

# Range checks as SQL predicates, keyed by rule name.
RANGE_RULES = {
    "distance": "trip_distance > 0",
    "passengers": "passenger_count BETWEEN 1 AND 8",
    "total": "total_amount >= 0",
    "coordinates": """
        pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180
        AND dropoff_latitude BETWEEN -90 AND 90 AND dropoff_longitude BETWEEN -180 AND 180
    """,
}


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions in order, or an empty array if none match."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def quality_rules() -> dict[str, Column]:
    """Return the rule predicates by name. Null inputs yield null, which counts as a failure."""
    range_checks = {name: expr(rule) for name, rule in RANGE_RULES.items()}
    return range_checks | {"duration": trip_seconds() > 0}


def passes_rules() -> Column:
    """Return the filter for valid trips. Its simple comparisons support predicate pushdown."""
    return all_of(quality_rules().values())


def is_rejected() -> Column:
    """Return the exact complement of ``passes_rules``. The result is never null."""
    return ~passes_rules().eqNullSafe(True)


def rule_violations() -> dict[str, Column]:
    """Return a non-null violation flag for each rule."""
    return {name: ~rule.eqNullSafe(True) for name, rule in quality_rules().items()}


def funnel_counts() -> dict[str, Column]:
    """Return aggregates that count the rows remaining after each validation stage in one pass."""
    is_complete = all_of(isnotnull(name) for name in REQUIRED_COLUMNS)
    is_in_range = is_complete & all_of(expr(rule) for rule in RANGE_RULES.values())
    return {
        "raw": count("*"),
        "required": count_if(is_complete),
        "valid": count_if(is_in_range),
        "positive_duration": count_if(passes_rules()),
    }
