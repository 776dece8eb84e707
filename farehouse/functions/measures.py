"""Published measures over the silver layer, defined centrally to keep them consistent."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Revenue and average fare use the total amount charged, not the base fare.
MEASURES = {
    "trip_count": "count(*)",
    "total_trips": "count(*)",
    "pickup_count": "count(*)",
    "pickups": "count(*)",
    "payment_count": "count(*)",
    "revenue": "sum(total_amount)",
    "total_revenue": "sum(total_amount)",
    "avg_fare": "avg(total_amount)",
    "avg_amount": "avg(total_amount)",
    "avg_tip": "avg(tip_amount)",
    "avg_distance": "avg(trip_distance)",
    "total_miles": "sum(trip_distance)",
    "avg_passengers": "avg(passenger_count)",
    "avg_duration": "avg(trip_duration_minutes)",
    # Uses a mergeable sketch that returns an observed value, with rank error at most 1/20,000.
    "median_duration": "percentile_approx(trip_duration_minutes, 0.5, 20000)",
}


def measures(*names: str) -> list[Column]:
    """Return the named measures as aliased expressions for ``agg``."""
    return [expr(f"{MEASURES[name]} AS {name}") for name in names]
