"""Geospatial grid cells and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from farehouse.functions.numeric import to_fixed_point

EARTH_RADIUS_MILES = 3958.8
ZONE_DECIMALS = 2
PICKUP_ZONE = ("pickup_zone_lat", "pickup_zone_lng")


def zone_columns(endpoint: str = "pickup", places: int = ZONE_DECIMALS) -> list[Column]:
    """Return grid cell columns by rounding the ``"pickup"`` or ``"dropoff"`` coordinates."""
    scale = 10.0**places
    return [
        (to_fixed_point(col(f"{endpoint}_latitude"), places) / scale).alias(
            f"{endpoint}_zone_lat"
        ),
        (to_fixed_point(col(f"{endpoint}_longitude"), places) / scale).alias(
            f"{endpoint}_zone_lng"
        ),
    ]


def grid_width(places: int) -> int:
    """Return the row stride: the ID difference between a cell and its northern neighbor.

    Each row is padded with one unused ID so that cells at longitudes -180 and 180 are not adjacent.
    """
    return 360 * 10**places + 2


def grid_cell_id(endpoint: str = "pickup", places: int = ZONE_DECIMALS) -> Column:
    """Encode valid coordinates as a grid cell ID, ordered by latitude, then longitude."""
    lat_index = to_fixed_point(col(f"{endpoint}_latitude"), places) + 90 * 10**places
    lng_index = to_fixed_point(col(f"{endpoint}_longitude"), places) + 180 * 10**places
    return (lat_index * grid_width(places) + lng_index).try_cast("long")


def cell_coordinates(cell_id: Column, places: int) -> tuple[Column, Column]:
    """Decode a ``grid_cell_id`` into the cell's latitude and longitude."""
    scale, width = 10**places, grid_width(places)
    return (floor(cell_id / width) - 90 * scale) / scale, (
        cell_id % width - 180 * scale
    ) / scale


def has_gps_fix(endpoint: str) -> Column:
    """Return false for coordinates (0, 0), which meters report when they have no GPS fix."""
    return (col(f"{endpoint}_latitude") != 0) | (col(f"{endpoint}_longitude") != 0)


def straight_miles() -> Column:
    """Return haversine miles from pickup to drop-off, or null if either lacks a GPS fix."""
    from_lat = radians("pickup_latitude")
    to_lat = radians("dropoff_latitude")
    delta_lng = radians("dropoff_longitude") - radians("pickup_longitude")
    haversine = (
        sin((to_lat - from_lat) / 2) ** 2
        + cos(from_lat) * cos(to_lat) * sin(delta_lng / 2) ** 2
    )
    angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when(
        has_gps_fix("pickup") & has_gps_fix("dropoff"), angle * EARTH_RADIUS_MILES
    )
