"""Columns derived from a trip."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    floor,
    least,
    lit,
    log2,
    month,
    try_divide,
    when,
    year,
)

from farehouse.functions.clock import seconds_between
from farehouse.functions.numeric import round_half_up

# Named stretches of the day, by pickup hour. All other hours are off-peak.
PERIOD_HOURS = {
    "Night": range(0, 6),
    "Morning_Rush": range(6, 10),
    "Evening_Rush": range(17, 21),
}
OFF_PEAK = "Off_Peak"
TIME_PERIODS = (*PERIOD_HOURS, OFF_PEAK)

# The documented ways to pay. Anything else counts as OTHER_PAYMENT.
PAYMENT_METHODS = ("Credit", "Cash", "No Charge", "Dispute")
OTHER_PAYMENT = "Other"

# Rate codes 1 to 6 are documented, and 1 is the ordinary meter; ``tariff`` adds 0 for all others.
METERED_TARIFF = 1
TARIFFS = 7


def trip_seconds() -> Column:
    """Whole seconds from pickup to drop-off."""
    return seconds_between(col("pickup_datetime"), col("dropoff_datetime"))


def trip_duration_minutes() -> Column:
    """Unrounded minutes from pickup to drop-off."""
    return trip_seconds() / 60


def speed_mph() -> Column:
    """The mean speed of a silver trip."""
    # A caller's filter on this may be evaluated ahead of the rule that excludes a zero duration.
    return try_divide(60 * col("trip_distance"), "trip_duration_minutes")


def picked_up_before(day: date) -> Column:
    """Whether the pickup was before the start of the day; a filter that reaches the file scan."""
    return col("pickup_datetime") < lit(day).cast("timestamp_ntz")


def calendar_parts(pickup: Column) -> dict[str, Column]:
    """Year, month, day of week (1 is Sunday) and hour of the pickup, by column name."""
    parts = (year, month, dayofweek, F.hour)
    return {f"pickup_{part.__name__}": part(pickup) for part in parts}


def unit_fare(fare: Column, units: Column) -> Column:
    """The fare per mile or per minute, to the cent; 0 if there are no such units to divide by."""
    return when(units > 0, round_half_up(try_divide(fare, units), 2)).otherwise(0.0)


def trip_type(miles: Column) -> Column:
    """Local below 1 mile, Medium through 5, Long through 15, and Very_Long for the rest."""
    return (
        when(miles < 1, "Local")
        .when(miles <= 5, "Medium")
        .when(miles <= 15, "Long")
        .otherwise("Very_Long")
    )


def time_period(hour: Column) -> Column:
    """The stretch of the day that an hour belongs to."""
    named = [
        when(hour.between(on[0], on[-1]), name) for name, on in PERIOD_HOURS.items()
    ]
    return coalesce(*named, lit(OFF_PEAK))


def payment_method(payment_type: Column) -> Column:
    """The documented method behind a spelling, ignoring outer spaces and ASCII letter case."""
    known = [
        when(payment_type.rlike(rf"(?i)\A *{name} *\z"), name)
        for name in PAYMENT_METHODS
    ]
    return coalesce(*known, lit(OTHER_PAYMENT))


def tariff() -> Column:
    """The documented rate code, or 0 for one that is missing or unknown."""
    code = col("rate_code_id")
    return when(code.between(1, TARIFFS - 1), code).otherwise(0)


def distance_band(miles: Column, per_doubling: int, bands: int) -> Column:
    """A number below ``bands`` that rises by ``per_doubling`` whenever ``1 + miles`` doubles."""
    return least(floor(log2(1 + miles) * per_doubling), lit(bands - 1)).cast("int")
