"""Rounding, numeric validity checks and retractable sums."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, rint, signum, when

# Doubles preserve 15 significant decimal digits; one is reserved for the rounding midpoint.
_MAX_EXACT_SCALED_VALUE = 1e14
_COARSE_UNIT = 2.0**20


def is_number(value: Column) -> Column:
    """Return true unless the value is null or NaN."""
    return (value <= math.inf).eqNullSafe(True)


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return (F.abs(value) < math.inf).eqNullSafe(True)


def to_fixed_point(value: Column, places: int) -> Column:
    """Convert to a whole number of ``10 ** -places`` units, e.g. 1.005 to 101 units of 0.01.

    Ties round away from zero, based on the decimal representation. That representation is at or
    above a midpoint exactly when the double is at or above the double nearest to that midpoint, so
    one comparison replaces the per-row string conversion in Spark's ``round``.
    """
    scale = 10.0**places
    magnitude = F.abs(value)
    lower = rint(magnitude * scale - 0.5)
    units = lower + (magnitude >= (lower + 0.5) / scale).cast("double")
    # Adding zero normalizes -0.0 to 0.0.
    return signum(value) * units + 0.0


def round_half_up(value: Column, places: int) -> Column:
    """Round like Spark's ``round(value, places)``, but faster. For example, 1.005 becomes 1.01."""
    scale = 10.0**places
    rounded = to_fixed_point(value, places) / scale
    return when(F.abs(value) < _MAX_EXACT_SCALED_VALUE / scale, rounded).otherwise(
        F.round(value, places)
    )


def split_retractable_parts(name: str) -> dict[str, Column]:
    """Split an amount into components whose sums remain correct when a row is retracted.

    A plain sum cannot recover from NaN or infinity, and a huge outlier destroys its cent precision.
    Instead, large and small magnitudes are summed separately and infinities are counted, with NaN
    counted as both +inf and -inf. Use ``combine_partial_sums`` to reconstruct the total.
    """
    amount = col(name)
    finite = when(is_finite(amount), amount).otherwise(0.0)
    coarse = rint(finite / _COARSE_UNIT) * _COARSE_UNIT
    return {
        f"{name}_coarse": coarse,
        f"{name}_fine": finite - coarse,
        f"{name}_above": when(amount >= math.inf, 1).otherwise(0).cast("long"),
        f"{name}_below": when(-amount >= math.inf, 1).otherwise(0).cast("long"),
    }


def combine_partial_sums(name: str) -> Column:
    """Reconstruct a total from the summed components of ``split_retractable_parts``."""
    pos_inf_term = when(col(f"{name}_above") > 0, math.inf).otherwise(0.0)
    neg_inf_term = when(col(f"{name}_below") > 0, -math.inf).otherwise(0.0)
    return col(f"{name}_coarse") + col(f"{name}_fine") + pos_inf_term + neg_inf_term


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to the range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal with one JVM call instead of one per element."""
    elements_sql = ", ".join(f"'{float(value)!r}'" for value in values)
    return expr(f"CAST(array({elements_sql}) AS array<double>)")
