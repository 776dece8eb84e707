"""Fare classes and their display labels."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, format_string, get, isnan, lit, when

# The low, middle and high fare classes, with their display names and band label formats.
FARE_LABELS = (0, 1, 2)
CLASS_NAMES = ("Low 🟢", "Mid 🟡", "High 🔴")
BAND_FORMATS = (
    "Tarifa Baja  ($%.2f - $%.2f)",
    "Tarifa Media ($%.2f - $%.2f)",
    "Tarifa Alta  ($%.2f - $%.2f)",
)


def fare_label(
    fare: Column, p33: Column | float | None, p66: Column | float | None
) -> Column:
    """Classify a fare by the number of thresholds it exceeds. Ties go to the lower class.

    Returns null if the fare is null or NaN, or if either threshold is null.
    """
    return when(~isnan(fare), (fare > p33).cast("int") + (fare > p66).cast("int"))


def format_band_labels(edges: Sequence[Column]) -> Column:
    """Format four ascending bin edges as an array of three band labels."""
    # Round to six decimals first so floating-point error from interpolation cannot flip a half cent.
    rounded_edges = [F.round(F.round(edge, 6), 2) for edge in edges]
    bands = zip(BAND_FORMATS, pairwise(rounded_edges), strict=True)
    return array(*(format_string(template, *bounds) for template, bounds in bands))


def lookup_class_label(display_labels: Sequence[str], label: Column) -> Column:
    """Return the display label at index ``label``, or null if ``label`` is null."""
    return get(lit(list(display_labels)).cast("array<string>"), label)


def class_name(label: Column) -> Column:
    """Return the short display name of a fare class."""
    return lookup_class_label(CLASS_NAMES, label)
