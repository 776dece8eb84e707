"""Wall-clock timestamp arithmetic.

Trip timestamps are timezone-naive. ``date_trunc`` and ``timestampdiff`` would interpret them in the
session time zone and shift any that fall in a daylight-saving gap. These expressions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    make_dt_interval,
    pmod,
    second,
    trunc,
    unix_timestamp,
)


def to_epoch_seconds(moment: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down."""
    seconds = unix_timestamp(moment)
    # Spark truncates towards zero, which rounds up pre-epoch timestamps with fractional seconds.
    was_rounded_up = (seconds <= 0) & (pmod(seconds, 60) != second(moment))
    return seconds - was_rounded_up.cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, after truncating both to whole seconds."""
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def month_start(moment: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(moment.cast("date"), "month")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour, returning a ``timestamp_ntz``."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(moment))
