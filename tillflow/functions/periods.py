"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def week_start(column: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(F.to_date(column), "week")


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def hour_start(column: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(column), F.month(column), F.day(column), F.hour(column), zero, zero
    )


def month_index(column: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(column) * 12 + F.month(column) - 1


def epoch_micros(column: Column) -> Column:
    """Convert a date or ``timestamp_ntz``, interpreted as UTC, to microseconds since the Unix epoch."""
    elapsed = column.cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("bigint")
