"""Date truncation and comparison. Results for ``timestamp_ntz`` values do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(timestamp: Column) -> Column:
    """Cast the timestamp to a date."""
    return timestamp.cast("date")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(to_day(timestamp), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_day(timestamp), "month")


def is_before(timestamp: Column, cutoff_date: str) -> Column:
    """Check whether the timestamp is non-null and before the start of ``cutoff_date``, an ISO date."""
    return timestamp.isNotNull() & (
        timestamp < F.lit(cutoff_date).cast("timestamp_ntz")
    )
