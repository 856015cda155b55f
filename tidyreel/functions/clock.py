"""Arithmetic on timestamps without time zone.

Spark's ``date_trunc`` and ``timestamp_diff``, and Python datetime literals, convert through the
session time zone and give incorrect results around daylight saving transitions. These functions
do not depend on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods from ``start`` to ``end``."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def full_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of complete seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def truncate_to_minute(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the minute."""
    return F.col(timestamp_col) - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp_col)
    )


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def month_end(timestamp_col: str) -> Column:
    """Return the last day of the month for a timestamp column."""
    return F.last_day(to_calendar_date(timestamp_col))
