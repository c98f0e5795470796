"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_number(instant: Column, period: timedelta) -> Column:
    """Return the number of whole periods from the Unix epoch to `instant`, rounded down."""
    epoch_micros = unix_micros(instant)
    period_start = epoch_micros - pmod(epoch_micros, lit(micros(period)))
    return call_function("div", period_start, lit(micros(period)))


def in_periods(instant: Column, period: timedelta, first: int, last: int) -> Column:
    """Return a filter for `period_number` in [`first`, `last`] that supports predicate pushdown."""
    start, end = (
        timestamp_micros(lit(bound * micros(period))) for bound in (first, last + 1)
    )
    return (instant >= start) & (instant < end)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of `instant`."""
    return date_from_unix_date(period_number(instant, timedelta(days=1)).cast("int"))
