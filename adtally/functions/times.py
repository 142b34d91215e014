"""Calendar arithmetic on epoch seconds.

Uses only integers and dates, never timestamps, so results are independent of the session time zone
and stay exact for implausible values such as -1 or epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)

from adtally.functions.columns import as_column
from adtally.schedule import DAY


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return ``floor(time / period_seconds)`` without floating-point precision loss."""
    time = as_column(time)
    return call_function("div", time, lit(period_seconds)) - (
        time % period_seconds < 0
    ).cast("long")


def day_start(time: Column | str) -> Column:
    """Truncate ``time`` to the start of its UTC day, in epoch seconds."""
    return period_number(time, DAY) * DAY


def utc_date(time: Column | str) -> Column:
    """Format the UTC date of ``time`` as ``YYYY-MM-DD``."""
    return date_from_unix_date(period_number(time, DAY).cast("int")).cast("string")


def day_number(date: Column | str) -> Column:
    """Return days since 1970-01-01, or null if the input is not a valid ``YYYY-MM-DD`` date."""
    date = as_column(date)
    return when(
        date.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), unix_date(date.try_cast("date"))
    )


def arrival_delay_days() -> Column:
    """Return UTC days between an impression's request and arrival, or null if either is unknown."""
    return day_number("partition_date") - period_number("request_unixtime", DAY)
