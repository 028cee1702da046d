"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    month,
    pmod,
    timestamp_micros,
    unix_micros,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def period(timestamp: Column | str, length: timedelta) -> Column:
    """Return the number of periods of ``length`` from the epoch to the timestamp, rounded down."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(length))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(period(timestamp, HOUR) * to_micros(HOUR))


def day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period(timestamp, DAY).cast("int"))


def year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(day(timestamp))


def month_number(timestamp: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    date = day(timestamp)
    return F.year(date) * 12 + month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a `month_number` as ``yyyy-MM``."""
    year_part = floor(month_index / 12).cast("string")
    month_part = (month_index % 12 + 1).cast("string")
    return concat(lpad(year_part, 4, "0"), lit("-"), lpad(month_part, 2, "0"))
