"""Date and time expressions, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    make_date,
    pmod,
    timestamp_micros,
    unix_micros,
    year,
)


def month_index(date: Column) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return year(date) * 12 + F.month(date) - 1


def month_start(month: Column) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return make_date(floor(month / 12).cast("int"), pmod(month, 12) + 1, lit(1))


def is_time_of_day(text: Column) -> Column:
    """Check whether `text` is a time from `00:00:00` to `23:59:59`. Valid values sort chronologically."""
    return text.rlike(r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column, period: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `period` since the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _to_microseconds(period)))


def gap_exceeds(later: Column, earlier: Column, threshold: timedelta) -> Column:
    """Check whether the time elapsed from `earlier` to `later` exceeds `threshold`."""
    return unix_micros(later) - unix_micros(earlier) > _to_microseconds(threshold)
