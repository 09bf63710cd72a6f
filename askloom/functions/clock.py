"""Timestamp arithmetic in integer microseconds and UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from askloom.functions.columns import ColumnOrName

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(instant: ColumnOrName, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_micros(instant), period_micros)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def truncate_to_utc_hour(instant: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_index(instant, HOUR) * HOUR)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def sum_durations(micros: Column, unit: int) -> Column:
    """Sum durations and convert the total to ``unit``. Summing as decimal is exact and avoids bigint overflow."""
    return F.sum(micros.cast("decimal(28,0)")).cast("double") / unit
