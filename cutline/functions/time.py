"""Arithmetic on ``TIMESTAMP_NTZ`` columns, where a day is always 24 hours.

Spark's ``timestampdiff``, ``date_trunc`` and ``datetime`` literals convert through the session time
zone and shift timestamps that fall into a daylight-saving gap. These helpers use only intervals and
dates, so their results do not depend on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr, lit, make_dt_interval, trunc

from cutline.functions.numbers import ColumnOrName, as_column, integer_divide

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def timestamp_ntz_lit(time: datetime | None) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{time}'" if time else "CAST(NULL AS TIMESTAMP_NTZ)")


def days(n_days: Column | int) -> Column:
    """Create an interval of ``n_days`` 24-hour days."""
    if isinstance(n_days, Column):
        return make_dt_interval(n_days)
    return expr(f"INTERVAL '{n_days}' DAY")


def micros_interval(n_micros: Column | int) -> Column:
    """Create an interval of ``n_micros`` microseconds."""
    return expr("INTERVAL '0.000001' SECOND") * n_micros


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return integer_divide(as_column(end) - as_column(start), micros_interval(1))


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_lit(EPOCH), time)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods from ``start`` to a later ``end``, e.g. 0 for 23:00 to 08:00."""
    return integer_divide(as_column(end) - as_column(start), days(1))


def fractional_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_DAY


def period_index(offset_micros: ColumnOrName, length_days: int) -> Column:
    """Return the index of the ``length_days`` period containing an offset (-1 just before 0)."""
    period_micros = length_days * MICROS_PER_DAY
    # Integer division truncates towards zero, so shift the offset into the positive range first.
    shift = 2**62 // period_micros
    return (
        integer_divide(as_column(offset_micros) + shift * period_micros, period_micros)
        - shift
    )


def calendar_date(time: ColumnOrName) -> Column:
    """Return the date part of ``time``."""
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the calendar month as a date."""
    return trunc(calendar_date(time), "month")


def next_midnight(time: ColumnOrName) -> Column:
    """Return the first midnight strictly after ``time``."""
    return date_add(calendar_date(time), 1).cast("timestamp_ntz")


def decay_weight(
    time: ColumnOrName, as_of: ColumnOrName, half_life_days: float
) -> Column:
    """Return an event's decay weight at ``as_of``: initially 1, halved every ``half_life_days``."""
    return F.pow(lit(0.5), fractional_days_between(time, as_of) / half_life_days)
