"""Strict parsing of strings into numbers and timestamps. Invalid input returns null."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from cutline.functions.numbers import finite_or_null, null_to_zero
from cutline.functions.time import MICROS_PER_SECOND, micros_interval, timestamp_ntz_lit

SPREADSHEET_EPOCH = datetime(1899, 12, 30)
SECONDS_PER_DAY = 86_400

# Capture groups: integer, fraction, exponent. A plain cast would also accept " 1", "1d" or "NaN".
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d{1,4}))?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation as a double."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer without precision loss, accepting forms such as '17.0' or '1.7e1'."""
    integer_part, fraction_part, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    n_significant_digits = length(
        regexp_replace(concat(integer_part, fraction_part), "(?<!0)0++$", "")
    )
    n_integer_digits = greatest(
        length(integer_part) + null_to_zero(exponent.try_cast("int")), lit(0)
    )
    return when(text.rlike(r"\A-?\d+\z"), text.try_cast("long")).when(
        text.rlike(_DECIMAL_PATTERN) & (n_significant_digits <= n_integer_digits),
        text.try_cast("decimal(38, 0)").try_cast("long"),
    )


def parse_clock_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_serial_time(text: Column) -> Column:
    """Parse a spreadsheet serial date (days since 1899-12-30), rounded to the nearest second.

    Values outside the years 1 to 9999 return null.
    """
    seconds = parse_number(text) * SECONDS_PER_DAY
    bounds = datetime.min, datetime.max.replace(microsecond=0)
    in_range = seconds.between(
        *[(bound - SPREADSHEET_EPOCH).total_seconds() for bound in bounds]
    )
    elapsed = micros_interval(floor(when(in_range, seconds) + 0.5) * MICROS_PER_SECOND)
    return timestamp_ntz_lit(SPREADSHEET_EPOCH) + elapsed
