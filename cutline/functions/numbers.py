"""Numeric column expressions with explicit handling of nulls, NaN and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nanvl,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it instead of propagating it."""
    return nanvl(value, lit(None).cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), as_column(value))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def try_integer_sum(value: ColumnOrName) -> Column:
    """Sum integers like ``total``, returning null instead of failing on 64-bit overflow."""
    return total(as_column(value).cast("decimal(19, 0)")).try_cast("long")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return null_to_zero(try_divide(numerator, denominator))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division of numbers or intervals, truncating towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))
