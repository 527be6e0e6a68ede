"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
)

# In Java regular expressions, whitespace is the space character and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Spark re-evaluates an expression referenced in a lambda for every element, which makes text
    processing quadratic in the text length. A lambda variable is only looked up.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def find_all(text: Column, pattern: str) -> Column:
    """Extract all matches of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of ``pattern``."""
    return regexp_count(text, lit(pattern)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
