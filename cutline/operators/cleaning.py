"""Clean raw invoice lines and browsing events for feature computation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from cutline.functions.numbers import nan_to_null

CANCELLATION_PREFIX = "C"


def line_revenue() -> Column:
    """Return signed revenue (quantity times unit price), or null if it is missing or NaN."""
    return nan_to_null(col("quantity") * col("unit_price"))


def is_cancellation() -> Column:
    """Return whether the invoice number starts with an uppercase C.

    Whitespace is not trimmed, and a null invoice number counts as a purchase.
    """
    return coalesce(col("invoice_no").startswith(CANCELLATION_PREFIX), lit(False))


def filter_with_customer(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null ``customer_id``."""
    return df.where(isnotnull("customer_id"))


def clean_lines(raw_df: DataFrame) -> DataFrame:
    """Keep the lines that have a customer, and add ``revenue`` and ``is_cancellation``.

    Duplicate lines, cancellations and zero or negative amounts are retained because they reflect
    customer behaviour. This function is idempotent.
    """
    return filter_with_customer(raw_df).withColumns(
        {
            "unit_price": nan_to_null("unit_price"),
            "revenue": line_revenue(),
            "is_cancellation": is_cancellation(),
        }
    )


def prepare_lines(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned lines with a non-null timestamp, the input to all features and labels."""
    return clean_lines(raw_df).where(isnotnull("invoice_ts"))


def filter_purchases(lines_df: DataFrame) -> DataFrame:
    """Exclude cancellations from the cleaned lines."""
    return lines_df.where(~col("is_cancellation"))


def filter_customer_events(telemetry_df: DataFrame) -> DataFrame:
    """Keep the browsing events that have a customer and a timestamp, without deduplicating."""
    return filter_with_customer(telemetry_df).where(isnotnull("event_ts"))


def deduplicate_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and the given columns, dropping duplicate events.

    Redelivered events are exact duplicates, so only the required columns need to be shuffled.
    """
    return events_df.select("event_id", *columns).distinct()
