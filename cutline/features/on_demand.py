"""On-demand features computed as of each row's timestamp instead of at shared cutoffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from cutline.config import WindowConfig
from cutline.functions.time import days, whole_days_between
from cutline.operators.cleaning import filter_purchases
from cutline.operators.cutoffs import CUTOFF
from cutline.operators.trailing import (
    FIRST_EVENT,
    LAST_EVENT,
    TrailingDistinct,
    TrailingSum,
    trailing_aggregates,
)

RECENT_BROWSING_DAYS = 30


def is_valid_request() -> Column:
    """Return whether an entity row has a non-null customer ID and timestamp."""
    return isnotnull("customer_id") & isnotnull(CUTOFF)


def with_current_rfm(
    entity_df: DataFrame, lines: DataFrame, window_days: int = WindowConfig.window_days
) -> DataFrame:
    """Add the four RFM features, computed directly from purchases before each row's timestamp.

    Customers with no purchases in the window get null recency, and a frequency and spend of 0.
    Rows with a null customer ID or timestamp get null features.
    """
    measures = {
        "frequency": TrailingDistinct("invoice_no", window_days),
        "monetary": TrailingSum("revenue", window_days),
    }
    totals = trailing_aggregates(
        entity_df,
        filter_purchases(lines),
        ["customer_id"],
        CUTOFF,
        "invoice_ts",
        measures,
    )
    is_active = col(LAST_EVENT) >= col(CUTOFF) - days(window_days)
    return totals.select(
        *entity_df.columns,
        when(is_active, whole_days_between(LAST_EVENT, CUTOFF)).alias("recency_days"),
        *[when(is_valid_request(), col(name)).alias(name) for name in measures],
        whole_days_between(FIRST_EVENT, CUTOFF).alias("tenure_days"),
    )


def with_recent_browsing(entity_df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``n_events_30d`` and ``days_since_event``. ``events`` must already be deduplicated."""
    measures = {"n_events_30d": TrailingSum(lit(1), RECENT_BROWSING_DAYS)}
    counts = trailing_aggregates(
        entity_df, events, ["customer_id"], CUTOFF, "event_ts", measures
    )
    days_since_event = whole_days_between(LAST_EVENT, CUTOFF).alias("days_since_event")
    return counts.select(*entity_df.columns, "n_events_30d", days_since_event)
