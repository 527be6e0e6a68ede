"""Purchase labels indicating whether a customer buys within the horizon after a given time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from cutline.config import WindowConfig
from cutline.functions.time import days, timestamp_ntz_lit
from cutline.operators.asof import add_next_event_time
from cutline.operators.cleaning import filter_purchases
from cutline.operators.cutoffs import (
    CUTOFF,
    FEATURE_WINDOW,
    Cutoffs,
    WindowBounds,
    time_span,
)

LABEL = "purchased"


def purchase_labels(
    lines: DataFrame, cutoffs: Cutoffs, horizon_days: int = WindowConfig.horizon_days
) -> DataFrame:
    """Label each customer who bought in a cutoff's window with whether they buy in its horizon.

    A single aggregation covers both the feature window and the label horizon, avoiding a join.
    """
    window_bounds = {"is_active": FEATURE_WINDOW, LABEL: WindowBounds(0, horizon_days)}
    flags = cutoffs.occurrences(
        filter_purchases(lines), "invoice_ts", ["customer_id"], window_bounds
    )
    return flags.where(col("is_active") == 1).drop("is_active")


def horizon_complete(
    log_end: datetime | None, horizon_days: int = WindowConfig.horizon_days
) -> Column:
    """Return whether the log covers the row's full horizon, making a label of 0 final."""
    return coalesce(
        col(CUTOFF) + days(horizon_days) <= timestamp_ntz_lit(log_end), lit(False)
    )


def with_next_purchase(
    entity_df: DataFrame,
    purchases: DataFrame,
    name: str,
    horizon_days: int = WindowConfig.horizon_days,
) -> DataFrame:
    """Add column ``name`` with the customer's first purchase time in the row's horizon, or null."""
    joined = add_next_event_time(
        entity_df, purchases, ["customer_id"], CUTOFF, "invoice_ts", name
    )
    in_horizon = col(name) < col(CUTOFF) + days(horizon_days)
    return joined.withColumn(name, when(in_horizon, col(name)))


def label_frame(
    entity_df: DataFrame,
    lines: DataFrame,
    name: str = LABEL,
    horizon_days: int = WindowConfig.horizon_days,
) -> DataFrame:
    """Add ``next_purchase_ts`` and the label column ``name`` to an entity DataFrame.

    The label is null if the horizon is incomplete and has no purchase yet, or if the row's
    customer ID or timestamp is null.
    """
    is_complete = horizon_complete(time_span(lines, "invoice_ts").last, horizon_days)
    label = when(isnotnull("next_purchase_ts"), 1).when(
        is_complete & isnotnull("customer_id"), 0
    )
    joined = with_next_purchase(
        entity_df, filter_purchases(lines), "next_purchase_ts", horizon_days
    )
    return joined.withColumn(name, label.cast("long"))
