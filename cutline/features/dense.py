"""RFM features for dense cutoff grids, where exploding each line per window is too expensive.

With a one-day step, each line falls in 90 windows. A customer's aggregates change only at cutoffs
where a purchase enters or leaves the window, so they are computed there and forward-filled. Each
customer has at most one change row per cutoff, regardless of their line count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from cutline.functions.numbers import null_to_zero
from cutline.functions.time import timestamp_ntz_lit, whole_days_between
from cutline.operators.cleaning import filter_purchases
from cutline.operators.cutoffs import CUTOFF, RollingCutoffs


def dense_rfm_features(lines: DataFrame, cutoffs: RollingCutoffs) -> DataFrame:
    """Compute the same rows as ``rfm_features`` at a cost independent of window overlap."""
    window_steps, remainder = divmod(cutoffs.window_days, cutoffs.step_days)
    if remainder or cutoffs.known_by:
        raise ValueError(
            "a dense grid needs a window of whole steps that sees all lines"
        )

    window_spec = Window.partitionBy("customer_id").orderBy("index")
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trailing_window = window_spec.rangeBetween(1 - window_steps, Window.currentRow)
    states = _changes(lines, cutoffs, window_steps).select(
        "customer_id",
        greatest("index", lit(0)).alias("valid_from"),
        (least(lead("index").over(window_spec), lit(cutoffs.count)) - 1).alias(
            "valid_to"
        ),
        F.min("first_purchase").over(cumulative_window).alias("first_purchase"),
        F.max("last_purchase").over(trailing_window).alias("last_purchase"),
        F.sum("new_orders").over(cumulative_window).alias("frequency"),
        F.sum("revenue").over(trailing_window).alias("monetary"),
    )
    active = states.where(
        isnotnull("last_purchase") & (col("valid_from") <= col("valid_to"))
    )
    return (
        active.withColumn("index", explode(sequence("valid_from", "valid_to")))
        .withColumn(CUTOFF, cutoffs.time_of(col("index")))
        .select(
            "customer_id",
            CUTOFF,
            whole_days_between("last_purchase", CUTOFF).alias("recency_days"),
            null_to_zero("frequency").alias("frequency"),
            null_to_zero("monetary").alias("monetary"),
            whole_days_between("first_purchase", CUTOFF).alias("tenure_days"),
        )
    )


def _changes(lines: DataFrame, cutoffs: RollingCutoffs, window_steps: int) -> DataFrame:
    """Aggregate new purchases and the order count delta per customer and cutoff index.

    An invoice whose lines span several steps is counted again only after its previous lines have
    left the window.
    """
    invoice_steps = (
        filter_purchases(lines)
        .where(col("invoice_ts") < timestamp_ntz_lit(cutoffs.at(cutoffs.count - 1)))
        .groupBy(
            "customer_id",
            "invoice_no",
            cutoffs.index_after("invoice_ts").alias("enters"),
        )
        .agg(
            F.min("invoice_ts").alias("first_purchase"),
            F.max("invoice_ts").alias("last_purchase"),
            F.sum("revenue").alias("revenue"),
        )
    )
    start, delta = col("enters"), col("change")
    prev_start = lag(start).over(
        Window.partitionBy("customer_id", "invoice_no").orderBy(start)
    )
    index_by_delta = create_map(
        lit(0), start, lit(1), "counts_from", lit(-1), start + window_steps
    )
    return (
        invoice_steps.withColumn(
            "counts_from", greatest(start, prev_start + window_steps)
        )
        .select("*", explode(index_by_delta).alias("change", "index"))
        .groupBy("customer_id", "index")
        .agg(
            F.min(when(delta == 0, col("first_purchase"))).alias("first_purchase"),
            F.max(when(delta == 0, col("last_purchase"))).alias("last_purchase"),
            F.sum(when(delta == 0, col("revenue"))).alias("revenue"),
            F.sum(when(isnotnull("invoice_no"), delta)).alias("new_orders"),
        )
    )
