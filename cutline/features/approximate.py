"""Approximate distinct-count features that use HyperLogLog sketches to avoid shuffling values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
)

from cutline.config import ROLLING_DAYS
from cutline.functions.sketches import distinct_estimate, distinct_sketch
from cutline.functions.time import calendar_date, days
from cutline.operators.cleaning import filter_purchases
from cutline.operators.cutoffs import CUTOFF, RollingCutoffs


def estimate_product_buyers(lines: DataFrame, cutoffs: RollingCutoffs) -> DataFrame:
    """Count purchase lines and estimate distinct buyers per product and cutoff."""
    product_lines = filter_purchases(lines).where(isnotnull("stock_code"))
    return _estimate_distinct(
        product_lines, cutoffs, "stock_code", approx_buyers="customer_id"
    )


def estimate_customer_distinct_counts(
    lines: DataFrame, cutoffs: RollingCutoffs
) -> DataFrame:
    """Count purchase lines and estimate distinct orders and products per customer and cutoff."""
    return _estimate_distinct(
        filter_purchases(lines),
        cutoffs,
        "customer_id",
        approx_frequency="invoice_no",
        approx_unique_products="stock_code",
    )


def estimate_active_customers(
    lines: DataFrame, lengths: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Count purchase lines and estimate distinct buyers per midnight cutoff and window length.

    The log is scanned once to build daily sketches, which are then merged for each window.
    """
    daily_sketches = (
        filter_purchases(lines)
        .groupBy(calendar_date("invoice_ts").alias("day"))
        .agg(
            count("*").alias("n_lines"), distinct_sketch("customer_id").alias("buyers")
        )
    )
    return (
        daily_sketches.withColumn("length", explode(lit(list(lengths))))
        .withColumn("days_later", explode(sequence(lit(1), "length")))
        .groupBy(
            col("length").cast("long").alias("window_days"),
            date_add("day", "days_later").cast("timestamp_ntz").alias(CUTOFF),
        )
        .agg(
            F.sum("n_lines").alias("n_lines"),
            distinct_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def _estimate_distinct(
    lines: DataFrame, cutoffs: RollingCutoffs, entity_key: str, **distinct_cols: str
) -> DataFrame:
    """Build sketches once per entity and set of shared cutoffs, then merge them per window."""
    if cutoffs.known_by:
        raise ValueError(
            "sketches are shared between cutoffs, which must all see the same lines"
        )
    sketches = (
        lines.withColumn("expires", col("invoice_ts") + days(cutoffs.window_days))
        .groupBy(
            entity_key,
            cutoffs.index_after("invoice_ts"),
            cutoffs.index_after("expires"),
        )
        .agg(
            F.min("invoice_ts").alias("invoice_ts"),
            count("*").alias("n_lines"),
            *[
                distinct_sketch(column).alias(name)
                for name, column in distinct_cols.items()
            ],
        )
    )
    estimates = [
        distinct_estimate(hll_union_agg(name)).alias(name) for name in distinct_cols
    ]
    windows = cutoffs.assign(sketches, "invoice_ts").groupBy(entity_key, CUTOFF)
    return windows.agg(F.sum("n_lines").alias("n_lines"), *estimates)
