"""Purchase sums, means and counts over multiple trailing windows, plus time-decayed totals.

Lines are assigned to cutoffs once, for the longest window; shorter ones use conditional aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, when

from cutline.config import ROLLING_DAYS
from cutline.functions.numbers import nan_to_null, total, try_integer_sum
from cutline.functions.time import MICROS_PER_DAY, decay_weight, micros_between
from cutline.operators.cleaning import filter_purchases
from cutline.operators.cutoffs import CUTOFF, Cutoffs, WindowBounds
from cutline.operators.entities import compute_per_entity

SPEND_HALF_LIFE_DAYS = 30


def customer_rolling_aggregates(
    lines: DataFrame, cutoffs: Cutoffs, lengths: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Compute purchase line count and total and mean revenue per customer, cutoff and window."""
    aggregates = []
    for length in lengths:
        revenue = when(_is_within_days(length), col("revenue"))
        aggregates += [
            count_if(_is_within_days(length)).alias(f"n_lines_{length}d"),
            total(revenue).alias(f"revenue_{length}d"),
            avg(revenue).alias(f"avg_revenue_{length}d"),
        ]
    purchases = _purchases_with_age(lines, cutoffs, max(lengths))
    return purchases.groupBy("customer_id", *cutoffs.keys).agg(*aggregates)


def product_rolling_aggregates(
    lines: DataFrame, cutoffs: Cutoffs, lengths: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Compute distinct orders, units sold and mean unit price per product, cutoff and window."""
    product_lines = filter_purchases(lines).where(isnotnull("stock_code"))
    return compute_per_entity(
        product_lines,
        ["stock_code"],
        lambda df: _aggregate_product_sales(df, cutoffs, lengths),
    )


def _aggregate_product_sales(
    lines: DataFrame, cutoffs: Cutoffs, lengths: Sequence[int]
) -> DataFrame:
    keys = [*cutoffs.keys, "stock_code"]
    aggregates, order_windows, columns = [], {}, []
    for length in lengths:
        orders_col, units_col, price_col = (
            f"{name}_{length}d" for name in ("n_orders", "units", "avg_price")
        )
        aggregates += [
            try_integer_sum(when(_is_within_days(length), col("quantity"))).alias(
                units_col
            ),
            avg(when(_is_within_days(length), col("unit_price"))).alias(price_col),
        ]
        order_windows[orders_col] = WindowBounds(length)
        columns += [orders_col, units_col, price_col]
    sales = (
        _purchases_with_age(lines, cutoffs, max(lengths))
        .groupBy(*keys)
        .agg(*aggregates)
    )
    order_counts = cutoffs.count_distinct(
        filter_purchases(lines),
        "invoice_ts",
        ["stock_code"],
        ["customer_id", "invoice_no"],
        order_windows,
    )
    joined = sales.join(order_counts, keys, "left").fillna(0, list(order_windows))
    return joined.select("stock_code", *cutoffs.keys, *columns)


def decayed_spend(
    lines: DataFrame, cutoffs: Cutoffs, half_life_days: float = SPEND_HALF_LIFE_DAYS
) -> DataFrame:
    """Compute time-decayed purchase line count, spend and returns per buyer and cutoff."""
    weight = col("weight")
    is_return = col("is_cancellation")
    weighted_revenue = nan_to_null(weight * col("revenue"))
    return (
        cutoffs.assign(lines, "invoice_ts")
        .withColumn("weight", decay_weight("invoice_ts", CUTOFF, half_life_days))
        .groupBy("customer_id", *cutoffs.keys)
        .agg(
            F.sum(when(~is_return, weight)).alias("decayed_lines"),
            total(when(~is_return, weighted_revenue)).alias("decayed_revenue"),
            total(when(is_return, weighted_revenue)).alias("decayed_returns"),
        )
        .where(isnotnull("decayed_lines"))
    )


def _purchases_with_age(
    lines: DataFrame, cutoffs: Cutoffs, lookback_days: int
) -> DataFrame:
    windowed = cutoffs.assign(
        filter_purchases(lines), "invoice_ts", WindowBounds(lookback_days)
    )
    return windowed.withColumn("age", micros_between("invoice_ts", CUTOFF))


def _is_within_days(max_age_days: int) -> Column:
    return col("age") <= max_age_days * MICROS_PER_DAY
