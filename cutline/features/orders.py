"""Order features. An order is a customer's purchase lines that share an invoice number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, min_by

from cutline.config import ROLLING_DAYS
from cutline.functions.numbers import null_to_zero, total, try_integer_sum
from cutline.functions.time import whole_days_between
from cutline.operators.cleaning import filter_purchases
from cutline.operators.cutoffs import Cutoffs
from cutline.operators.running import RunningAggregate, compute_running_aggregates
from cutline.operators.slices import Slices
from cutline.operators.trailing import LAST_EVENT, TrailingSum, trailing_aggregates


def order_date(lines: DataFrame) -> Column:
    """Return the timestamp of an invoice's first line, ordered by ``line_id`` if available."""
    sort_col = "line_id" if "line_id" in lines.columns else "invoice_ts"
    return min_by("invoice_ts", sort_col).alias("order_date")


def filter_order_lines(lines: DataFrame) -> DataFrame:
    """Return the purchase lines that have an invoice number and therefore belong to an order."""
    return filter_purchases(lines).where(isnotnull("invoice_no"))


def aggregate_orders(lines: DataFrame) -> DataFrame:
    """Return one row per customer and invoice, with its line count, revenue, quantity and date."""
    orders = filter_order_lines(lines).groupBy("customer_id", "invoice_no")
    return orders.agg(
        count("*").alias("n_lines"),
        total("revenue").alias("order_revenue"),
        try_integer_sum("quantity").alias("order_qty"),
        order_date(lines),
    )


def order_gaps(lines: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Number each customer's orders within each window and compute the days between them."""
    keys = ["customer_id", *cutoffs.keys]
    sort_cols = ["order_date", "invoice_no"]
    windowed = cutoffs.assign(filter_order_lines(lines), "invoice_ts")
    orders = windowed.groupBy(*keys, "invoice_no").agg(order_date(lines))
    running_aggregates = compute_running_aggregates(
        orders.withColumns({"n_earlier": lit(1), "previous_date": col("order_date")}),
        Slices.plan(
            windowed.withColumnRenamed("invoice_ts", "order_date"), keys, sort_cols
        ),
        {
            "n_earlier": RunningAggregate("sum"),
            "previous_date": RunningAggregate("max"),
        },
    )
    return running_aggregates.select(
        *keys,
        "invoice_no",
        "order_date",
        (null_to_zero("n_earlier") + 1).alias("order_no"),
        whole_days_between("previous_date", "order_date").alias("gap_days"),
    )


def order_history(
    orders: DataFrame, lengths: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Compute the customer's trailing order count and spend strictly before each order."""
    measures = {}
    for length in lengths:
        measures[f"n_orders_{length}d"] = TrailingSum(lit(1), length)
        measures[f"revenue_{length}d"] = TrailingSum("order_revenue", length)
    entity_df = orders.select("customer_id", "invoice_no", "order_date")
    history = trailing_aggregates(
        entity_df, orders, ["customer_id"], "order_date", "order_date", measures
    )
    days_since_previous = whole_days_between(LAST_EVENT, "order_date").alias(
        "days_since_previous"
    )
    return history.select(*entity_df.columns, *measures, days_since_previous)
