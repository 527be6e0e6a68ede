"""The nine customer features: recency, frequency, spend, tenure and shopping behaviour.

Lines are aggregated in stages: by invoice, then by day, then by customer. Each stage uses partial
aggregation and fine-grained keys to avoid skew from high-volume customers such as resellers. The
only window function runs on one row per customer and day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, when

from cutline.features.orders import order_date
from cutline.functions.numbers import null_to_zero, safe_divide, total
from cutline.functions.time import calendar_date, whole_days_between
from cutline.operators.cleaning import filter_purchases
from cutline.operators.cutoffs import CUTOFF, FIRST_SEEN, FEATURE_WINDOW, Cutoffs
from cutline.operators.entities import compute_per_entity

BY_CUSTOMER = ("customer_id",)
BY_CUSTOMER_AND_PRODUCT = ("customer_id", "stock_code")


def window_rfm(
    lines: DataFrame, cutoffs: Cutoffs, entity_keys: Sequence[str] = BY_CUSTOMER
) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per purchasing entity and window.

    Cancellations are excluded, not netted. Purchases without an invoice number count toward
    recency and spend but not frequency, which can therefore be 0.
    """
    invoices = _aggregate_invoices(filter_purchases(lines), cutoffs, entity_keys)
    totals = invoices.groupBy(*cutoffs.keys, *entity_keys).agg(*_purchase_totals())
    return totals.select(
        *entity_keys, *cutoffs.keys, _recency_days(), "frequency", "monetary"
    )


def rfm_features(
    lines: DataFrame, cutoffs: Cutoffs, entity_keys: Sequence[str] = BY_CUSTOMER
) -> DataFrame:
    """Compute ``window_rfm`` plus ``tenure_days``, the days since the entity's first purchase."""
    return _with_tenure(
        window_rfm(lines, cutoffs, entity_keys), lines, cutoffs, entity_keys
    )


def customer_product_rfm(lines: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Compute ``rfm_features`` for each customer-product pair.

    Most pairs have only one or two lines, so lines are shuffled before being exploded per cutoff.
    """
    product_lines = filter_purchases(lines).where(isnotnull("stock_code"))
    keys = BY_CUSTOMER_AND_PRODUCT
    return compute_per_entity(
        product_lines, keys, lambda df: rfm_features(df, cutoffs, keys)
    )


def behavior_features(lines: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Compute the five behaviour features for each customer with an order in the window."""
    active_customers = _aggregate_customer_totals(lines, cutoffs).where(
        col("frequency") > 0
    )
    features = [expr.alias(name) for name, expr in _behavior_columns().items()]
    return active_customers.select(*BY_CUSTOMER, *cutoffs.keys, *features)


def customer_features(
    lines: DataFrame, cutoffs: Cutoffs, history: DataFrame | None = None
) -> DataFrame:
    """Compute all nine features in one pass. Behaviour features are null without an order.

    If ``lines`` covers only the feature windows, pass ``history`` to supply the first purchases.
    """
    history = lines if history is None else history
    totals = _with_tenure(
        _aggregate_customer_totals(lines, cutoffs), history, cutoffs, BY_CUSTOMER
    )
    has_order = col("frequency") > 0
    behavior = [
        when(has_order, expr).alias(name) for name, expr in _behavior_columns().items()
    ]
    return totals.select(
        *BY_CUSTOMER,
        *cutoffs.keys,
        _recency_days(),
        "frequency",
        "monetary",
        "tenure_days",
        *behavior,
    )


def _recency_days() -> Column:
    return whole_days_between("last_purchase", CUTOFF).alias("recency_days")


def _behavior_columns() -> dict[str, Column]:
    n_orders = col("frequency")
    n_cancelled = col("n_cancelled")
    return {
        "avg_order_value": safe_divide("order_revenue", n_orders),
        "avg_basket_size": safe_divide("order_qty", n_orders),
        "n_unique_products": null_to_zero("n_unique_products"),
        "return_rate": safe_divide(n_cancelled, n_orders + n_cancelled),
        "avg_days_between_purchases": safe_divide("gap_days", n_orders - 1),
    }


def _with_tenure(
    snapshots: DataFrame, lines: DataFrame, cutoffs: Cutoffs, entity_keys: Sequence[str]
) -> DataFrame:
    joined = cutoffs.with_first_seen(
        snapshots, filter_purchases(lines), "invoice_ts", entity_keys
    )
    return joined.withColumn(
        "tenure_days", whole_days_between(FIRST_SEEN, CUTOFF)
    ).drop(FIRST_SEEN)


def _aggregate_invoices(
    lines: DataFrame, cutoffs: Cutoffs, entity_keys: Sequence[str]
) -> DataFrame:
    """Aggregate lines per window, entity and invoice. Null invoice numbers are grouped together."""
    keys = [*cutoffs.keys, *entity_keys]
    is_purchase = ~col("is_cancellation")
    is_order = is_purchase & isnotnull("invoice_no")
    order_cols = ("order_revenue", "order_qty", "order_date")
    return (
        cutoffs.assign(lines, "invoice_ts")
        .groupBy(*keys, "invoice_no", "is_cancellation")
        .agg(
            F.max("invoice_ts").alias("last_line"),
            total("revenue").alias("order_revenue"),
            # Sum as double so extreme quantities cannot overflow; only the mean is needed.
            total(col("quantity").cast("double")).alias("order_qty"),
            order_date(lines),
        )
        .select(
            *keys,
            when(is_purchase, col("last_line")).alias("last_purchase"),
            is_order.cast("long").alias("frequency"),
            when(is_purchase, col("order_revenue")).alias("monetary"),
            col("is_cancellation").cast("long").alias("n_cancelled"),
            *[when(is_order, col(name)).alias(name) for name in order_cols],
        )
    )


def _purchase_totals(*extra_sum_cols: str) -> list[Column]:
    sums = [
        total(name).alias(name) for name in ("frequency", "monetary", *extra_sum_cols)
    ]
    return [F.max("last_purchase").alias("last_purchase"), *sums]


def _aggregate_customer_totals(lines: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Compute the base aggregates for all features, per window and purchasing customer.

    Gaps are truncated to whole days before averaging, so same-day gaps contribute 0. Only the gap
    from the last order on one date to the first order on the next order date is needed.
    """
    # Put the customer first: sorting is fast only with a high-cardinality leading key.
    keys = [*BY_CUSTOMER, *cutoffs.keys]
    sum_cols = ("order_revenue", "order_qty", "n_cancelled")
    previous_order = lag("last_order").over(
        Window.partitionBy(*keys).orderBy("first_order")
    )
    totals = (
        _aggregate_invoices(lines, cutoffs, BY_CUSTOMER)
        .groupBy(*keys, calendar_date("order_date").alias("order_day"))
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            *_purchase_totals(*sum_cols),
        )
        .withColumn("gap_days", whole_days_between(previous_order, "first_order"))
        .groupBy(*keys)
        .agg(*_purchase_totals(*sum_cols, "gap_days"))
        .where(isnotnull("last_purchase"))
    )
    product_counts = cutoffs.count_distinct(
        filter_purchases(lines),
        "invoice_ts",
        BY_CUSTOMER,
        ["stock_code"],
        {"n_unique_products": FEATURE_WINDOW},
    )
    return totals.join(product_counts, keys, "left")
