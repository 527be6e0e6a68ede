"""Queries that compute cutoffs, features and labels from the invoice log and telemetry."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cutline.config import WindowConfig
from cutline.features import (
    approximate,
    customer,
    interactions,
    labels,
    on_demand,
    orders,
    rolling,
)
from cutline.features.rfm_scores import (
    SCORES,
    rfm_code,
    score_rfm,
    segment_purchase_rates,
)
from cutline.functions.time import days
from cutline.operators.cutoffs import CUTOFF, RollingCutoffs, time_span
from cutline.operators.reshape import union_by_name
from cutline.queries.dataset import Dataset
from cutline.session import staged

GRID_SETTINGS = (
    WindowConfig(90, 30, 30),
    WindowConfig(30, 30, 15),
    WindowConfig(365, 365, 30),
)
REQUEST_COLUMNS = ("request_id", "customer_id", CUTOFF)


def rolling_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's cutoffs for three window configs, with feature and label window bounds."""
    span = time_span(Dataset(spark, data_dir).lines(), "invoice_ts")

    def build_cutoff_grid(windows: WindowConfig) -> DataFrame:
        grid = RollingCutoffs.within(span, windows).to_frame(spark)
        return grid.select(
            *[
                lit(value).cast("long").alias(name)
                for name, value in asdict(windows).items()
            ],
            *grid.columns,
            (col(CUTOFF) - days(windows.window_days)).alias("window_start"),
            (col(CUTOFF) + days(windows.horizon_days)).alias("label_end"),
        )

    return union_by_name([build_cutoff_grid(windows) for windows in GRID_SETTINGS])


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, spend and tenure for each calendar cutoff and window length."""
    dataset = Dataset(spark, data_dir)
    return _move_cutoff_id_first(
        customer.rfm_features(dataset.lines(), dataset.calendar())
    )


def behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value, basket size, variety, return rate and cadence per calendar cutoff."""
    dataset = Dataset(spark, data_dir)
    return _move_cutoff_id_first(
        customer.behavior_features(dataset.lines(), dataset.calendar())
    )


def purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labels per calendar cutoff and flag whether the log covers the full label horizon."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.lines()
    is_horizon_complete = labels.horizon_complete(time_span(lines, "invoice_ts").last)
    labelled_df = labels.purchase_labels(lines, dataset.calendar())
    return _move_cutoff_id_first(
        labelled_df.withColumn("horizon_complete", is_horizon_complete)
    )


def label_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase label for every active customer at each rolling cutoff."""
    return labels.purchase_labels(*Dataset(spark, data_dir).lines_and_grid())


def invoice_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines to one row per customer and invoice."""
    return orders.aggregate_orders(Dataset(spark, data_dir).lines())


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the orders in each rolling window and compute the days since the previous order."""
    return orders.order_gaps(*Dataset(spark, data_dir).lines_and_grid())


def invoice_trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's order count and spend in the 7, 30 and 90 days before each order."""
    return orders.order_history(staged(invoice_rollup(spark, data_dir), "orders"))


def customer_product_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features per customer-product pair at each rolling cutoff."""
    return customer.customer_product_rfm(
        *Dataset(spark, data_dir).lines_and_grid()
    ).select(
        "customer_id",
        CUTOFF,
        "stock_code",
        "recency_days",
        "frequency",
        "monetary",
        "tenure_days",
    )


def customer_rolling_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7, 30 and 90-day line counts and revenue per customer at each rolling cutoff."""
    return rolling.customer_rolling_aggregates(
        *Dataset(spark, data_dir).lines_and_grid()
    )


def decayed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed purchases, spend and returns per customer, with a 30-day half-life."""
    return rolling.decayed_spend(*Dataset(spark, data_dir).lines_and_grid())


def interaction_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count browsing events per customer and event type before each cutoff."""
    events = Dataset(spark, data_dir).events()
    return interactions.interaction_frequency(
        events, interactions.browsing_cutoffs(events)
    )


def decayed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed browsing activity per customer and cutoff, with a 14-day half-life."""
    events = Dataset(spark, data_dir).events()
    return interactions.decayed_interactions(
        events, interactions.browsing_cutoffs(events)
    )


def features_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features from the log as of each request's timestamp."""
    dataset = Dataset(spark, data_dir)
    return on_demand.with_current_rfm(
        dataset.table("entity_requests").select(*REQUEST_COLUMNS), dataset.lines()
    )


def labels_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each request with whether and when its customer buys online within 30 days."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.table("entity_requests").select(*REQUEST_COLUMNS)
    return labels.label_frame(requests, dataset.lines(), "purchased_online")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-5 scores and the three-digit RFM code within each published snapshot."""
    scored_df = score_rfm(
        staged(Dataset(spark, data_dir).rfm.read_current(spark), "snapshots")
    )
    return scored_df.select(
        "customer_id", CUTOFF, *SCORES, rfm_code().alias("rfm_code")
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-5 scores within each published RFM snapshot using approximate quantiles."""
    scored_df = score_rfm(Dataset(spark, data_dir).rfm.read_current(spark), exact=False)
    return scored_df.select("customer_id", CUTOFF, *SCORES)


def rfm_segment_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase rate by recency and frequency score, as a baseline for models."""
    lines, cutoffs = Dataset(spark, data_dir).lines_and_grid()
    rfm_df = customer.window_rfm(lines, cutoffs).drop("monetary")
    labelled_df = rfm_df.join(
        labels.purchase_labels(lines, cutoffs), ["customer_id", CUTOFF]
    )
    return segment_purchase_rates(staged(labelled_df.drop("customer_id"), "segments"))


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product in each rolling window."""
    return approximate.estimate_product_buyers(
        *Dataset(spark, data_dir).lines_and_grid()
    )


def approx_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and products per customer in each rolling window."""
    return approximate.estimate_customer_distinct_counts(
        *Dataset(spark, data_dir).lines_and_grid()
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers in the 7, 30 and 90 days before each midnight."""
    return approximate.estimate_active_customers(Dataset(spark, data_dir).lines())


def _move_cutoff_id_first(df: DataFrame) -> DataFrame:
    return df.select("cutoff_id", *[name for name in df.columns if name != "cutoff_id"])
