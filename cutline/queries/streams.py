"""Queries that run each streaming job until all available input is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.plans.backfill import read_offline_and_serving
from cutline.plans.scoring import load_tree_table
from cutline.queries.dataset import Dataset
from cutline.queries.features import REQUEST_COLUMNS
from cutline.session import new_scratch_dir
from cutline.sources.parquet import stream_parquet
from cutline.streaming.ingest import FeedIngestion, WorkbookIngestion
from cutline.streaming.labels import PurchaseLabelling
from cutline.streaming.live import LiveFeatures
from cutline.streaming.serving import FeatureServing, OnlineUpsert, RequestScoring
from cutline.streaming.totals import CustomerTotals, DecayedActivity
from cutline.streaming.windows import CustomerWindows, ProductWindows

GRID_ORIGIN = datetime(2023, 1, 1)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated feed messages with their status and, if ok, their cleaned line."""
    return FeedIngestion(
        Dataset(spark, data_dir).stream("invoice_feed"), _job_dir(spark)
    ).drain()


def stream_feed_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both customer views and their serving table from the raw feed, and return them."""
    messages = Dataset(spark, data_dir).stream("invoice_feed")
    job = LiveFeatures(messages, _job_dir(spark), GRID_ORIGIN)
    job.drain()
    return read_offline_and_serving(job.store, job.serving)


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the spreadsheet exports and return their manifest."""
    return WorkbookIngestion(
        Dataset(spark, data_dir).stream("workbooks"), _job_dir(spark)
    ).drain()


def streaming_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features over sliding windows, from lines that arrive at most 7 days late."""
    lines = Dataset(spark, data_dir).stream("invoice_lines")
    return CustomerWindows(lines, _job_dir(spark), GRID_ORIGIN).drain()


def stream_product_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per product in 7-day windows ending each midnight, allowing 3 days' lateness."""
    return ProductWindows(
        Dataset(spark, data_dir).stream("telemetry"), _job_dir(spark)
    ).drain()


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime purchase aggregates for each customer."""
    return CustomerTotals(
        Dataset(spark, data_dir).stream("invoice_lines"), _job_dir(spark)
    ).drain()


def stream_decayed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's time-decayed browsing score as of their latest event."""
    return DecayedActivity(
        Dataset(spark, data_dir).stream("telemetry"), _job_dir(spark)
    ).drain()


def stream_online_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot of each product into the serving table and return the table."""
    view = Dataset(spark, data_dir).products
    snapshots = stream_parquet(spark, view.path, view.schema)
    return OnlineUpsert(snapshots, _job_dir(spark), view).drain()


def stream_feature_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of behaviour features served for each request."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.stream("entity_requests").select(*REQUEST_COLUMNS)
    store = dataset.store_of(dataset.behavior)
    served = FeatureServing(requests, _job_dir(spark), store).drain()
    return served.select(
        *REQUEST_COLUMNS, col("behavior_ts").alias("feature_ts"), *store.feature_names
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request that has a customer ID and timestamp using the stored tree model."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.stream("entity_requests").select(*REQUEST_COLUMNS)
    store = dataset.customer_store
    model = load_tree_table(dataset.table("tree_nodes"), store)
    return RequestScoring(requests, _job_dir(spark), store, model).drain()


def stream_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's purchase label status, based on the transactions received so far."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.stream("entity_requests")
    lines = dataset.stream("invoice_lines")
    return PurchaseLabelling(requests, lines, _job_dir(spark)).drain()


def _job_dir(spark: SparkSession) -> str:
    return new_scratch_dir(spark, "stream")
