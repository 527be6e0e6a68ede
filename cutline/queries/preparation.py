"""Ingestion, backfill and feature view maintenance queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.functions.time import calendar_date, timestamp_ntz_lit
from cutline.monitoring.invoice_log import measure_late_arrival_impact
from cutline.operators.cutoffs import CUTOFF
from cutline.plans import backfill, ingest, upkeep
from cutline.plans.registration import apply_views
from cutline.queries.dataset import Dataset
from cutline.session import new_scratch_dir
from cutline.store import offline
from cutline.store.definitions import RFM
from cutline.store.online import ServingTable
from cutline.store.tables import SNAPSHOT_DATE, write_table

FIRST_RUN = datetime(2024, 1, 1)
"""Incremental jobs run twice: first on the data loaded by this time, then on all data."""

RESTATED_RANGE = datetime(2023, 10, 1), datetime(2024, 4, 1)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return invoice lines with a customer, adding revenue and a cancellation flag."""
    log_path = Dataset(spark, data_dir).log_path
    return ingest.clean_log(spark, log_path, new_scratch_dir(spark, "ingest")).drop(
        "loaded_ts"
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines from all spreadsheet exports, quarantining invalid files and rows."""
    workbooks = Dataset(spark, data_dir).table("workbooks")
    return ingest.ingest_workbooks(spark, workbooks, new_scratch_dir(spark, "ingest"))


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both customer views and read back the nine features at every rolling cutoff."""
    log_path = Dataset(spark, data_dir).log_path
    store = backfill.backfill(spark, log_path, new_scratch_dir(spark, "store"))
    return backfill.read_customer_features(store)


def workbook_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill as in ``feature_backfill``, using the spreadsheet exports as input."""
    workbooks = Dataset(spark, data_dir).table("workbooks")
    store = backfill.backfill_workbooks(
        spark, workbooks, new_scratch_dir(spark, "store")
    )
    return backfill.read_customer_features(store)


def apply_feature_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the published customer views and count missing and invalid values per feature."""
    return apply_views(
        Dataset(spark, data_dir).customer_store, new_scratch_dir(spark, "store")
    )


def materialize_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize features from lines loaded before each cutoff, then recompute one date range."""
    lines = Dataset(spark, data_dir).lines()
    store_dir = new_scratch_dir(spark, "store")
    backfill.materialize(lines, store_dir, None, FIRST_RUN, as_known_then=True)
    store = backfill.materialize(lines, store_dir, *RESTATED_RANGE)
    return backfill.read_customer_features(store).select(
        *RFM.keys,
        CUTOFF,
        calendar_date(CUTOFF).alias(SNAPSHOT_DATE),
        *store.feature_names,
    )


def incremental_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the RFM view in two runs, where the second only appends new cutoffs."""
    lines = Dataset(spark, data_dir).lines()
    store_dir = new_scratch_dir(spark, "store")
    first_run_lines = lines.where(col("loaded_ts") < timestamp_ntz_lit(FIRST_RUN))
    upkeep.extend_rfm_view(first_run_lines, store_dir, run_no=1)
    rfm_df = upkeep.extend_rfm_view(lines, store_dir, run_no=2)
    return rfm_df.select(*RFM.keys, CUTOFF, "run_no", *RFM.feature_names)


def daily_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the RFM view with a cutoff every 24 hours and read back its date partitions."""
    lines = Dataset(spark, data_dir).lines()
    return backfill.backfill_daily_rfm(lines, new_scratch_dir(spark, "store")).read(
        spark
    )


def product_rolling_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a view of orders, units and mean price per product over 7/30/90 days."""
    lines = Dataset(spark, data_dir).lines()
    return backfill.backfill_product_sales(lines, new_scratch_dir(spark, "store")).read(
        spark
    )


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the RFM view inserts and updates required by late-arriving lines."""
    changes = measure_late_arrival_impact(*Dataset(spark, data_dir).lines_and_grid())
    written = write_table(
        changes, new_scratch_dir(spark, "store"), f"{RFM.name}_changes"
    )
    return written.drop("recency_days_now", "tenure_days_now", "known_since")


def restate_rfm_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the RFM view, upsert corrections from late-arriving lines and return the result."""
    lines, cutoffs = Dataset(spark, data_dir).lines_and_grid()
    store_dir = new_scratch_dir(spark, "store")
    upkeep.publish_rfm(lines, cutoffs, store_dir)
    view = upkeep.restate_rfm(lines, cutoffs, store_dir)
    return offline.read_merged_view(spark, view).drop(view.created_field, SNAPSHOT_DATE)


def merge_snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert published RFM rows in two batches, keeping one row per customer and snapshot time."""
    view = Dataset(spark, data_dir).rfm
    store_dir = new_scratch_dir(spark, "store")
    published = view.read(spark)
    in_first_batch = col(view.created_field) < timestamp_ntz_lit(FIRST_RUN)
    offline.upsert_publications(view, published.where(in_first_batch), store_dir)
    merged = offline.upsert_publications(
        view, published.where(~in_first_batch), store_dir
    )
    return offline.read_merged_view(spark, merged).select(
        *view.keys,
        CUTOFF,
        SNAPSHOT_DATE,
        *view.feature_names,
        view.created_field,
        "n_versions",
    )


def add_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two recent-browsing features into the published RFM view and return the result."""
    data = Dataset(spark, data_dir)
    store_dir = new_scratch_dir(spark, "store")
    store = data.store_of(data.rfm)
    view = upkeep.add_recent_browsing_features(
        store, RFM.name, data.events(), store_dir
    ).view(RFM.name)
    return view.read(spark).drop(view.created_field)


def online_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest feature vector after an initial load and a refresh."""
    store = Dataset(spark, data_dir).customer_store
    serving_table = ServingTable(store, new_scratch_dir(spark, "serving"))
    serving_table.refresh(until=FIRST_RUN)
    serving_table.refresh()
    return serving_table.read().drop("rfm_created_ts", "behavior_created_ts")
