"""Monitoring reports for the invoice log, published feature views and feature retrieval."""

from pyspark.sql import DataFrame, SparkSession

from cutline.features.on_demand import is_valid_request
from cutline.model.matrix import filter_labelled_requests
from cutline.monitoring import invoice_log, retrieval, views
from cutline.queries.dataset import Dataset


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, incomplete, late and duplicate invoice lines per load month."""
    return invoice_log.audit_loads(Dataset(spark, data_dir).table("invoice_lines"))


def assign_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines used for the features, tenure and label at each calendar cutoff."""
    data = Dataset(spark, data_dir)
    return invoice_log.cutoff_coverage(data.lines(), data.calendar())


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in the scored population between consecutive rolling cutoffs."""
    return invoice_log.population_flow(*Dataset(spark, data_dir).lines_and_grid())


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each published feature at each snapshot time."""
    return views.profile_features(Dataset(spark, data_dir).customer_store)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each published feature at each snapshot time."""
    return views.estimate_percentiles(Dataset(spark, data_dir).customer_store)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each published feature's drift (PSI) relative to its first snapshot."""
    return views.measure_drift(Dataset(spark, data_dir).customer_store)


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched request counts and snapshot age per view and month."""
    data = Dataset(spark, data_dir)
    return retrieval.measure_freshness(data.customer_store, _read_valid_requests(data))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose as-of match was published after the request time."""
    data = Dataset(spark, data_dir)
    return retrieval.detect_feature_leakage(
        data.customer_store, _read_valid_requests(data)
    )


def online_offline_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often nightly serving and historical retrieval return different RFM values."""
    data = Dataset(spark, data_dir)
    return retrieval.measure_serving_skew(data.rfm, _read_valid_requests(data))


def feature_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each published feature alone separates buyers from non-buyers."""
    data = Dataset(spark, data_dir)
    labelled = filter_labelled_requests(data.table("entity_requests"))
    return retrieval.measure_signal(data.customer_store, labelled)


def _read_valid_requests(data: Dataset) -> DataFrame:
    return data.table("entity_requests").where(is_valid_request())
