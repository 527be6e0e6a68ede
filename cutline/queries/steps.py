"""Intermediate job results, for tracing the lineage of a feature, label or score."""

from pyspark.sql import DataFrame, SparkSession

from cutline.config import WindowConfig
from cutline.features.labels import LABEL, purchase_labels
from cutline.model import matrix
from cutline.operators.cleaning import filter_purchases
from cutline.operators.cutoffs import CUTOFF, WindowBounds, time_range
from cutline.plans.training import write_split
from cutline.queries.dataset import Dataset
from cutline.session import new_scratch_dir
from cutline.sources.workbooks import decode_workbooks


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all workbooks and their rows before cleaning, with status and any error reason."""
    return decode_workbooks(Dataset(spark, data_dir).table("workbooks")).drop("raw")


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max timestamps of the cleaned lines, which set the rolling cutoffs."""
    return time_range(Dataset(spark, data_dir).lines(), "invoice_ts")


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines in each customer's lookback window at every rolling cutoff."""
    lines, cutoffs = Dataset(spark, data_dir).lines_and_grid()
    matched = cutoffs.assign(lines, "invoice_ts")
    return matched.select(
        "customer_id", CUTOFF, "line_id", "revenue", "is_cancellation"
    )


def forward_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase lines in the label horizon of every rolling cutoff."""
    lines, cutoffs = Dataset(spark, data_dir).lines_and_grid()
    matched = cutoffs.assign(
        filter_purchases(lines),
        "invoice_ts",
        WindowBounds(0, WindowConfig.horizon_days),
    )
    return matched.select("customer_id", CUTOFF, "line_id", "invoice_ts")


def spine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct cutoffs in the label spine."""
    return purchase_labels(*Dataset(spark, data_dir).lines_and_grid()).agg(
        *matrix.spine_totals()
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the temporal train/test split and return each labelled row with its split name."""
    spine = purchase_labels(*Dataset(spark, data_dir).lines_and_grid())
    return write_split(spine, new_scratch_dir(spark, "split")).tagged()


def scan_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published behaviour feature view, excluding superseded and duplicate rows."""
    return Dataset(spark, data_dir).behavior.read_current(spark)


def latest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the latest published RFM snapshot, used for batch scoring."""
    dataset = Dataset(spark, data_dir)
    return dataset.customer_store.latest_entities(dataset.rfm.name)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input for each labelled request: nine imputed features in fixed order."""
    dataset = Dataset(spark, data_dir)
    store = dataset.customer_store
    labelled = matrix.filter_labelled_requests(dataset.table("entity_requests"))
    retrieved = store.retrieve(labelled, store.feature_refs)
    return matrix.feature_matrix(retrieved, ["request_id", LABEL], store.feature_names)
