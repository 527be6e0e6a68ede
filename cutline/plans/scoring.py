"""Batch scoring jobs that write purchase probabilities from a saved model. No labels are read."""

import logging
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession

from cutline.features.customer import customer_features
from cutline.model.classifier import PurchaseModel
from cutline.model.matrix import PREDICTED, PROBABILITY
from cutline.model.runs import prediction_totals
from cutline.model.tree_table import TreeTable
from cutline.operators.cutoffs import CUTOFF, RollingCutoffs, time_span
from cutline.plans.ingest import read_log
from cutline.store.definitions import BEHAVIOR, RFM
from cutline.store.feature_store import FeatureStore
from cutline.store.grid import resolve_windows
from cutline.store.tables import write_table

PREDICTIONS = "predictions"

logger = logging.getLogger(__name__)


def latest_features(store: FeatureStore) -> DataFrame:
    """Return all features for customers in the latest RFM snapshot, retrieved as in training."""
    return store.retrieve_latest(RFM.name, store.feature_refs)


def predict(
    spark: SparkSession, store_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score the customers at the latest cutoff with the saved model.

    Fails if the model is missing, or if its features or windows do not match the store's.
    """
    store = FeatureStore.load(spark, store_dir)
    model = PurchaseModel.load(spark, model_dir, store.feature_names)
    resolve_windows(store.grid, model.windows)
    return _write_predictions(model, latest_features(store), output_dir)


def predict_current(
    spark: SparkSession, log_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score the customers who are active at the first midnight after the end of the log.

    Features are computed over the lookback window that the model was trained with.
    """
    model = PurchaseModel.load(
        spark, model_dir, [*RFM.feature_names, *BEHAVIOR.feature_names]
    )
    lines = read_log(spark, log_path)
    log_end = time_span(lines, "invoice_ts").last
    if log_end is None:
        raise ValueError(f"{log_path} holds no line with a customer and a time")
    next_midnight = datetime.combine(log_end.date() + timedelta(days=1), time.min)
    cutoff = RollingCutoffs(next_midnight, window_days=model.windows.window_days)
    return _write_predictions(model, customer_features(lines, cutoff), output_dir)


def load_tree_table(nodes: DataFrame, store: FeatureStore) -> TreeTable:
    """Load an externally trained tree model and log a warning for each defect."""
    model = TreeTable.read(nodes, store.feature_names)
    for tree_no, node_id, defect in model.defects():
        logger.warning("tree %d, node %d: %s", tree_no, node_id, defect)
    return model


def predict_with_tree_table(
    store: FeatureStore, nodes: DataFrame, output_dir: str
) -> DataFrame:
    """Score the customers in the latest snapshot with a model stored as a table of tree nodes."""
    return _write_predictions(
        load_tree_table(nodes, store), latest_features(store), output_dir
    )


def _write_predictions(
    model: PurchaseModel | TreeTable, features: DataFrame, output_dir: str
) -> DataFrame:
    """Write each prediction with its input features, so that it can be explained later."""
    observation = Observation()
    columns = [*RFM.keys, CUTOFF, PROBABILITY, PREDICTED, *model.features]
    scored_df = model.score(features).select(*columns)
    predictions = write_table(
        scored_df.observe(observation, *prediction_totals()), output_dir, PREDICTIONS
    )
    logger.info(
        "scored %(n_customers)d customers, %(n_predicted)d predicted to buy",
        observation.get,
    )
    return predictions
