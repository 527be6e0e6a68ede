"""Training jobs: build labels, retrieve features, split by time, fit, evaluate and save."""

import logging
import warnings
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit

from cutline.config import BoostingConfig, WindowConfig
from cutline.features.labels import purchase_labels
from cutline.functions.time import timestamp_ntz_lit
from cutline.model.classifier import PurchaseModel
from cutline.model.matrix import (
    TrainTestSplit,
    filter_labelled_requests,
    latest_cutoffs,
    spine_totals,
    split_at,
    split_balance,
)
from cutline.model.metrics import classification_report, evaluate
from cutline.operators.cutoffs import CUTOFF, RollingCutoffs, time_span
from cutline.plans.ingest import read_log
from cutline.session import cached, run_in_parallel
from cutline.store.feature_store import FeatureStore
from cutline.store.grid import resolve_windows
from cutline.store.tables import write_table, write_tables

TRAINING_SET = "training_set"
TEST_PREDICTIONS = "test_predictions"
METRICS = "metrics"
CLASS_REPORT = "classification_report"
SPLIT_BALANCE = "split_balance"

logger = logging.getLogger(__name__)


class Training(NamedTuple):
    """A fitted model with its train/test split and test predictions."""

    model: PurchaseModel
    split: TrainTestSplit
    predictions: DataFrame


def write_training_set(
    lines: DataFrame,
    store: FeatureStore,
    output_dir: str,
    windows: WindowConfig | None = None,
) -> DataFrame:
    """Write labels and point-in-time features for every active customer at the store's cutoffs."""
    grid = store.grid
    windows = resolve_windows(store.grid, windows)
    cutoffs = grid.labelled_by(lines) if grid else RollingCutoffs.of_log(lines, windows)
    spine = purchase_labels(lines, cutoffs, windows.horizon_days)
    # The spine has one row per customer and cutoff, so only publication logs can have hot keys.
    has_publications = any(view.created_field for view in store.views)
    training_df = store.retrieve(
        spine, store.feature_refs, split_hot_keys=has_publications
    )
    observation = Observation()
    written_df = write_table(
        training_df.observe(observation, *spine_totals()), output_dir, TRAINING_SET
    )
    logger.info(
        "training set: %(n_rows)d rows at %(n_cutoffs)d cutoffs", observation.get
    )
    return written_df


def write_split(labelled_df: DataFrame, output_dir: str) -> TrainTestSplit:
    """Write the rows at the latest cutoff as table ``test`` and all earlier rows as ``train``."""
    with cached(labelled_df):
        splits = split_at(labelled_df, time_span(labelled_df, CUTOFF).last)._asdict()
        return TrainTestSplit(**write_tables(splits, output_dir))


def hold_out_cutoffs(
    df: DataFrame, count: int, windows: WindowConfig
) -> list[datetime]:
    """Return up to ``count`` latest cutoffs that have earlier training data; raise if none do."""
    cutoffs = latest_cutoffs(df, count + 1)[1:]
    if not cutoffs:
        raise ValueError("training needs rows at two cutoffs or more")
    if windows.step_days < windows.horizon_days:
        message = "the step is shorter than the horizon: training labels reach into the test period"
        warnings.warn(message, stacklevel=2)
    return cutoffs


def train(
    spark: SparkSession,
    log_path: str,
    store_dir: str,
    model_dir: str,
    windows: WindowConfig | None = None,
    boosting: BoostingConfig = BoostingConfig(),
) -> Training:
    """Fit on all cutoffs but the last, evaluate on the last, and save the model without refitting.

    Labels come from the log and features from the views registered in ``store_dir``. The
    training set, test predictions and reports are written to ``model_dir`` alongside the model.
    """
    store = FeatureStore.load(spark, store_dir)
    windows = resolve_windows(store.grid, windows)
    labelled_df = write_training_set(
        read_log(spark, log_path), store, model_dir, windows
    )
    (test_cutoff,) = hold_out_cutoffs(labelled_df, 1, windows)
    split = split_at(labelled_df, test_cutoff)
    model = replace(
        PurchaseModel.fit(split.train, store.feature_names, boosting), windows=windows
    )
    evaluation_task = partial(_write_evaluation, model, split, model_dir)
    predictions, _ = run_in_parallel(
        spark, [evaluation_task, partial(model.save, spark, model_dir)]
    )
    return Training(model, split, predictions)


def train_on_frame(
    entity_df: DataFrame,
    store: FeatureStore,
    model_dir: str,
    test_start: datetime,
    gap_days: int = WindowConfig.horizon_days,
    boosting: BoostingConfig = BoostingConfig(),
    ids: Sequence[str] = ("request_id",),
) -> Training:
    """Train on a labelled entity DataFrame, then save, reload and evaluate the model.

    Rows in the ``gap_days`` before ``test_start`` are excluded from both splits to prevent
    leakage, because their labels depend on the test period.
    """
    spark = store.spark
    features_df = store.retrieve(
        filter_labelled_requests(entity_df), store.feature_refs
    )
    labelled_df = write_table(features_df, model_dir, TRAINING_SET)
    split = TrainTestSplit(
        labelled_df.where(
            col(CUTOFF) < timestamp_ntz_lit(test_start - timedelta(days=gap_days))
        ),
        labelled_df.where(col(CUTOFF) >= timestamp_ntz_lit(test_start)),
    )
    fitted_model = PurchaseModel.fit(split.train, store.feature_names, boosting, ids)
    replace(fitted_model, windows=resolve_windows(store.grid, None)).save(
        spark, model_dir
    )
    model = PurchaseModel.load(spark, model_dir, store.feature_names)
    return Training(model, split, _write_evaluation(model, split, model_dir))


def _write_evaluation(
    model: PurchaseModel, split: TrainTestSplit, model_dir: str
) -> DataFrame:
    """Write test predictions and evaluation reports, log the reports and return the predictions."""
    scored_df = model.score(split.test).withColumn("split_name", lit("test"))
    predictions = write_table(scored_df, model_dir, TEST_PREDICTIONS)
    reports = {
        SPLIT_BALANCE: split_balance(split),
        METRICS: evaluate(predictions, ["split_name"]),
        CLASS_REPORT: classification_report(predictions, ["split_name"]),
    }
    written_reports = write_tables(reports, model_dir)
    if logger.isEnabledFor(logging.INFO):
        for name, report in written_reports.items():
            logger.info("%s: %s", name, [row.asDict() for row in report.collect()])
    return predictions
