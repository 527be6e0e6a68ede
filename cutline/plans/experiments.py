"""Purchase model experiments: backtests, tuning, learning curves and feature importances.

Independent trials run in parallel and are saved on completion, so a restart skips completed ones.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cutline.config import BoostingConfig, WindowConfig
from cutline.files import fingerprint
from cutline.model.classifier import PurchaseModel
from cutline.model.matrix import split_at
from cutline.model.metrics import evaluate, log_loss
from cutline.model.tree_table import TreeTable
from cutline.operators.cutoffs import CUTOFF
from cutline.operators.reshape import union_by_name
from cutline.plans.ingest import read_log
from cutline.plans.resume import StepTracker
from cutline.plans.training import (
    METRICS,
    TEST_PREDICTIONS,
    TRAINING_SET,
    Training,
    hold_out_cutoffs,
    write_training_set,
)
from cutline.session import run_in_parallel
from cutline.store.feature_store import FeatureStore
from cutline.store.grid import resolve_windows
from cutline.store.tables import write_table

CANDIDATES = "candidates"
LOSS_CURVE = "loss_curve"
IMPORTANCES = "feature_importance"


class Experiment:
    """Runs trials on a shared training set built from the log and the views in ``store_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        log_path: str,
        store_dir: str,
        output_dir: str,
        windows: WindowConfig | None = None,
        boosting: BoostingConfig = BoostingConfig(),
    ) -> None:
        self._spark = spark
        self._log_path = log_path
        self._store = FeatureStore.load(spark, store_dir)
        self._output_dir = output_dir
        self._windows = resolve_windows(self._store.grid, windows)
        self._boosting = boosting
        self._steps = StepTracker(spark, output_dir)

    def backtest(self, n_folds: int = 3) -> DataFrame:
        """Score each of the last ``n_folds`` cutoffs with a model trained only on earlier ones.

        Returns the scored rows with their fold's ``n_train``, and writes ``metrics`` per fold.
        """
        examples_df = self._training_set()
        folds = [
            partial(
                self._trial,
                f"fold_{cutoff:%Y%m%d}",
                examples_df,
                cutoff,
                self._boosting,
            )
            for cutoff in hold_out_cutoffs(examples_df, n_folds, self._windows)
        ]
        scored_df = union_by_name(run_in_parallel(self._spark, folds))
        write_table(evaluate(scored_df, [CUTOFF]), self._output_dir, METRICS)
        return scored_df

    def tune_depth(self, depths: Sequence[int] = (2, 4, 6)) -> DataFrame:
        """Select the tree depth by log loss at the second-latest cutoff, holding out the latest.

        Returns every candidate's scored rows with its ``valid_log_loss`` and an ``is_best`` flag.
        The best model and its settings are saved to the output directory.
        """
        spark = self._spark
        examples_df = self._training_set()
        holdout_cutoffs = hold_out_cutoffs(examples_df, 2, self._windows)
        if len(holdout_cutoffs) < 2:
            raise ValueError("tuning needs rows at three cutoffs or more")
        candidates = {
            f"depth_{depth}": replace(self._boosting, max_depth=depth)
            for depth in depths
        }
        trials = [
            partial(self._trial, name, examples_df, holdout_cutoffs[0], boosting)
            for name, boosting in candidates.items()
        ]
        scored_df = union_by_name(run_in_parallel(spark, trials))
        losses_df = scored_df.groupBy("max_depth").agg(
            log_loss().alias("valid_log_loss")
        )
        best_depth = losses_df.orderBy("valid_log_loss", "max_depth").first().max_depth
        best_dir = self._trial_dir(f"depth_{best_depth}")
        features = self._store.feature_names
        PurchaseModel.load(spark, best_dir, features).save(spark, self._output_dir)
        candidates_df = losses_df.withColumn("is_best", col("max_depth") == best_depth)
        return scored_df.join(
            write_table(candidates_df, self._output_dir, CANDIDATES), "max_depth"
        )

    def _training_set(self) -> DataFrame:
        spark, views = self._spark, self._store.views

        def build_training_set() -> None:
            lines = read_log(spark, self._log_path)
            write_training_set(lines, self._store, self._output_dir, self._windows)

        paths = [self._log_path, *(view.path for view in views)]
        inputs = [
            {path: fingerprint(spark, path) for path in paths},
            views,
            self._windows,
        ]
        self._steps.run(TRAINING_SET, inputs, build_training_set)
        return spark.read.parquet(f"{self._output_dir}/{TRAINING_SET}")

    def _trial(
        self,
        name: str,
        examples_df: DataFrame,
        cutoff: datetime,
        boosting: BoostingConfig,
    ) -> DataFrame:
        """Train on the rows before ``cutoff`` and return predictions for the rows at ``cutoff``."""
        trial_dir = self._trial_dir(name)
        split = split_at(examples_df, cutoff)

        def fit_and_score() -> None:
            model = PurchaseModel.fit(split.train, self._store.feature_names, boosting)
            metadata = {"n_train": split.train.count(), "max_depth": boosting.max_depth}
            metadata_cols = {
                key: lit(value).cast("long") for key, value in metadata.items()
            }
            write_table(
                model.score(split.test).withColumns(metadata_cols),
                trial_dir,
                TEST_PREDICTIONS,
            )
            replace(model, windows=self._windows).save(self._spark, trial_dir)

        inputs = [self._steps.completion(TRAINING_SET), cutoff, boosting]
        self._steps.run(name, inputs, fit_and_score)
        return self._spark.read.parquet(f"{trial_dir}/{TEST_PREDICTIONS}")

    def _trial_dir(self, name: str) -> str:
        return f"{self._output_dir}/trials/{name}"


def write_backtest_metrics(
    model: TreeTable, examples_df: DataFrame, output_dir: str
) -> DataFrame:
    """Score labelled examples with the serving logic and write the model's metrics per cutoff."""
    scored_df = model.score(examples_df).drop(*model.features)
    predictions_df = write_table(scored_df, output_dir, TEST_PREDICTIONS)
    return write_table(evaluate(predictions_df, [CUTOFF]), output_dir, METRICS)


def write_loss_curve(training: Training, model_dir: str) -> DataFrame:
    """Write the training and test log loss per boosting round, to show where overfitting begins."""
    spark = training.predictions.sparkSession
    split = training.split
    train_losses, test_losses = (training.model.log_losses(df) for df in split)
    n_trees = len(train_losses)
    curve = pa.table(
        {
            "round_no": range(1, n_trees + 1),
            "n_train": [split.train.count()] * n_trees,
            "n_test": [split.test.count()] * n_trees,
            "train_log_loss": train_losses,
            "test_log_loss": test_losses,
        }
    )
    return write_table(spark.createDataFrame(curve), model_dir, LOSS_CURVE)


def write_importances(
    spark: SparkSession, model: PurchaseModel, model_dir: str
) -> DataFrame:
    """Write feature importances, ranked by share of the model's total gain."""
    ranked = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    table = pa.Table.from_pylist(
        [
            {"rank_no": rank, "feature": feature, "importance": importance}
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
    )
    return write_table(spark.createDataFrame(table), model_dir, IMPORTANCES)
