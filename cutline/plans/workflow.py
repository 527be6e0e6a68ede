"""Orchestrate the preparation, registration, training and scoring stages from one entry point."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from cutline.config import BoostingConfig, WindowConfig
from cutline.features.labels import LABEL
from cutline.files import fingerprint
from cutline.model.matrix import split_at
from cutline.operators.cutoffs import CUTOFF, time_span
from cutline.operators.reshape import union_by_name
from cutline.plans import backfill, registration, scoring, training
from cutline.plans.resume import StepTracker
from cutline.store.feature_store import FeatureStore

STAGES = ("prepare", "register", "train", "predict")


@dataclass(frozen=True)
class Workflow:
    """End-to-end pipeline from an invoice log to predictions, writing under ``output_dir``.

    Stages exchange data only through stored tables and the saved model, so each can run in a
    separate process.
    """

    spark: SparkSession
    log_path: str
    output_dir: str
    windows: WindowConfig = WindowConfig()
    boosting: BoostingConfig = BoostingConfig()

    @property
    def store_dir(self) -> str:
        """Directory for the feature views and their definitions."""
        return f"{self.output_dir}/features"

    @property
    def model_dir(self) -> str:
        """Directory for the model, its training set and its metrics."""
        return f"{self.output_dir}/model"

    def run(self, only: str | None = None) -> None:
        """Run all incomplete or stale stages, or force a run of the single stage ``only``."""
        if only not in (None, *STAGES):
            raise ValueError(
                f"unknown stage {only!r}; the stages are {', '.join(STAGES)}"
            )
        tracker = StepTracker(self.spark, self.output_dir)
        actions = self._prepare, self._register, self._train, self._predict
        stage_configs = {"prepare": self.windows, "train": self.boosting}
        upstream = [self.log_path, fingerprint(self.spark, self.log_path)]
        for stage, action in zip(STAGES, actions):
            if only in (None, stage):
                inputs = [upstream, stage_configs.get(stage)]
                tracker.run(stage, inputs, action, again=only is not None)
            upstream = tracker.completion(stage)

    def account(self) -> DataFrame:
        """Summarize each stored output with its row, customer, cutoff and buyer counts."""
        spark = self.spark
        labelled_df = spark.read.parquet(f"{self.model_dir}/{training.TRAINING_SET}")
        store = FeatureStore.load(spark, self.store_dir)
        outputs = {
            **{view.alias: view.read(spark) for view in store.views},
            **split_at(labelled_df, time_span(labelled_df, CUTOFF).last)._asdict(),
            scoring.PREDICTIONS: spark.read.parquet(
                f"{self.output_dir}/{scoring.PREDICTIONS}"
            ),
        }
        return union_by_name(
            [_summarize_output(name, df) for name, df in outputs.items()]
        )

    def _prepare(self) -> None:
        backfill.backfill(self.spark, self.log_path, self.store_dir, self.windows)

    def _register(self) -> None:
        store = backfill.customer_store(self.spark, self.store_dir)
        registration.apply_views(store, self.store_dir)

    def _train(self) -> None:
        training.train(
            self.spark,
            self.log_path,
            self.store_dir,
            self.model_dir,
            self.windows,
            self.boosting,
        )

    def _predict(self) -> None:
        scoring.predict(self.spark, self.store_dir, self.model_dir, self.output_dir)


def _summarize_output(name: str, df: DataFrame) -> DataFrame:
    buyer_count = F.sum(LABEL) if LABEL in df.columns else lit(None).cast("long")
    return df.agg(
        lit(name).alias("output_name"),
        count("*").alias("n_rows"),
        count_distinct("customer_id").alias("n_customers"),
        count_distinct(CUTOFF).alias("n_cutoffs"),
        F.max(CUTOFF).alias("last_cutoff"),
        buyer_count.alias("n_purchased"),
    )
