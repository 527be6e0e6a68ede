"""Purchase classifier: gradient-boosted trees on named features, stored as an MLlib model."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, least, lit

from cutline.config import BoostingConfig, WindowConfig
from cutline.features.labels import LABEL
from cutline.files import CommitLog
from cutline.model.boosting import Node, fit_boosted_trees
from cutline.model.losses import staged_log_losses
from cutline.model.matrix import PREDICTED, PROBABILITY, fill_missing, predicted_class
from cutline.model.mllib import as_mllib_model, split_candidates, extract_weighted_trees
from cutline.operators.cutoffs import CUTOFF

SINGLE_TASK_ROWS = 2_500
MAX_ROWS_PER_TASK = 2_000_000

_VECTOR_COLUMN = "_features"
_OUTPUT_COLUMNS = {
    "probabilityCol": "_classes",
    "rawPredictionCol": "_margins",
    "predictionCol": "_class",
}


@dataclass(frozen=True)
class PurchaseModel:
    """Fitted trees, with the feature order and feature windows used in training."""

    features: tuple[str, ...]
    boosting: BoostingConfig
    trees: GBTClassificationModel
    windows: WindowConfig = WindowConfig()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        boosting: BoostingConfig = BoostingConfig(),
        id_cols: Sequence[str] = ("customer_id", CUTOFF),
    ) -> PurchaseModel:
        """Fit every tree on all of ``df`` to minimize log loss, without early stopping.

        ``id_cols`` form a unique key and are not features. They partition the rows evenly and fix
        their order, so the same rows give the same model for any input partitioning or cluster.
        """
        n_rows = df.count()
        if not n_rows:
            raise ValueError("there are no rows to train on")
        partitioned_df = df.repartition(
            _n_tasks(n_rows), *id_cols
        ).sortWithinPartitions(*id_cols)
        feature_cols = [_clamp_to_float32(name).alias(name) for name in features]
        features_df = fill_missing(partitioned_df, features).select(*feature_cols)
        candidates = split_candidates(features_df, n_rows, boosting.seed)
        trees = fit_boosted_trees(
            _prepare_examples(df, features), n_rows, candidates, boosting
        )
        column_params = {
            "featuresCol": _VECTOR_COLUMN,
            "labelCol": LABEL,
            **_OUTPUT_COLUMNS,
        }
        gbt_model = as_mllib_model(
            df.sparkSession, trees, candidates, boosting, column_params
        )
        return cls(tuple(features), boosting, gbt_model)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, features: Sequence[str]
    ) -> PurchaseModel:
        """Load the latest committed model, which must have been fitted on exactly ``features``."""
        record = _model_commit_log(spark, model_dir).latest()
        if record is None:
            raise FileNotFoundError(f"no model has been saved in {model_dir}")
        if record["features"] != list(features):
            raise ValueError(
                f"the model takes {record['features']}, not {list(features)}"
            )
        gbt_model = GBTClassificationModel.load(f"{model_dir}/{record['trees']}")
        windows = WindowConfig(**record.get("windows", {}))
        return cls(
            tuple(features), BoostingConfig(**record["boosting"]), gbt_model, windows
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save a new version, which supersedes the previous one only once fully written."""
        version_dir = f"versions/{uuid.uuid4().hex}"
        self.trees.save(f"{model_dir}/{version_dir}")
        settings = {"boosting": asdict(self.boosting), "windows": asdict(self.windows)}
        record = {"trees": version_dir, "features": self.features, **settings}
        _model_commit_log(spark, model_dir).append(record)

    def score(self, df: DataFrame) -> DataFrame:
        """Fill missing features and add ``purchase_probability`` and ``purchase_predicted``."""
        return (
            self.trees.transform(_with_feature_vector(df, self.features))
            .withColumn(
                PROBABILITY, vector_to_array(col(_OUTPUT_COLUMNS["probabilityCol"]))[1]
            )
            .withColumn(PREDICTED, predicted_class())
            .drop(_VECTOR_COLUMN, *_OUTPUT_COLUMNS.values())
        )

    def log_losses(self, df: DataFrame) -> list[float]:
        """Compute the mean log loss on ``df`` after each boosting iteration, in one pass."""
        return staged_log_losses(
            _prepare_examples(df, self.features), *self._weighted_trees
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain."""
        return dict(
            zip(self.features, self.trees.featureImportances.toArray().tolist())
        )

    @cached_property
    def _weighted_trees(self) -> tuple[list[list[Node]], list[np.ndarray]]:
        return extract_weighted_trees(SparkSession.active(), self.trees)


def _n_tasks(n_rows: int) -> int:
    """Derive the partition count from ``n_rows`` only, as split candidates are sampled per task."""
    return math.ceil(
        max(math.sqrt(n_rows / SINGLE_TASK_ROWS), n_rows / MAX_ROWS_PER_TASK)
    )


def _model_commit_log(spark: SparkSession, model_dir: str) -> CommitLog:
    return CommitLog(spark, f"{model_dir}/_saved")


def _prepare_examples(df: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_cols = [_clamp_to_float32(name).alias(name) for name in features]
    return fill_missing(df, features).select(*feature_cols, col(LABEL).cast("double"))


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_array = array(*map(_clamp_to_float32, features))
    return fill_missing(df, features).withColumn(
        _VECTOR_COLUMN, array_to_vector(feature_array)
    )


def _clamp_to_float32(feature: str) -> Column:
    """Clamp and round to float32, dropping low-order bits that vary with summation order.

    MLlib rejects infinite values, and a tree treats the largest finite value the same way.
    """
    limit = lit(float(np.finfo(np.float32).max))
    return least(greatest(feature, -limit), limit).cast("float").cast("double")
