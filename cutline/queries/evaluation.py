"""Queries that evaluate the model versions in the score log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.features.labels import LABEL
from cutline.functions.time import timestamp_ntz_lit
from cutline.model import metrics, runs
from cutline.model.matrix import PROBABILITY
from cutline.model.runs import BY_RUN, BY_VERSION
from cutline.operators import ranking
from cutline.plans import outcomes
from cutline.queries.dataset import Dataset
from cutline.session import new_scratch_dir

FIRST_OUTCOME_RUN = datetime(2023, 10, 9)


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach web shop outcomes to logged scores, first from a partial log, then the full log."""
    dataset = Dataset(spark, data_dir)
    path = new_scratch_dir(spark, "score-log")
    predictions = dataset.table("score_log").drop(LABEL)
    lines = dataset.lines()
    first_run_lines = lines.where(
        col("loaded_ts") < timestamp_ntz_lit(FIRST_OUTCOME_RUN)
    )
    outcomes.attach_outcomes(predictions, first_run_lines, path, run_no=1)
    return outcomes.attach_outcomes(predictions, lines, path, run_no=2)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and log loss per scoring run."""
    return metrics.holdout_metrics(_read_labelled_scores(spark, data_dir), BY_RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model version."""
    return ranking.roc_auc(
        _read_labelled_scores(spark, data_dir), BY_VERSION, PROBABILITY, LABEL
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC per scoring run."""
    return metrics.approximate_auc(_read_labelled_scores(spark, data_dir), BY_RUN)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class and model version."""
    return metrics.classification_report(
        _read_labelled_scores(spark, data_dir), BY_VERSION
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version across decision thresholds in steps of 1%."""
    return metrics.threshold_sweep(_read_labelled_scores(spark, data_dir), BY_VERSION)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed purchase rates in ten probability bins per model version."""
    return metrics.calibration_table(_read_labelled_scores(spark, data_dir), BY_VERSION)


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gain per score decile and model version."""
    return metrics.decile_lift(
        _read_labelled_scores(spark, data_dir), BY_VERSION, tie_break="score_id"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of model versions on the customers and cutoffs that both scored."""
    return runs.compare_versions(_read_labelled_scores(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scored customers, predicted buyers and expected buyers per scoring run."""
    return runs.summarize_runs(_read_valid_scores(spark, data_dir))


def top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by purchase probability per scoring run."""
    return runs.top_prospects(_read_valid_scores(spark, data_dir))


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(Dataset(spark, data_dir).table("score_log"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_labelled_scores(Dataset(spark, data_dir).table("score_log"))
