"""Training, scoring and experiment queries. Each builds any feature views or model it needs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cutline.features.labels import LABEL, purchase_labels
from cutline.model import matrix
from cutline.model.matrix import PREDICTED, PROBABILITY
from cutline.model.tree_table import ablate_features
from cutline.operators.cutoffs import CUTOFF
from cutline.plans import backfill, experiments, scoring, training
from cutline.plans.workflow import Workflow
from cutline.queries.dataset import Dataset
from cutline.session import new_scratch_dir
from cutline.store.definitions import BROWSING

TEST_PERIOD_START = datetime(2024, 4, 1)

_SNAPSHOT = ("customer_id", CUTOFF)
_VERDICT = (PROBABILITY, PREDICTED)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the label and nine features for each active customer and cutoff."""
    data = Dataset(spark, data_dir)
    work_dir = new_scratch_dir(spark, "training")
    store = backfill.backfill(spark, data.log_path, work_dir)
    return training.write_training_set(data.lines(), store, work_dir)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test tables and return the size and purchase rate of each."""
    spine = purchase_labels(*Dataset(spark, data_dir).lines_and_grid())
    return matrix.split_balance(
        training.write_split(spine, new_scratch_dir(spark, "split"))
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return the test rows with their labels and predictions."""
    _, result = _train(Dataset(spark, data_dir))
    return result.predictions.select(*_SNAPSHOT, "frequency", LABEL, *_VERDICT)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the customers at the latest cutoff with the saved and reloaded model."""
    work_dir, _ = _train(Dataset(spark, data_dir))
    predictions = scoring.predict(spark, work_dir, _model_dir(work_dir), work_dir)
    return predictions.select(*_SNAPSHOT, "frequency", *_VERDICT)


def score_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the customers active at the end of the invoice log with the saved model."""
    data = Dataset(spark, data_dir)
    work_dir, _ = _train(data)
    predictions = scoring.predict_current(
        spark, data.log_path, _model_dir(work_dir), work_dir
    )
    return predictions.select(*_SNAPSHOT, "recency_days", "frequency", *_VERDICT)


def prepare_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow end to end and return a summary of each stage's output."""
    workflow = Workflow(
        spark, Dataset(spark, data_dir).log_path, new_scratch_dir(spark, "workflow")
    )
    workflow.run()
    return workflow.account()


def holdout_logloss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return the training and test log loss after each boosting round."""
    work_dir, result = _train(Dataset(spark, data_dir))
    return experiments.write_loss_curve(result, _model_dir(work_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and rank the nine features by their share of the total gain."""
    work_dir, result = _train(Dataset(spark, data_dir))
    return experiments.write_importances(spark, result.model, _model_dir(work_dir))


def train_with_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate as in ``train_and_evaluate``, adding the browsing feature view."""
    data = Dataset(spark, data_dir)
    work_dir = new_scratch_dir(spark, "training")
    lines, cutoffs = data.lines_and_grid()
    store = backfill.backfill_lines(lines, work_dir)
    backfill.add_browsing_view(store, data.events(), cutoffs, work_dir).register(
        work_dir
    )
    predictions = training.train(
        spark, data.log_path, work_dir, _model_dir(work_dir)
    ).predictions
    return predictions.select(
        *_SNAPSHOT, "frequency", *BROWSING.feature_names, LABEL, *_VERDICT
    )


def train_on_stored_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled requests before April 2024 and score those from then on."""
    data = Dataset(spark, data_dir)
    model_dir = new_scratch_dir(spark, "model")
    requests = data.table("entity_requests")
    result = training.train_on_frame(
        requests, data.customer_store, model_dir, TEST_PERIOD_START
    )
    return result.predictions.select("request_id", "frequency", LABEL, *_VERDICT)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each of the last three cutoffs with a model trained only on earlier cutoffs."""
    scored = _build_experiment(Dataset(spark, data_dir)).backtest()
    return scored.select(*_SNAPSHOT, "n_train", "frequency", LABEL, *_VERDICT)


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation cutoff at tree depths 2, 4 and 6, and flag the best depth."""
    scored = _build_experiment(Dataset(spark, data_dir)).tune_depth()
    return scored.select(
        "max_depth", "customer_id", LABEL, PROBABILITY, "valid_log_loss", "is_best"
    )


def batch_predict_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the customers in the latest published snapshot with the stored tree table."""
    data = Dataset(spark, data_dir)
    work_dir = new_scratch_dir(spark, "scoring")
    scored = scoring.predict_with_tree_table(
        data.customer_store, data.table("tree_nodes"), work_dir
    )
    return scored.select("customer_id", *_VERDICT)


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored tree table on web shop data per cutoff, as a baseline for new models."""
    data = Dataset(spark, data_dir)
    work_dir = new_scratch_dir(spark, "backtest")
    store = backfill.backfill(spark, data.log_path, work_dir)
    model = scoring.load_tree_table(data.table("tree_nodes"), store)
    examples = training.write_training_set(data.lines(), store, work_dir)
    return experiments.write_backtest_metrics(model, examples, work_dir)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the stored tree table's predictions degrade as each feature is zeroed in turn."""
    data = Dataset(spark, data_dir)
    store = data.customer_store
    model = scoring.load_tree_table(data.table("tree_nodes"), store)
    labelled = matrix.filter_labelled_requests(data.table("entity_requests"))
    return ablate_features(model, store.retrieve(labelled, store.feature_refs))


def _prepare(data: Dataset) -> str:
    """Backfill and register the customer views in a new scratch directory and return its path."""
    work_dir = new_scratch_dir(data.spark, "training")
    backfill.backfill(data.spark, data.log_path, work_dir).register(work_dir)
    return work_dir


def _model_dir(work_dir: str) -> str:
    return f"{work_dir}/model"


def _train(data: Dataset) -> tuple[str, training.Training]:
    work_dir = _prepare(data)
    return work_dir, training.train(
        data.spark, data.log_path, work_dir, _model_dir(work_dir)
    )


def _build_experiment(data: Dataset) -> experiments.Experiment:
    work_dir = _prepare(data)
    return experiments.Experiment(
        data.spark, data.log_path, work_dir, _model_dir(work_dir)
    )
