"""Test the model queries with all 100 trees on the largest retail dataset.

Only the main training job runs by default. Use ``-m every_model`` to fit the other eleven models.
"""

import math
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from cutline.model.matrix import PROBABILITY
from cutline.model.metrics import log_loss
from cutline.operators.cutoffs import CUTOFF
from cutline.operators.ranking import roc_auc
from cutline.queries import features, modelling, modelling_sql
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples

pytestmark = pytest.mark.slow
every_model = pytest.mark.every_model


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def result_of(spark, large_dir):
    return cache(lambda name: getattr(modelling, name)(spark, large_dir))


@pytest.fixture(scope="module")
def constant_loss(spark, large_dir):
    """Baseline log loss on the test cutoffs when always predicting the training purchase rate."""
    spine = features.label_spine(spark, large_dir)
    counts = collect_sorted_tuples(
        spine.groupBy(CUTOFF).agg(F.sum("purchased"), count("*"))
    )

    def compute_loss(train_cutoffs: slice, test_cutoffs: slice) -> float:
        train_rate, test_rate = (
            sum(row[1] for row in counts[split]) / sum(row[2] for row in counts[split])
            for split in (train_cutoffs, test_cutoffs)
        )
        return -test_rate * math.log(train_rate) - (1 - test_rate) * math.log(
            1 - train_rate
        )

    return compute_loss


def make_job_params(*optional_jobs: str) -> list:
    return [
        "train_and_evaluate",
        *[pytest.param(name, marks=every_model) for name in optional_jobs],
    ]


@pytest.mark.parametrize(
    "name",
    make_job_params(
        "walk_forward_backtest", "train_with_interactions", "train_on_stored_views"
    ),
)
def test_model_auc_is_near_or_above_frequency_baseline(result_of, name):
    fold = col(CUTOFF) if name == "walk_forward_backtest" else lit(0)
    scored = result_of(name).withColumn("fold", fold)
    model_auc, frequency_auc = (
        dict(
            collect_sorted_tuples(
                roc_auc(scored, ["fold"], score_col, "purchased"), "fold", "roc_auc"
            )
        )
        for score_col in (PROBABILITY, "frequency")
    )
    assert model_auc and all(
        model_auc[fold] >= frequency_auc[fold] - 0.02 for fold in model_auc
    )


@pytest.mark.parametrize("name", make_job_params("train_with_interactions"))
def test_model_log_loss_beats_constant_baseline(result_of, constant_loss, name):
    assert result_of(name).agg(log_loss()).first()[0] < constant_loss(
        slice(-1), slice(-1, None)
    )


@every_model
def test_tuned_model_log_loss_beats_constant_baseline(result_of, constant_loss):
    best_loss = result_of("tune_classifier").where("is_best").first().valid_log_loss
    assert best_loss < constant_loss(slice(-2), slice(-2, -1))


@every_model
def test_loss_curve_decreases_to_full_model_loss(result_of, constant_loss):
    curve = result_of("holdout_logloss_curve").orderBy("round_no").collect()
    first, last = curve[0], curve[-1]
    assert len(curve) == 100
    assert last.train_log_loss < min(
        first.train_log_loss, constant_loss(slice(-1), slice(-1))
    )
    full_model_loss = result_of("train_and_evaluate").agg(log_loss()).first()[0]
    assert last.test_log_loss == pytest.approx(full_model_loss, abs=1e-6)


@every_model
def test_current_scores_are_higher_for_frequent_buyers(result_of):
    frequent_buyer_score, one_time_buyer_score = (
        result_of("score_current_customers")
        .where(condition)
        .agg(avg(PROBABILITY))
        .first()[0]
        for condition in ("frequency >= 4", "frequency = 1")
    )
    assert frequent_buyer_score > one_time_buyer_score + 0.15


@every_model
def test_workflow_summary_matches_reference_sql(result_of, large_dir):
    expected = run_sql(modelling_sql.PREPARE_TRAIN_SCORE, large_dir)
    assert_same_rows(result_of("prepare_train_score"), expected)
