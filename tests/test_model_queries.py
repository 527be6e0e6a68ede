"""Test that the model training queries score the expected rows with the expected features.

The rows and features do not depend on the number of trees, so only a few trees are fitted.
"""

from dataclasses import replace

import pytest

from cutline.config import BoostingConfig
from cutline.model.classifier import PurchaseModel
from cutline.queries import modelling
from cutline.queries.common_sql import (
    EVENTS,
    LINES,
    exact_days,
    in_trailing_window,
    windows,
)
from cutline.queries.modelling_sql import TRAINING_SET
from cutline.queries.steps_sql import FEATURE_MATRIX
from tests.compare import assert_same_rows, run_sql

EXAMPLES_SQL = f"""(
    SELECT *, dense_rank() OVER (ORDER BY event_timestamp DESC) AS from_last,
           rank() OVER (ORDER BY event_timestamp) - 1 AS n_train
    FROM ({TRAINING_SET}))"""

SCORED_ROWS_SQL = {
    modelling.train_and_evaluate: f"""
        SELECT customer_id, event_timestamp, frequency, purchased
        FROM {EXAMPLES_SQL} WHERE from_last = 1""",
    modelling.batch_predict: f"""
        SELECT customer_id, event_timestamp, frequency FROM {EXAMPLES_SQL} WHERE from_last = 1""",
    modelling.walk_forward_backtest: f"""
        SELECT customer_id, event_timestamp, n_train, frequency, purchased
        FROM {EXAMPLES_SQL} WHERE from_last <= 3""",
    modelling.tune_classifier: f"""
        SELECT max_depth, customer_id, purchased
        FROM {EXAMPLES_SQL}, range(2, 7, 2) depths (max_depth) WHERE from_last = 2""",
    modelling.train_on_stored_views: f"""
        SELECT request_id, frequency::BIGINT AS frequency, purchased
        FROM ({FEATURE_MATRIX}) JOIN entity_requests USING (request_id, purchased)
        WHERE event_timestamp >= TIMESTAMP '2024-04-01'""",
    modelling.train_with_interactions: f"""
        WITH {EVENTS}
        SELECT x.customer_id, count(event_id) AS n_events,
               coalesce(sum(pow(0.5, {exact_days("event_ts", "event_timestamp")} / 14)), 0)
                   AS decayed_events
        FROM {EXAMPLES_SQL} x LEFT JOIN browsing e
          ON e.customer_id = x.customer_id AND {in_trailing_window("event_ts", "event_timestamp", 90)}
        WHERE from_last = 1 GROUP BY 1""",
    modelling.score_current_customers: f"""
        WITH {LINES},
        cutoffs AS (
            SELECT 1 AS cutoff_id, (max(invoice_ts)::DATE + 1)::TIMESTAMP AS event_timestamp,
                   event_timestamp - INTERVAL 90 DAY AS window_start
            FROM lines),
        {windows()}
        SELECT customer_id, event_timestamp, recency_days, frequency FROM rfm""",
}


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    original_fit = PurchaseModel.fit

    def fit_with_few_trees(df, features, boosting, *args):
        assert replace(boosting, max_depth=4) == BoostingConfig(100, 4, 0.1, 42)
        return original_fit(df, features, replace(boosting, n_trees=3), *args)

    monkeypatch.setattr(PurchaseModel, "fit", fit_with_few_trees)


@pytest.mark.parametrize("query", SCORED_ROWS_SQL)
def test_scored_rows_match_reference_sql(spark, awkward_dir, query):
    scored = query(spark, awkward_dir)
    expected = run_sql(SCORED_ROWS_SQL[query], awkward_dir)
    assert expected.num_rows
    assert_same_rows(scored.select(expected.column_names), expected)
    for row in scored.toArrow().to_pylist():
        is_above_threshold = row["purchase_probability"] > 0.5
        assert 0 < row["purchase_probability"] < 1
        assert row.get("purchase_predicted", is_above_threshold) == is_above_threshold


def test_loss_curve_and_feature_importance_row_counts(spark, awkward_dir):
    assert modelling.holdout_logloss_curve(spark, awkward_dir).count() == 3
    assert modelling.feature_importance(spark, awkward_dir).count() == 9
