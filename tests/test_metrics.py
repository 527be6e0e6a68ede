"""Test metrics on eight scores, with a tie across classes and one score exactly at the threshold."""

import logging
import math

import pytest

from cutline.model.metrics import classification_report, evaluate, threshold_sweep
from cutline.model.tree_table import TreeTable
from cutline.plans.scoring import load_tree_table
from cutline.sources.schemas import TREE_NODES
from cutline.store.definitions import RFM
from cutline.store.feature_store import FeatureStore
from tests.builders import NAN, frame
from tests.compare import collect_sorted_tuples

SCORES_SCHEMA = "run string, purchased long, purchase_probability double"


@pytest.fixture
def scores(spark):
    pairs = [
        (1, 0.9),
        (1, 0.7),
        (0, 0.7),
        (1, 0.5),
        (0, 0.4),
        (0, 0.2),
        (0, 0.2),
        (0, 0.1),
    ]
    return frame(spark, SCORES_SCHEMA, [("a", *pair) for pair in pairs])


def test_summary_metrics(scores):
    row = evaluate(scores, ["run"]).first()
    actual = row.accuracy, row.f1_score, row.roc_auc, row.log_loss
    assert actual == pytest.approx((0.75, 2 / 3, 0.9, 0.427704), abs=1e-6)


def test_classification_report(scores):
    assert collect_sorted_tuples(
        classification_report(scores, ["run"]), "class_name", "f1_score", "support"
    ) == [
        ("No Purchase", pytest.approx(0.8), 5),
        ("Purchased", pytest.approx(2 / 3), 3),
        ("macro avg", pytest.approx(11 / 15), 8),
        ("weighted avg", pytest.approx(0.75), 8),
    ]


def test_threshold_sweep_is_exact_at_floating_point_boundaries(spark):
    thresholds = [pct / 100 for pct in range(101)]
    boundary_scores = [
        math.nextafter(p, direction) for p in thresholds for direction in (0, p, 1)
    ]
    sweep_df = threshold_sweep(
        frame(spark, SCORES_SCHEMA, [("a", 1, p) for p in boundary_scores]), ["run"]
    )
    expected = [
        (pct, sum(p > pct / 100 for p in boundary_scores)) for pct in range(101)
    ]
    assert collect_sorted_tuples(sweep_df, "threshold_pct", "tp") == expected


def test_tree_traversal_uses_strict_comparison_and_stops_at_depth_four(spark):
    def make_chain_tree(root_id, depth, leaf_value):
        split_nodes = [
            (root_id + i, root_id, i == 0, "x", 9.0, root_id + i + 1, None)
            for i in range(depth)
        ]
        return [
            *split_nodes,
            (root_id + depth, root_id, False, None, None, None, None, leaf_value),
        ]

    stump = [
        (1, 1, True, "x", 2.0, 2, 3),
        (2, 1, False, None, None, None, None, -1.0),
        (3, 1, False, None, None, None, None, 1.0),
    ]
    nodes = frame(
        spark,
        TREE_NODES,
        stump + make_chain_tree(10, 4, 1.0) + make_chain_tree(20, 5, 7.0),
    )
    model = TreeTable.read(nodes, ["x"])
    scored = model.score(frame(spark, "id long, x double", enumerate([NAN, 2.0, 9.0])))
    assert collect_sorted_tuples(
        scored, "id", "purchase_probability", "purchase_predicted"
    ) == [
        (0, 0.5, 0),
        (1, pytest.approx(1 / (1 + math.exp(-2))), 1),
        (2, pytest.approx(1 / (1 + math.exp(-1))), 1),
    ]


def test_logs_warnings_for_invalid_tree_nodes(spark, caplog):
    nodes = frame(spark, TREE_NODES, [(1, 5, True, "age", NAN, 2, 99), (2, 5, False)])
    with caplog.at_level(logging.WARNING, "cutline"):
        load_tree_table(nodes, FeatureStore(spark, [RFM]))
    assert caplog.messages == [
        "tree 5, node 1: unknown feature age",
        "tree 5, node 1: no threshold",
        "tree 5, node 1: broken link no_id",
        "tree 5, node 2: leaf without a finite value",
    ]


def test_rejects_model_exceeding_max_nodes(spark):
    nodes = frame(spark, TREE_NODES, [(node_id, node_id, True) for node_id in range(3)])
    assert len(TreeTable.read(nodes, RFM.feature_names, max_nodes=3).nodes) == 3
    with pytest.raises(ValueError, match="max_nodes=2"):
        TreeTable.read(nodes, RFM.feature_names, max_nodes=2)
