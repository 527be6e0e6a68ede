"""Scoring with an externally trained boosted-tree model stored as a table of nodes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from cutline.config import BoostingConfig
from cutline.model.matrix import PREDICTED, PROBABILITY, fill_missing, predicted_class
from cutline.model.metrics import log_loss
from cutline.sources.schemas import TREE_NODES, conform

MAX_NODES = 1_000_000
NO_ABLATION = "none"

Tree = float | tuple[int, float, "Tree", "Tree"]
"""A leaf value, or (feature index, threshold, left, right). Values below the threshold go left."""


@dataclass(frozen=True)
class TreeTable:
    """A tree ensemble whose leaf values sum to the log odds of a purchase.

    A node routes values strictly below its threshold to ``yes_id`` and the rest to ``no_id``, which
    is also the fallback for an invalid feature or threshold. A traversal that reaches no finite
    leaf within ``max_depth`` steps contributes 0, so a malformed model still scores every row.
    """

    nodes: Mapping[int, Row]
    features: tuple[str, ...]
    max_depth: int = BoostingConfig.max_depth

    @classmethod
    def read(
        cls,
        nodes: DataFrame,
        features: Sequence[str],
        max_depth: int = BoostingConfig.max_depth,
        max_nodes: int = MAX_NODES,
    ) -> TreeTable:
        """Collect a model to send to the executors. Raise if it exceeds ``max_nodes``."""
        rows = conform(nodes, TREE_NODES, "tree nodes").take(max_nodes + 1)
        if len(rows) > max_nodes:
            raise ValueError(f"the model has more than max_nodes={max_nodes} nodes")
        nodes_by_id = {node.node_id: node for node in rows}
        return cls(dict(sorted(nodes_by_id.items())), tuple(features), max_depth)

    def defects(self) -> list[tuple[int, int, str]]:
        """List broken links, unknown features and invalid values as (tree, node, description)."""
        return [
            (node.tree_no, node.node_id, defect)
            for node in self.nodes.values()
            for defect in self._defects_of(node)
        ]

    def score(self, df: DataFrame) -> DataFrame:
        """Fill missing features and add ``purchase_probability`` and ``purchase_predicted``."""
        return (
            fill_missing(df, self.features)
            .withColumn(PROBABILITY, self.probability_function()(*self.features))
            .withColumn(PREDICTED, predicted_class())
        )

    def probability_function(self) -> Callable[..., Column]:
        """Build a UDF that maps the zero-filled feature columns, in order, to a probability.

        The UDF evaluates each node on a whole Arrow batch. The same trees as nested SQL
        conditionals compile to code too large for the JVM to optimize, and run three times slower.
        """
        trees = [
            self._unfold(i, self.max_depth)
            for i, node in self.nodes.items()
            if node.is_root
        ]

        def eval_tree(tree: Tree, values: list[np.ndarray]) -> np.ndarray | float:
            if isinstance(tree, float):
                return tree
            feature, threshold, left, right = tree
            is_below = values[feature] < threshold
            return np.where(is_below, eval_tree(left, values), eval_tree(right, values))

        def probability(*columns: pa.Array) -> pa.Array:
            values = [np.asarray(column, dtype=np.float64) for column in columns]
            log_odds = sum(
                (eval_tree(tree, values) for tree in trees), np.zeros(len(columns[0]))
            )
            with np.errstate(over="ignore"):
                return pa.array(1 / (1 + np.exp(-log_odds)))

        return arrow_udf(probability, "double")

    def _unfold(self, node_id: int | None, remaining_depth: int) -> Tree:
        node = self.nodes.get(node_id)
        if node is None or remaining_depth < 0:
            return 0.0
        if node.feature is None:
            return node.leaf_value if _is_finite(node.leaf_value) else 0.0
        right = self._unfold(node.no_id, remaining_depth - 1)
        if node.feature not in self.features or not _is_number(node.threshold):
            return right
        left = self._unfold(node.yes_id, remaining_depth - 1)
        return self.features.index(node.feature), node.threshold, left, right

    def _defects_of(self, node: Row) -> Iterator[str]:
        if node.feature is None:
            if not _is_finite(node.leaf_value):
                yield "leaf without a finite value"
            return
        if node.feature not in self.features:
            yield f"unknown feature {node.feature}"
        if not _is_number(node.threshold):
            yield "no threshold"
        for link in ("yes_id", "no_id"):
            if node[link] not in self.nodes:
                yield f"broken link {link}"


def ablate_features(model: TreeTable, labelled_df: DataFrame) -> DataFrame:
    """Score ``labelled_df`` with each feature set to 0 in turn and compare to the baseline.

    Each variant is an extra column on the same rows, so one pass computes all their metrics.
    """
    predict_udf = model.probability_function()
    variants = {
        f"_without_{zeroed}": predict_udf(
            *[lit(0) if f == zeroed else f for f in model.features]
        )
        for zeroed in (NO_ABLATION, *model.features)
    }

    def summarize_variant(zeroed: str) -> Column:
        variant = f"_without_{zeroed}"
        baseline = f"_without_{NO_ABLATION}"
        return struct(
            lit(zeroed).alias("zeroed"),
            count("*").alias("n_rows"),
            log_loss(variant).alias("log_loss"),
            avg(variant).alias("mean_probability"),
            count_if(predicted_class(variant) != predicted_class(baseline)).alias(
                "n_flipped"
            ),
        )

    scored_df = fill_missing(labelled_df, model.features).withColumns(variants)
    summaries = array(*map(summarize_variant, (NO_ABLATION, *model.features)))
    return scored_df.agg(summaries.alias("variants")).select(inline("variants"))


def _is_number(value: float | None) -> bool:
    return value is not None and not math.isnan(value)


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)
