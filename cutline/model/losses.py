"""Log loss after each boosting iteration, aggregated by Spark over Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.model.boosting import Node, leaf_indices
from cutline.session import ship_library


def staged_log_losses(
    examples: DataFrame,
    trees: Sequence[Sequence[Node]],
    thresholds: Sequence[np.ndarray],
) -> list[float]:
    """Return the mean log loss after each boosting iteration, or NaNs if ``examples`` is empty.

    Each example holds the features followed by a 0/1 label. Node values include the tree weight.
    """
    ship_library(examples.sparkSession)
    sums = examples.mapInArrow(
        partial(_sum_log_losses, trees, thresholds), "tree long, loss double, n long"
    )
    mean_losses = dict(sums.groupBy("tree").agg(F.sum("loss") / F.sum("n")).collect())
    return [mean_losses.get(tree_id, np.nan) for tree_id in range(len(trees))]


def _sum_log_losses(
    trees: Sequence[Sequence[Node]],
    thresholds: Sequence[np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    values_by_tree = [np.array([node.value for node in tree]) for tree in trees]
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))
    for batch in batches:
        *features, labels = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("every label must be 0 or 1")
        bins = np.array([*map(np.searchsorted, thresholds, features)], bin_dtype)
        signed_scale = 2 - 4 * labels
        margins = np.zeros(len(labels))
        losses = []
        for tree, node_values in zip(trees, values_by_tree):
            margins += node_values.take(leaf_indices(tree, bins))
            error_logits = signed_scale * margins
            losses.append(
                np.maximum(error_logits, 0).sum()
                + np.log1p(np.exp(-np.abs(error_logits))).sum()
            )
        counts = np.full(len(trees), len(labels))
        yield pa.record_batch(
            {"tree": np.arange(len(trees)), "loss": losses, "n": counts}
        )
