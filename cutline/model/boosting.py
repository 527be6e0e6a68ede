"""Histogram-based gradient boosting for log loss, aggregated by Spark over blocks of binned rows.

The trees match MLlib's ``GBTClassifier``: regression trees fitted to the residuals and split by
variance reduction. MLlib caches several objects per row and tree. Here a row takes one byte per
feature plus its margin, and each tree level is a single job that returns only histograms.
"""

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from cutline.config import BoostingConfig
from cutline.session import get_shared_dir, ship_library

MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 4_000_000
BLOCK_ROWS = 1 << 16
TREES_PER_CHECKPOINT = 25

# Residuals are at most 4, so with this many fractional bits a block's sum is exact in a double.
_RESIDUAL_PLACES = 34


@dataclass(frozen=True)
class Node:
    """A tree node with its row count and mean residual. A tree is a list of nodes, parents first.

    Rows whose bin for ``feature`` is at most ``last_bin`` go to node ``left``, and the rest go to
    node ``left + 1``. For a leaf, ``left`` is None.
    """

    n_rows: int
    value: float
    left: int | None = None
    feature: int = -1
    last_bin: int = -1
    gain: float = -1.0


class _TrainingBlock(NamedTuple):
    """A block of training rows: bins per feature, labels as -1 or 1, and ensemble margins."""

    bins: np.ndarray
    signs: np.ndarray
    margins: np.ndarray


def tree_weight(number: int, boosting: BoostingConfig) -> float:
    """Return the learning rate, or 1 for the first tree, which fits the labels directly."""
    return boosting.learning_rate if number else 1.0


def fit_boosted_trees(
    examples: DataFrame,
    n_rows: int,
    candidates: Sequence[np.ndarray],
    boosting: BoostingConfig,
) -> list[list[Node]]:
    """Fit every tree on all ``examples``, given as feature columns followed by a 0/1 label.

    ``candidates`` holds each feature's ascending thresholds. Residuals are summed in fixed point,
    so the trees do not depend on how the rows are partitioned.
    """
    invalid_size = (
        min(boosting.n_trees, boosting.min_leaf_rows) < 1 or boosting.max_depth < 0
    )
    if invalid_size or not 0 < boosting.learning_rate <= 1:
        raise ValueError(f"no trees can be fitted with {boosting}")
    spark = examples.sparkSession
    get_shared_dir(spark)
    ship_library(spark)
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_TASK_ROWS)
    )
    unit = 2.0 ** -min(_RESIDUAL_PLACES, 60 - n_rows.bit_length())
    n_bins = max(map(len, candidates)) + 1
    blocks = (
        examples.repartition(max(parallelism, math.ceil(n_rows / MAX_TASK_ROWS)))
        .mapInArrow(partial(_bin_batches, candidates), "codes binary")
        .rdd.mapPartitions(partial(_blocks, len(candidates)))
    )
    cached_rdds, trees = [], []
    try:
        for tree_id in range(boosting.n_trees):
            # Cache deserialized, or Spark would decompress the blocks at every level of every tree.
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_id % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            trees.append(_grow(blocks, n_bins, tree_id == 0, unit, boosting))
            if tree_id:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(
                partial(_update_margins, trees[-1], tree_weight(tree_id, boosting))
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _grow(
    blocks: RDD, n_bins: int, is_first: bool, unit: float, boosting: BoostingConfig
) -> list[Node]:
    """Grow a tree level by level, using histogram subtraction for each split's larger child."""

    def aggregate_histograms(
        tree: list[Node], wanted: list[int]
    ) -> dict[int, np.ndarray]:
        histograms = blocks.map(
            partial(_build_histograms, tree, wanted, n_bins, is_first, unit)
        )
        return dict(zip(wanted, histograms.reduce(operator.add)))

    def make_leaf(bin_stats: np.ndarray) -> Node:
        n_rows, residual_sum = bin_stats.sum(axis=0).tolist()
        return Node(n_rows, residual_sum * unit / n_rows)

    frontier = aggregate_histograms([], [0])
    tree = [make_leaf(frontier[0][0])]
    for depth in range(1, boosting.max_depth + 1):
        splits = []
        for node_id, histogram in frontier.items():
            gains = _split_gains(histogram, boosting.min_leaf_rows) * unit**2
            feature, last_bin = divmod(int(gains.argmax()), n_bins)
            if (gain := float(gains[feature, last_bin])) > 0:
                left = len(tree)
                split = {
                    "left": left,
                    "feature": feature,
                    "last_bin": last_bin,
                    "gain": gain,
                }
                tree[node_id] = replace(tree[node_id], **split)
                tree += map(make_leaf, np.split(histogram[feature], [last_bin + 1]))
                children_by_size = sorted(
                    [left, left + 1], key=lambda child: tree[child].n_rows
                )
                splits.append((histogram, *children_by_size))
        if not splits or depth == boosting.max_depth:
            break
        frontier = aggregate_histograms(tree, [smaller for _, smaller, _ in splits])
        frontier |= {
            larger: parent - frontier[smaller] for parent, smaller, larger in splits
        }
    return tree


def _split_gains(histogram: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Return the variance reduction of a split after each bin of each feature, or 0 if invalid."""
    left = histogram.cumsum(axis=1)
    counts, totals = np.moveaxis(np.array([left, left[:, -1:] - left], float), -1, 0)
    means = totals / np.maximum(counts, 1)
    gains = counts.prod(axis=0) * ((means[0] - means[1]) / counts.sum(axis=0)) ** 2
    return np.where(counts.min(axis=0) >= min_leaf_rows, gains, 0)


def _bin_batches(
    candidates: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin the features and pack them into bytes column by column, followed by the labels."""
    for batch in batches:
        *features, labels = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("every label must be 0 or 1")
        codes = np.array(
            [*map(np.searchsorted, candidates, features), labels], np.uint8
        )
        chunks = np.split(codes, range(BLOCK_ROWS, len(labels), BLOCK_ROWS), axis=1)
        yield pa.record_batch({"codes": [chunk.tobytes() for chunk in chunks]})


def _blocks(n_features: int, packed: Iterable[Row]) -> Iterator[_TrainingBlock]:
    def make_block(chunks: list[np.ndarray]) -> _TrainingBlock:
        codes = np.hstack(chunks)
        return _TrainingBlock(
            codes[:-1], codes[-1].astype(np.int8) * 2 - 1, np.zeros(codes.shape[1])
        )

    chunks = []
    for row in packed:
        chunk = np.frombuffer(row.codes, np.uint8).reshape(n_features + 1, -1)
        if sum(array.shape[1] for array in [*chunks, chunk]) > BLOCK_ROWS:
            yield make_block(chunks)
            chunks = []
        chunks.append(chunk)
    if chunks:
        yield make_block(chunks)


def leaf_indices(tree: Sequence[Node], bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf node that each row reaches."""
    indices = np.zeros(bins.shape[1], np.min_scalar_type(len(tree)))
    for node_id, node in enumerate(tree):
        if node.left is not None:
            offset = (bins[node.feature] > node.last_bin) + indices.dtype.type(
                node.left - node_id
            )
            indices += (indices == node_id) * offset
    return indices


def _update_margins(
    tree: Sequence[Node], weight: float, block: _TrainingBlock
) -> _TrainingBlock:
    deltas = weight * np.array([node.value for node in tree])
    return block._replace(
        margins=block.margins + deltas.take(leaf_indices(tree, block.bins))
    )


def _build_histograms(
    tree: list[Node],
    wanted: list[int],
    n_bins: int,
    is_first: bool,
    unit: float,
    block: _TrainingBlock,
) -> np.ndarray:
    """Return row counts and residual sums (in ``unit``) per ``wanted`` leaf, feature and bin."""
    leaf_ids = leaf_indices(tree, block.bins)
    histograms = np.empty((len(wanted), len(block.bins), n_bins, 2), np.int64)
    for histogram, node_id in zip(histograms, wanted):
        row_ids = np.flatnonzero(leaf_ids == node_id)
        bins, signs, margins = (
            (array.take(row_ids, axis=-1) for array in block) if tree else block
        )
        residuals = signs if is_first else 4 * signs / (1 + np.exp(2 * signs * margins))
        _fill_histogram(histogram, bins, np.rint(residuals / unit))
    return histograms


def _fill_histogram(
    histogram: np.ndarray, bins: np.ndarray, scaled_residuals: np.ndarray
) -> None:
    """Fill ``histogram`` two features at a time, from the marginals of their joint histogram."""
    n_features, n_bins, _ = histogram.shape
    for first in range(0, n_features, 2):
        second = min(first + 1, n_features - 1)
        joint_bins = (bins[first] * np.uint16(n_bins) + bins[second]).astype(np.intp)
        for stat_index, weights in enumerate((None, scaled_residuals)):
            joint = np.bincount(joint_bins, weights, n_bins**2).reshape(n_bins, n_bins)
            histogram[first, :, stat_index] = joint.sum(axis=1)
            histogram[second, :, stat_index] = joint.sum(axis=0)
