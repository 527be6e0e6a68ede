"""MLlib compatibility for boosted trees: split thresholds and the saved model format."""

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutline.config import BoostingConfig
from cutline.files import write_bytes
from cutline.model.boosting import Node, tree_weight
from cutline.session import new_scratch_dir

MAX_BINS = 32
THRESHOLD_SAMPLE_ROWS = 10_000

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


def split_candidates(df: DataFrame, n_rows: int, seed: int) -> list[np.ndarray]:
    """Return the thresholds that ``GBTClassifier`` would try for each column with this ``seed``.

    The thresholds are quantiles of a bounded sample. Sampling goes through the JVM because
    ``DataFrame.sample`` draws different rows than MLlib, whose sampler has no PySpark wrapper.
    """
    spark = df.sparkSession
    fraction = min(THRESHOLD_SAMPLE_ROWS / n_rows, 1.0)
    if fraction < 1:
        rng = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)
        sampled_rdd = df._jdf.javaRDD().sample(False, fraction, rng.nextInt())
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    sample = df.toArrow()
    n_bins = min(MAX_BINS, n_rows)
    return [
        _quantile_thresholds(column.to_numpy(), fraction * n_rows, n_bins)
        for column in sample.columns
    ]


def as_mllib_model(
    spark: SparkSession,
    trees: Sequence[Sequence[Node]],
    candidates: Sequence[np.ndarray],
    boosting: BoostingConfig,
    column_params: Mapping[str, str],
) -> GBTClassificationModel:
    """Write ``trees`` in MLlib's saved format and load them as a model with ``column_params``."""
    model_dir = new_scratch_dir(spark, "trees")
    tree_params = {
        "impurity": "variance",
        "maxDepth": boosting.max_depth,
        "minInstancesPerNode": boosting.min_leaf_rows,
        "seed": boosting.seed,
    }

    def build_metadata(class_name: str, params: Mapping[str, Any], **extra: int) -> str:
        provenance = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"trees_{uuid.uuid4().hex}",
        }
        return json.dumps(
            header | provenance | {"paramMap": params, "defaultParamMap": {}} | extra
        )

    def write_parquet(name: str, ddl: str, rows: Sequence[tuple]) -> None:
        schema = StructType.fromDDL(ddl)
        table = pa.table(list(map(list, zip(*rows))), schema=to_arrow_schema(schema))
        spark.createDataFrame(table, schema).coalesce(1).write.parquet(
            f"{model_dir}/{name}"
        )

    tree_rows, node_rows = [], []
    for tree_id, tree in enumerate(trees):
        metadata = build_metadata("regression.DecisionTreeRegressionModel", tree_params)
        tree_rows.append((tree_id, metadata, tree_weight(tree_id, boosting)))
        node_rows += [
            (tree_id, _to_mllib_node(i, node, candidates))
            for i, node in enumerate(tree)
        ]
    write_parquet("treesMetadata", _TREES_SCHEMA, tree_rows)
    write_parquet("data", _NODES_SCHEMA, node_rows)
    params = {
        "maxIter": len(trees),
        "stepSize": float(boosting.learning_rate),
        **column_params,
    }
    sizes = {"numFeatures": len(candidates), "numTrees": len(trees)}
    metadata = build_metadata(
        "classification.GBTClassificationModel", tree_params | params, **sizes
    )
    write_bytes(spark, f"{model_dir}/metadata/part-00000", metadata.encode())
    return GBTClassificationModel.load(model_dir)


def extract_weighted_trees(
    spark: SparkSession, model: GBTClassificationModel
) -> tuple[list[list[Node]], list[np.ndarray]]:
    """Return the trees of ``model`` with their weights applied, and each feature's thresholds."""
    model_dir = new_scratch_dir(spark, "trees")
    model.save(model_dir)
    node_rows = spark.read.schema(_NODES_SCHEMA).parquet(f"{model_dir}/data").collect()
    records = {(tree_id, record.id): record for tree_id, record in node_rows}
    used_thresholds = [set() for _ in range(model.numFeatures)]
    for split in (record.split for record in records.values() if record.leftChild >= 0):
        used_thresholds[split.featureIndex].update(split.leftCategoriesOrThreshold)
    thresholds = list(map(sorted, used_thresholds))
    trees = []
    for tree_id, weight in enumerate(model.treeWeights):
        tree, queue = [], [0]
        while len(tree) < len(queue):
            record = records[tree_id, queue[len(tree)]]
            split_args = ()
            if record.leftChild >= 0:
                feature, (threshold,), _ = record.split
                split_args = (
                    len(queue),
                    feature,
                    thresholds[feature].index(threshold),
                    record.gain,
                )
                queue += [record.leftChild, record.rightChild]
            tree.append(Node(record.rawCount, weight * record.prediction, *split_args))
        trees.append(tree)
    return trees, list(map(np.array, thresholds))


def _quantile_thresholds(
    sample: np.ndarray, n_expected: float, n_bins: int
) -> np.ndarray:
    """Return midpoints splitting ``sample``, zero-padded to ``n_expected``, into quantile bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := n_expected - counts.sum()) > 0.5:
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts * 1.0, index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    stride = n_expected / n_bins
    thresholds, target = [], stride
    for midpoint, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)


def _to_mllib_node(node_id: int, node: Node, candidates: Sequence[np.ndarray]) -> tuple:
    """Convert a node to MLlib's saved format. Variance is NaN: no score or importance needs it."""
    is_leaf = node.left is None
    children = (-1, -1) if is_leaf else (node.left, node.left + 1)
    split = (
        node.feature,
        [] if is_leaf else [candidates[node.feature][node.last_bin]],
        -1,
    )
    impurity_stats = [node.n_rows, node.n_rows * node.value, np.nan]
    return (
        node_id,
        node.value,
        np.nan,
        impurity_stats,
        node.n_rows,
        node.gain,
        *children,
        split,
    )
