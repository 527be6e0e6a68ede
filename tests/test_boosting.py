"""Test on synthetic data that boosting matches MLlib's trees while caching far less data."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, lit

from cutline.config import BoostingConfig
from cutline.model import boosting, classifier
from cutline.model.classifier import PurchaseModel
from cutline.session import run_in_parallel

SMALL_BOOSTING = BoostingConfig(n_trees=3, max_depth=3)


def make_training_data(spark, n_rows, n_features=3):
    feature_exprs = {f"x{n}": F.hash("id", lit(n)) / 2**31 for n in range(n_features)}
    feature_exprs["x2"] = greatest(floor(feature_exprs["x2"] * 6), lit(0))
    label = expr("CAST(x0 * x1 + x2 / 9 > hash(id) / 4e9 AS LONG)")
    return spark.range(n_rows).withColumns(feature_exprs).withColumn(
        "purchased", label
    ), list(feature_exprs)


def compute_mllib_losses(train_df, features, config):
    partitioned_df = train_df.repartition(
        classifier._n_tasks(train_df.count()), "id"
    ).sortWithinPartitions("id")
    assembled_df = classifier._with_feature_vector(partitioned_df, features)
    mllib_model = GBTClassifier(
        featuresCol="_features",
        labelCol="purchased",
        maxIter=config.n_trees,
        maxDepth=config.max_depth,
        stepSize=config.learning_rate,
        seed=config.seed,
        minInstancesPerNode=config.min_leaf_rows,
    ).fit(assembled_df)
    return pytest.approx(
        [loss / 2 for loss in mllib_model.evaluateEachIteration(assembled_df)], abs=1e-9
    )


def get_cached_bytes(spark) -> dict[int, int]:
    storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
    return {rdd.id(): rdd.memSize() + rdd.diskSize() for rdd in storage_info}


@pytest.mark.parametrize(("n_rows", "depth"), [(30, 4), (2_000, 2), (15_000, 6)])
def test_losses_match_mllib_across_tree_depths(spark, n_rows, depth):
    train_df, features = make_training_data(spark, n_rows)
    config = BoostingConfig(n_trees=3, max_depth=depth)
    model = PurchaseModel.fit(train_df, features, config, ["id"])
    assert model.log_losses(train_df) == compute_mllib_losses(
        train_df, features, config
    )


def test_fit_rejects_non_binary_labels(spark):
    train_df, features = make_training_data(spark, 50)
    with pytest.raises(Exception, match="must be 0 or 1"):
        PurchaseModel.fit(
            train_df.withColumn("purchased", col("id")),
            features,
            SMALL_BOOSTING,
            ["id"],
        )


def test_parallel_fold_fits_are_isolated_and_unpersist_cached_data(spark):
    train_df, features = make_training_data(spark, 900)
    folds = [train_df.where(col("id") < end) for end in (500, 900)]
    cached_before = get_cached_bytes(spark)
    fit_tasks = [
        partial(PurchaseModel.fit, fold, features, SMALL_BOOSTING, ["id"])
        for fold in folds
    ]
    models = run_in_parallel(spark, fit_tasks)
    assert get_cached_bytes(spark).keys() <= cached_before.keys()
    for model, fold in zip(models, folds):
        assert model.log_losses(fold) == compute_mllib_losses(
            fold, features, SMALL_BOOSTING
        )


def test_cache_uses_under_50_bytes_per_row_with_11_features(spark, monkeypatch):
    train_df, features = make_training_data(spark, 100_000, n_features=11)
    cached_before = get_cached_bytes(spark)
    cache_sizes = []
    original_grow = boosting._grow

    def grow_spy(*args):
        tree = original_grow(*args)
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_bytes(spark).items()
                if rdd_id not in cached_before
            )
        )
        return tree

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    PurchaseModel.fit(train_df, features, SMALL_BOOSTING, ["id"])
    assert 0 < max(cache_sizes) < 50 * 100_000


def test_saved_model_scores_are_independent_of_training_task_count(
    spark, folder, monkeypatch
):
    train_df, features = make_training_data(spark, 2_000)
    PurchaseModel.fit(train_df, features, SMALL_BOOSTING, ["id"]).save(spark, folder)
    monkeypatch.setattr(boosting, "MAX_TASK_ROWS", 300)
    refit_scores_df = PurchaseModel.fit(
        train_df, features, SMALL_BOOSTING, ["id"]
    ).score(train_df)
    loaded_scores_df = PurchaseModel.load(spark, folder, features).score(train_df)
    np.testing.assert_array_equal(
        loaded_scores_df.toPandas(), refit_scores_df.toPandas()
    )


def test_loss_curve_matches_mllib_across_checkpoints(spark, monkeypatch):
    train_df, features = make_training_data(spark, 1_000)
    config = BoostingConfig(n_trees=6, max_depth=2)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    model = PurchaseModel.fit(train_df, features, config, ["id"])
    assert model.log_losses(train_df) == compute_mllib_losses(
        train_df, features, config
    )


@pytest.mark.parametrize(("n_features", "n_bins"), [(1, 1), (2, 256), (9, 32)])
def test_histograms_use_one_pass_per_feature_pair(n_features, n_bins, monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(n_bins, size=(n_features, 500), dtype=np.uint8)
    signs = rng.choice(np.array([-1, 1], np.int8), 500)
    expected = [
        [[(bin_ids == n).sum(), signs[bin_ids == n].sum()] for n in range(n_bins)]
        for bin_ids in bins
    ]
    calls, original_bincount = [], np.bincount

    def bincount_spy(*args, **kwargs):
        calls.append(args)
        return original_bincount(*args, **kwargs)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    block = boosting._TrainingBlock(bins, signs, np.zeros(500))
    assert boosting._build_histograms([], [0], n_bins, True, 1.0, block).tolist() == [
        expected
    ]
    assert len(calls) <= n_features + 1


def test_training_blocks_are_cached_deserialized_with_disk_spill(spark, monkeypatch):
    train_df, features = make_training_data(spark, 500)
    storage_levels, original_grow = [], boosting._grow

    def grow_spy(blocks, *args):
        storage_levels.append(blocks.getStorageLevel())
        return original_grow(blocks, *args)

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    PurchaseModel.fit(train_df, features, SMALL_BOOSTING, ["id"])
    assert [level.deserialized and level.useDisk for level in storage_levels] == [
        True
    ] * SMALL_BOOSTING.n_trees


@pytest.mark.parametrize("depth", [0, 4])
def test_batched_loss_computation_supports_mllib_models(spark, depth, monkeypatch):
    train_df, features = make_training_data(spark, 1_000)
    x0_with_null_and_inf = expr(
        "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN double('inf') ELSE x0 END"
    )
    test_df = train_df.withColumns({"x0": x0_with_null_and_inf, "x2": col("x2") + 0.5})
    estimator = GBTClassifier(
        featuresCol="_features", labelCol="purchased", maxIter=3, maxDepth=depth
    )
    mllib_model = estimator.fit(classifier._with_feature_vector(train_df, features))
    deviances = mllib_model.evaluateEachIteration(
        classifier._with_feature_vector(test_df, features)
    )
    monkeypatch.delattr(type(mllib_model), "evaluateEachIteration")
    losses = PurchaseModel(tuple(features), SMALL_BOOSTING, mllib_model).log_losses(
        test_df
    )
    assert losses == pytest.approx([deviance / 2 for deviance in deviances], abs=1e-12)
