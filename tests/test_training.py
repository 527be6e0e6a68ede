"""Training and scoring tests on synthetic data: half the customers buy about weekly, half every 11 weeks."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import avg, col, expr, sin

from cutline.cli import main
from cutline.config import BoostingConfig, WindowConfig
from cutline.files import CommitLog
from cutline.model.classifier import PurchaseModel
from cutline.model.matrix import PROBABILITY
from cutline.model.metrics import log_loss
from cutline.operators.cutoffs import CUTOFF, time_span
from cutline.plans import experiments, ingest, scoring, training
from cutline.plans.workflow import Workflow
from cutline.queries import modelling, modelling_sql
from cutline.queries.dataset import Dataset
from cutline.store.feature_store import FeatureStore
from tests.builders import INFINITY, NAN, day, frame, line, write_log
from tests.compare import assert_same_rows, run_sql, list_files, collect_sorted_tuples
from tests.stops import Stopped, inject_failure_once

SMALL_BOOSTING = BoostingConfig(n_trees=5, max_depth=3)
SCORE_COLUMNS = ("customer_id", PROBABILITY, "purchase_predicted")


def generate_year_of_invoice_lines() -> list[dict]:
    rng = random.Random(0)
    lines = [line(0, None, day(0)), line(None, "1", day(3)), line(1, "C2", day(365.5))]
    lines.append(line(2, "priceless", day(100), price=INFINITY))
    for customer_id in range(300):
        offset_days = 0.0
        while (
            offset_days := offset_days
            + rng.expovariate(1 / (7 if customer_id % 2 else 80))
        ) < 365:
            invoice_no = rng.choice([None, *[str(len(lines))] * 9])
            price = rng.choice([None, NAN, rng.uniform(1, 9), rng.uniform(1, 9)])
            lines.append(
                line(
                    customer_id, invoice_no, day(offset_days), rng.randint(1, 5), price
                )
            )
    return lines


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    write_log(data_dir / "invoice_lines.parquet", generate_year_of_invoice_lines())
    return data_dir


@pytest.fixture(scope="module")
def finished(spark, shop):
    workflow = Workflow(
        spark, f"{shop}/invoice_lines.parquet", f"{shop}/out", boosting=SMALL_BOOSTING
    )
    workflow.run()
    return workflow


@pytest.fixture(scope="module")
def trained(spark, shop, finished):
    paths = finished.log_path, finished.store_dir, f"{shop}/again"
    return training.train(spark, *paths, boosting=SMALL_BOOSTING)


def read_predictions(workflow):
    return workflow.spark.read.parquet(f"{workflow.output_dir}/predictions").select(
        *SCORE_COLUMNS
    )


def make_experiment(workflow, output_dir):
    paths = workflow.log_path, workflow.store_dir, output_dir
    return experiments.Experiment(workflow.spark, *paths, boosting=SMALL_BOOSTING)


def test_model_learns_synthetic_signal(spark, finished):
    assert spark.read.parquet(f"{finished.model_dir}/metrics").first().roc_auc > 0.85
    assert (
        spark.read.parquet(f"{finished.model_dir}/classification_report").count() == 4
    )
    assert spark.read.parquet(f"{finished.model_dir}/split_balance").count() == 2


def test_workflow_output_summary_matches_reference_sql(shop, finished):
    assert_same_rows(
        finished.account(), run_sql(modelling_sql.PREPARE_TRAIN_SCORE, shop)
    )


def test_reloaded_model_predictions_match_newly_fitted_model(finished, trained):
    assert_same_rows(
        read_predictions(finished), trained.predictions.select(*SCORE_COLUMNS)
    )


def test_holdout_labels_do_not_leak_into_predictions(
    spark, finished, trained, tmp_path
):
    cutoff = trained.predictions.first()[CUTOFF]
    truncated_lines = [
        row
        for row in generate_year_of_invoice_lines()
        if row["invoice_ts"] < cutoff or row["invoice_no"] == "C2"
    ]
    log_path = write_log(tmp_path / "log.parquet", truncated_lines)
    retrained = training.train(
        spark, log_path, finished.store_dir, str(tmp_path), boosting=SMALL_BOOSTING
    )
    assert retrained.predictions.where("purchased = 1").isEmpty()
    assert_same_rows(
        retrained.predictions.select(*SCORE_COLUMNS),
        trained.predictions.select(*SCORE_COLUMNS),
    )


def test_restart_skips_completed_stages_and_reruns_failed_stage(
    finished, folder, monkeypatch
):
    workflow = replace(finished, output_dir=folder)
    inject_failure_once(monkeypatch, PurchaseModel, "fit")
    with pytest.raises(Stopped):
        workflow.run()
    store_files = list_files(workflow.store_dir)
    with pytest.raises(FileNotFoundError, match="no model"):
        workflow.run(only="predict")

    workflow.run()
    assert list_files(workflow.store_dir) == store_files
    assert_same_rows(read_predictions(workflow), read_predictions(finished))
    output_files = list_files(folder)
    workflow.run()
    assert list_files(folder) == output_files

    replace(workflow, boosting=BoostingConfig(n_trees=1, max_depth=1)).run()
    assert list_files(workflow.store_dir) == store_files
    assert read_predictions(workflow).select(PROBABILITY).distinct().count() == 2


def test_interrupted_save_preserves_previous_model(spark, trained, folder, monkeypatch):
    model = trained.model
    model.save(spark, folder)
    inject_failure_once(monkeypatch, CommitLog, "append")
    with pytest.raises(Stopped):
        replace(model, boosting=BoostingConfig()).save(spark, folder)
    assert PurchaseModel.load(spark, folder, model.features).boosting == SMALL_BOOSTING
    with pytest.raises(ValueError, match="the model takes"):
        PurchaseModel.load(spark, folder, model.features[::-1])


def test_training_requires_two_cutoffs_and_warns_on_label_overlap(spark):
    cutoffs_df = frame(spark, "event_timestamp timestamp_ntz", [(day(0),), (day(10),)])
    with pytest.raises(ValueError, match="two cutoffs"):
        training.hold_out_cutoffs(cutoffs_df.limit(1), 1, WindowConfig())
    with pytest.warns(UserWarning, match="reach into the test period"):
        assert training.hold_out_cutoffs(cutoffs_df, 3, WindowConfig(step_days=10)) == [
            day(10)
        ]


def test_train_on_frame_leaves_gap_before_test_period(spark, finished, folder):
    labelled_df = spark.read.parquet(f"{finished.model_dir}/training_set")
    id_columns = "customer_id", CUTOFF
    store = FeatureStore.load(spark, finished.store_dir)
    result = training.train_on_frame(
        labelled_df.select(*id_columns, "purchased"),
        store,
        folder,
        day(300),
        boosting=SMALL_BOOSTING,
        ids=id_columns,
    )
    assert [time_span(split_df, CUTOFF) for split_df in result.split] == [
        (day(90), day(240)),
        (day(300), day(330)),
    ]
    assert spark.read.parquet(f"{folder}/metrics").first().roc_auc > 0.85


def test_active_customers_are_scored_at_next_midnight(spark, finished, folder):
    scored_df = scoring.predict_current(
        spark, finished.log_path, finished.model_dir, folder
    )
    active_ids = {
        row["customer_id"]
        for row in generate_year_of_invoice_lines()
        if row["invoice_ts"] >= day(276)
    }
    assert collect_sorted_tuples(scored_df, "customer_id", CUTOFF) == [
        (customer_id, day(366)) for customer_id in sorted(active_ids)
    ]
    frequent_buyer_prob, one_time_buyer_prob = (
        scored_df.where(condition).agg(avg(PROBABILITY)).first()[0]
        for condition in ("frequency >= 4", "frequency = 1")
    )
    assert frequent_buyer_prob > one_time_buyer_prob + 0.15


def test_loss_curve_ends_at_full_model_log_loss(trained, folder):
    curve = experiments.write_loss_curve(trained, folder).orderBy("round_no").collect()
    assert [row.round_no for row in curve] == [1, 2, 3, 4, 5]
    assert curve[-1].train_log_loss < curve[0].train_log_loss
    assert curve[-1].test_log_loss == pytest.approx(
        trained.predictions.agg(log_loss()).first()[0]
    )
    assert (curve[0].n_train, curve[0].n_test) == tuple(
        split_df.count() for split_df in trained.split
    )


def test_frequency_has_highest_feature_importance(spark, trained, folder):
    importances = collect_sorted_tuples(
        experiments.write_importances(spark, trained.model, folder)
    )
    assert importances[0][:2] == (1, "frequency") and len(importances) == 9
    assert sum(importance for *_, importance in importances) == pytest.approx(1)


def test_backtest_restart_reuses_completed_folds(
    spark, finished, trained, folder, monkeypatch
):
    inject_failure_once(monkeypatch, PurchaseModel, "fit", call_no=3)
    with pytest.raises(Stopped):
        make_experiment(finished, folder).backtest()
    completed_fold_files = list_files(folder)
    scored_df = make_experiment(finished, folder).backtest()
    assert completed_fold_files < list_files(folder)

    folds = collect_sorted_tuples(scored_df.select(CUTOFF, "n_train").distinct())
    assert [cutoff for cutoff, _ in folds] == [day(270), day(300), day(330)]
    assert folds[0][1] < folds[1][1] < folds[2][1] == trained.split.train.count()
    last_fold_df = scored_df.where(col("n_train") == folds[2][1])
    assert_same_rows(
        last_fold_df.select(*SCORE_COLUMNS), trained.predictions.select(*SCORE_COLUMNS)
    )
    assert spark.read.parquet(f"{folder}/metrics").where("roc_auc > 0.8").count() == 3


def test_tuning_saves_depth_with_lowest_validation_loss(
    spark, finished, trained, folder
):
    scored_df = make_experiment(finished, folder).tune_depth([1, 3])
    assert collect_sorted_tuples(scored_df.select(CUTOFF).distinct()) == [(day(300),)]
    loss_by_depth_df = scored_df.groupBy("valid_log_loss", "max_depth", "is_best").agg(
        log_loss()
    )
    (best_loss, best_depth, is_best, recomputed_loss), (*_, is_other_best, _) = (
        collect_sorted_tuples(loss_by_depth_df)
    )
    assert is_best and not is_other_best and best_loss == pytest.approx(recomputed_loss)
    assert (
        PurchaseModel.load(spark, folder, trained.model.features).boosting.max_depth
        == best_depth
    )


def test_cli_materializes_serves_and_retrieves_features(spark, finished, folder):
    store_dir = f"{folder}/store"
    training_set_path = f"{finished.model_dir}/training_set"
    spark.read.parquet(training_set_path).select("customer_id", CUTOFF).write.parquet(
        f"{folder}/frame"
    )
    for command in (
        f"materialize --log {finished.log_path} --store {store_dir} --start 2023-01-01",
        f"refresh --store {store_dir} --output {folder}/serving",
        f"retrieve --frame {folder}/frame --store {store_dir} --output {folder}",
        f"lookup --keys {folder}/frame --store {store_dir} --serving {folder}/serving --output {store_dir}",
    ):
        main(command.split())
    retrieved_df = spark.read.parquet(f"{folder}/features")
    assert_same_rows(
        retrieved_df, spark.read.parquet(training_set_path).drop("purchased")
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{store_dir}/features").select("rfm_status").distinct()
    ) == [("found",)]


def test_model_is_independent_of_parallelism(spark):
    feature_columns = [sin(col("id") * n).alias(f"x{n}") for n in (1, 2, 3)]
    df = spark.range(40_000).select("id", *feature_columns)
    df = df.withColumn("purchased", expr("CAST(x1 * x2 > x3 / 2 AS LONG)"))
    spark_conf = spark.sparkContext._jsc.sc().conf()

    def fit_and_score(parallelism):
        spark_conf.set("spark.default.parallelism", str(parallelism))
        try:
            assert spark.sparkContext.defaultParallelism == parallelism
            model = PurchaseModel.fit(
                df.repartition(parallelism), ["x1", "x2"], SMALL_BOOSTING, ["id"]
            )
        finally:
            spark_conf.remove("spark.default.parallelism")
        return model.score(df).select("id", PROBABILITY)

    assert_same_rows(fit_and_score(2), fit_and_score(5))


def test_scoring_enforces_training_feature_window(spark, finished, folder):
    workflow_30d = replace(
        finished, output_dir=folder, windows=WindowConfig(window_days=30)
    )
    workflow_30d.run()
    scored_df = scoring.predict_current(
        spark, workflow_30d.log_path, workflow_30d.model_dir, folder
    )
    active_ids = {
        row["customer_id"]
        for row in generate_year_of_invoice_lines()
        if row["invoice_ts"] >= day(336)
    }
    assert collect_sorted_tuples(scored_df, "customer_id") == [
        (customer_id,) for customer_id in sorted(active_ids)
    ]
    with pytest.raises(ValueError, match="was computed with"):
        scoring.predict(spark, finished.store_dir, workflow_30d.model_dir, folder)


def test_labels_align_with_store_cutoffs_when_log_is_extended(
    spark, finished, tmp_path
):
    extended_lines = [
        *generate_year_of_invoice_lines(),
        line(1, "older", day(-7)),
        line(1, "newer", day(500)),
    ]
    lines_df = ingest.read_log(
        spark, write_log(tmp_path / "log.parquet", extended_lines)
    )
    store = FeatureStore.load(spark, finished.store_dir)
    training_df = training.write_training_set(lines_df, store, str(tmp_path))
    assert_same_rows(
        training_df, spark.read.parquet(f"{finished.model_dir}/training_set")
    )


def test_backtest_metrics_use_unmodified_features(spark, medium_dir, tmp_path):
    dataset = Dataset(spark, medium_dir)
    examples_path = f"{tmp_path}/examples.parquet"
    (tmp_path / "tree_nodes.parquet").symlink_to(dataset.path("tree_nodes"))
    modelling.training_set(spark, medium_dir).write.parquet(examples_path)
    model = scoring.load_tree_table(dataset.table("tree_nodes"), dataset.customer_store)
    metrics_df = experiments.write_backtest_metrics(
        model, spark.read.parquet(examples_path), str(tmp_path)
    )
    assert_same_rows(metrics_df, run_sql(modelling_sql.BACKTEST_METRICS, tmp_path))
    label_stat_columns = CUTOFF, "n_rows", "purchase_rate"
    backtest_df = modelling.saved_model_backtest(spark, medium_dir)
    assert_same_rows(
        backtest_df.select(*label_stat_columns), metrics_df.select(*label_stat_columns)
    )
