"""Test that approximate results stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, count, floor, greatest, lit, log2, rand, randn

from cutline.functions.sketches import distinct_estimate, distinct_sketch
from cutline.model.metrics import approximate_auc
from cutline.operators.ranking import roc_auc
from cutline.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    monitoring,
)
from cutline.queries.common_sql import deduplicate_view
from cutline.queries.monitoring_sql import FEATURE_VALUES
from tests.compare import run_sql, collect_sorted_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def join_exact_results(estimates, sql, data_dir):
    """Join estimates to the exact SQL results on all shared columns, which must match exactly."""
    estimates = estimates.toArrow().to_pandas()
    exact = run_sql(sql, data_dir).to_pandas()
    joined_pdf = estimates.merge(exact)
    assert len(joined_pdf) == len(estimates) == len(exact) > 0
    return joined_pdf


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.approx_product_buyers, features_sql.EXACT_PRODUCT_BUYERS),
        (features.approx_unique_products, features_sql.EXACT_CUSTOMER_VARIETY),
        (features.approx_active_customers, features_sql.EXACT_ACTIVE_CUSTOMERS),
    ],
    ids=["buyers", "variety", "active"],
)
def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir, query, sql):
    joined_pdf = join_exact_results(query(spark, data_dir), sql, data_dir)
    for column in joined_pdf.filter(regex="^approx_"):
        exact = joined_pdf[column.removeprefix("approx_")]
        error = (joined_pdf[column] - exact).abs()
        assert (error <= (0.05 * exact).clip(lower=1)).mean() >= 0.99
        assert (error <= (0.15 * exact).clip(lower=3)).all()
        assert ((joined_pdf[column] == 0) == (exact == 0)).all()


def test_large_distinct_counts_are_independent_of_order_and_duplicates(spark):
    def estimate_distinct_counts(n_copies, n_partitions):
        items_df = spark.range(0, 200_000 * n_copies, 1, n_partitions).select(
            (col("id") % 200_000).alias("item")
        )
        log2_buckets = items_df.groupBy(floor(log2(col("item") + 1)))
        estimate = distinct_estimate(distinct_sketch("item"))
        return collect_sorted_tuples(log2_buckets.agg(estimate, count("*") / n_copies))

    baseline = estimate_distinct_counts(1, 1)
    assert baseline == estimate_distinct_counts(3, 7)
    assert all(abs(estimate - exact) <= 0.05 * exact for _, estimate, exact in baseline)


def test_approx_auc_per_run_is_within_error_bounds(spark, data_dir):
    estimates_df = evaluation.approx_roc_auc(spark, data_dir)
    joined_pdf = join_exact_results(
        estimates_df, evaluation_sql.ROC_AUC_PER_RUN, data_dir
    )
    assert joined_pdf.approx_auc.isna().equals(joined_pdf.roc_auc.isna())
    assert (joined_pdf.approx_auc - joined_pdf.roc_auc).abs().max() <= 0.005


def test_approx_auc_handles_narrow_score_range(spark):
    label = (rand(1) < 0.1).cast("long")
    scores_df = spark.range(150_000).select(
        (col("id") % 2).alias("run"), label.alias("purchased")
    )
    raw_score = greatest(randn(2) + col("purchased"), lit(0.0))
    scores_df = scores_df.withColumn("purchase_probability", 0.3 + 1e-9 * raw_score)
    exact = collect_sorted_tuples(
        roc_auc(scores_df, ["run"], "purchase_probability", "purchased")
    )
    estimates = collect_sorted_tuples(approximate_auc(scores_df, ["run"]))
    assert estimates == [pytest.approx(row, abs=0.005) for row in exact]


def test_approx_percentiles_are_within_rank_error_bounds(spark, data_dir):
    finite_pdf = run_sql(
        f"SELECT * FROM ({FEATURE_VALUES}) WHERE isfinite(v)", data_dir
    ).to_pandas()
    values_by_group = finite_pdf.groupby(["feature", "event_timestamp"]).v.apply(sorted)
    estimates = monitoring.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * len(values_by_group)
    for feature, ts, pct, n_values, value in estimates:
        sorted_values = values_by_group[feature, ts]
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        tolerance = 0.01 * n_values + 1
        assert n_values == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= n_values * pct / 100 <= max_rank + tolerance


def test_approx_rfm_scores_are_within_rank_error_bounds(spark, data_dir):
    snapshots_sql = f"SELECT *, -recency_days AS recentness FROM {deduplicate_view('rfm_snapshots')}"
    joined_pdf = join_exact_results(
        features.approx_rfm_scores(spark, data_dir), snapshots_sql, data_dir
    )
    metric_by_score = {
        "r_score": "recentness",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    for score_col, metric_col in metric_by_score.items():
        assert joined_pdf[score_col].isna().equals(joined_pdf[metric_col].isna())
        for _, snapshot in (
            joined_pdf.dropna(subset=metric_col)
            .sort_values(metric_col)
            .groupby("event_timestamp")
        ):
            assert snapshot[score_col].is_monotonic_increasing
            tolerance = 0.01 + 1 / len(snapshot)
            for score, pct_rank in zip(
                snapshot[score_col], snapshot[metric_col].rank(method="max", pct=True)
            ):
                assert (
                    math.ceil(5 * (pct_rank - tolerance))
                    <= score
                    <= math.ceil(5 * (pct_rank + tolerance))
                )
