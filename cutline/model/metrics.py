"""Evaluation metrics for labelled scores. Every report is grouped by the ``by`` columns.

Inputs hold ``purchase_probability`` and ``purchased``, as returned by ``filter_labelled_scores``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from cutline.features.labels import LABEL
from cutline.functions.numbers import null_to_zero, integer_divide, safe_divide
from cutline.model.matrix import PROBABILITY, predicted_class
from cutline.operators.ranking import compute_auc_from_counts, count_classes, roc_auc
from cutline.operators.running import add_row_number
from cutline.operators.slices import Slices
from cutline.session import broadcast_if_small

MIN_LIKELIHOOD = 1e-15
CLASS_NAMES = ("No Purchase", "Purchased")
AUC_GRID_POINTS = 500
AUC_SKETCH_ACCURACY = 2000


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose probability is in [0, 1], which excludes null and NaN."""
    return scores.where(col(PROBABILITY).between(0.0, 1.0))


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep valid scores that have a 0/1 label."""
    return filter_valid_scores(scores).where(col(LABEL).isin(0, 1))


def log_loss(probability_col: str = PROBABILITY) -> Column:
    """Return the mean negative log likelihood, clipping likelihoods to avoid log(0)."""
    p = col(probability_col)
    likelihood = when(col(LABEL) == 1, p).otherwise(1 - p)
    return avg(-log(greatest(likelihood, lit(MIN_LIKELIHOOD))))


def accuracy() -> Column:
    """Return the fraction of rows whose predicted class matches the label."""
    return avg((predicted_class() == col(LABEL)).cast("int"))


def holdout_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row count, purchase rate, accuracy, positive-class F1 and log loss."""
    return scores.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        avg(LABEL).alias("purchase_rate"),
        accuracy().alias("accuracy"),
        _precision_recall_f1(*_confusion_counts())["f1_score"].alias("f1_score"),
        log_loss().alias("log_loss"),
    )


def evaluate(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``holdout_metrics`` and the exact ROC AUC."""
    auc_df = roc_auc(scores, by, PROBABILITY, LABEL).select(*by, "roc_auc")
    return holdout_metrics(scores, by).join(auc_df, list(by))


def classification_report(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report per-class precision, recall, F1 and support, with macro and weighted averages."""
    tp, fp, fn = map(col, ("tp", "fp", "fn"))
    n_rows = col("n_rows")
    neg_metrics = _precision_recall_f1(n_rows - tp - fp - fn, fn, fp)
    pos_metrics = _precision_recall_f1(tp, fp, fn)

    def build_row(name: str, pos_weight: Column | float, support: Column) -> Column:
        weighted_metrics = [
            (
                neg_metrics[metric] * (1 - pos_weight)
                + pos_metrics[metric] * pos_weight
            ).alias(metric)
            for metric in pos_metrics
        ]
        return struct(
            lit(name).alias("class_name"), *weighted_metrics, support.alias("support")
        )

    report_rows = array(
        build_row(CLASS_NAMES[0], 0.0, n_rows - tp - fn),
        build_row(CLASS_NAMES[1], 1.0, tp + fn),
        build_row("macro avg", 0.5, n_rows),
        build_row("weighted avg", safe_divide(tp + fn, n_rows), n_rows),
    )
    count_cols = [
        count.alias(name)
        for name, count in zip(("tp", "fp", "fn"), _confusion_counts())
    ]
    counts = scores.groupBy(*by).agg(
        *count_cols, F.count("*").alias("n_rows"), accuracy().alias("accuracy")
    )
    return counts.select(*by, inline(report_rows), "accuracy")


def threshold_sweep(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics at every whole-percent threshold from 0 to 100.

    Each row is counted once, in the bucket of the lowest threshold that it does not exceed.
    """
    p = col(PROBABILITY)
    # Rounding error can put 100 * p on either side of an integer, so compare p to the threshold.
    nearest_pct = floor(p * 100 + 0.5)
    bucket = (nearest_pct + (p > nearest_pct / 100).cast("long")).alias("pct")
    bucket_entry = struct("pct", struct("n_positive", "n_negative"))
    thresholds_df = (
        count_classes(scores, [*by, bucket], LABEL)
        .groupBy(*by)
        .agg(
            map_from_entries(collect_list(bucket_entry)).alias("steps"),
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
        )
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100).cast("long"))))
    )
    counts = try_element_at("steps", col("threshold_pct"))
    window = Window.partitionBy(*by).orderBy("threshold_pct")
    fn, tn = (
        F.sum(null_to_zero(counts[name])).over(window)
        for name in ("n_positive", "n_negative")
    )
    confusion = thresholds_df.withColumns({"fn": fn, "tn": tn}).select(
        *by,
        "threshold_pct",
        (col("n_positive") - col("fn")).alias("tp"),
        (col("n_negative") - col("tn")).alias("fp"),
        "fn",
        "tn",
    )
    return confusion.withColumns(_precision_recall_f1(col("tp"), col("fp"), col("fn")))


def calibration_table(
    scores: DataFrame, by: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Compute predicted and observed purchase rates and the Brier score per equal-width band."""
    p = col(PROBABILITY)
    band = least(floor(p * n_bands), lit(n_bands - 1)).alias("band")
    return scores.groupBy(*by, band).agg(
        F.count("*").alias("n_rows"),
        avg(p).alias("mean_probability"),
        avg(LABEL).alias("purchase_rate"),
        avg((p - col(LABEL)) ** 2).alias("brier_score"),
    )


def decile_lift(scores: DataFrame, by: Sequence[str], tie_break: str) -> DataFrame:
    """Compute lift and cumulative gain per score decile, highest scores first."""
    df = scores.select(*by, tie_break, LABEL, (-col(PROBABILITY)).alias("descending"))
    ranked = add_row_number(
        df, Slices.plan(df, by, ["descending", tie_break]), "position"
    )
    totals = scores.groupBy(*by).agg(
        F.count("*").alias("size"), F.sum(LABEL).alias("buyers")
    )
    decile = (integer_divide(10 * (col("position") - 1), col("size")) + 1).alias(
        "decile"
    )
    deciles = (
        ranked.join(broadcast_if_small(totals), list(by))
        .groupBy(*by, "size", "buyers", decile)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(LABEL).alias("n_purchased"),
            (-F.max("descending")).alias("min_probability"),
        )
    )
    cumulative_positives = F.sum("n_purchased").over(
        Window.partitionBy(*by).orderBy("decile")
    )
    return deciles.withColumns(
        {
            "lift": try_divide(
                safe_divide("n_purchased", "n_rows"), safe_divide("buyers", "size")
            ),
            "cumulative_gain": try_divide(cumulative_positives, "buyers"),
        }
    ).drop("size", "buyers")


def approximate_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.005, using one quantile sketch per class instead of a sort.

    Each class is represented by evenly spaced quantiles. Unlike fixed bins, these adapt to the
    score distribution, so the error is bounded by the combined rank error of the two grids.
    """
    midpoints = [(i + 0.5) / AUC_GRID_POINTS for i in range(AUC_GRID_POINTS)]
    percentiles = expr(f"array{tuple(midpoints)}").cast("array<double>")
    scores_by_class = [when(col(LABEL) == label, col(PROBABILITY)) for label in (0, 1)]
    grids = [
        percentile_approx(p, percentiles, AUC_SKETCH_ACCURACY) for p in scores_by_class
    ]
    keys = [*by, "positives", "negatives"]
    quantiles_df = (
        scores.groupBy(*by)
        .agg(
            count_if(col(LABEL) == 1).alias("positives"),
            count_if(col(LABEL) == 0).alias("negatives"),
            array(*grids).alias("grids"),
        )
        .select(*keys, posexplode("grids").alias(LABEL, "grid"))
        .select(*keys, LABEL, explode("grid").alias(PROBABILITY))
    )
    counts = count_classes(quantiles_df, [*keys, PROBABILITY], LABEL)
    auc_df = compute_auc_from_counts(counts, Slices(keys, [PROBABILITY]))
    return auc_df.select(*keys, "roc_auc").toDF(
        *by, "n_positive", "n_negative", "approx_auc"
    )


def _confusion_counts() -> tuple[Column, Column, Column]:
    """Return aggregate expressions for true positives, false positives and false negatives."""
    pred = predicted_class() == 1
    actual = col(LABEL) == 1
    return count_if(pred & actual), count_if(pred & ~actual), count_if(~pred & actual)


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": safe_divide(tp, tp + fp),
        "recall_score": safe_divide(tp, tp + fn),
        "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
