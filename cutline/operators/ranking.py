"""Exact order statistics and rank comparisons within groups of any size.

Rows are first counted per distinct value, which collapses ties before the shuffle. Cumulative
counts are then computed over range slices, so no task has to sort an entire group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, isnotnull, try_divide, when

from cutline.functions.numbers import null_to_zero
from cutline.operators.running import RunningAggregate, compute_running_aggregates
from cutline.operators.slices import Slices


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], Sequence[Column]],
    name: str,
) -> DataFrame:
    """Return each group's non-null values at the given ascending ranks in array column ``name``.

    ``ranks_fn`` maps the number of values in a group to the 1-based ranks to select.
    """
    non_null_df = df.where(isnotnull(value_col))
    value_count = col("count")
    counts_df = (
        non_null_df.groupBy(*group_cols, value_col)
        .count()
        .withColumns({"below": value_count, "above": value_count})
    )
    counts_df = compute_running_aggregates(
        counts_df,
        Slices.plan(non_null_df, group_cols, [value_col]),
        {
            "below": RunningAggregate("sum"),
            "above": RunningAggregate("sum", following=True),
        },
    )
    running_count = null_to_zero("below") + value_count
    rank_values = [
        F.min(when(running_count >= rank, col(value_col)))
        for rank in ranks_fn(running_count + null_to_zero("above"))
    ]
    return counts_df.groupBy(*group_cols).agg(array(*rank_values).alias(name))


def count_classes(
    df: DataFrame, group_cols: Sequence[str | Column], label_col: str
) -> DataFrame:
    """Count the rows labelled 1 (``n_positive``) and 0 (``n_negative``) in each group."""
    return df.groupBy(*group_cols).agg(
        count_if(col(label_col) == 1).alias("n_positive"),
        count_if(col(label_col) == 0).alias("n_negative"),
    )


def compute_auc_from_counts(counts_df: DataFrame, slices: Slices) -> DataFrame:
    """Compute each group's ``roc_auc`` from its class counts per distinct score."""
    counts_df = counts_df.withColumn("beaten", col("n_negative"))
    counts_df = compute_running_aggregates(
        counts_df, slices, {"beaten": RunningAggregate("sum")}
    )
    u_statistic = F.sum(
        col("n_positive") * (null_to_zero("beaten") + col("n_negative") / 2)
    )
    n_positive = F.sum("n_positive")
    n_negative = F.sum("n_negative")
    return counts_df.groupBy(*slices.keys).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(u_statistic, n_positive.cast("double") * n_negative).alias(
            "roc_auc"
        ),
    )


def roc_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute exact ROC AUC per group: the fraction of correctly ranked positive-negative pairs.

    Ties count as 0.5. ``roc_auc`` is null when a class is absent. Pairs are never materialized.
    """
    counts_df = count_classes(df, [*group_cols, score_col], label_col)
    return compute_auc_from_counts(counts_df, Slices.plan(df, group_cols, [score_col]))
