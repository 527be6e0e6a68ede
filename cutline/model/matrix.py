"""Model-agnostic helpers for the inputs and outputs of purchase models."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    size,
)

from cutline.config import DECISION_THRESHOLD
from cutline.features.labels import LABEL
from cutline.features.on_demand import is_valid_request
from cutline.functions.time import timestamp_ntz_lit
from cutline.operators.cutoffs import CUTOFF
from cutline.operators.reshape import union_by_name

PROBABILITY = "purchase_probability"
PREDICTED = "purchase_predicted"


class TrainTestSplit(NamedTuple):
    """A time-based split into a training set and a later test set."""

    train: DataFrame
    test: DataFrame

    def tagged(self) -> DataFrame:
        """Union both sets, tagging each row with its ``split_name``."""
        splits = self._asdict().items()
        return union_by_name(
            [df.withColumn("split_name", lit(name)) for name, df in splits]
        )


def filter_labelled_requests(entity_df: DataFrame) -> DataFrame:
    """Keep entity rows that have a customer, a timestamp and a 0/1 label."""
    return entity_df.where(is_valid_request() & col(LABEL).isin(0, 1))


def fill_missing(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace null and NaN feature values with 0, as the models expect."""
    return df.fillna(0, list(features))


def feature_matrix(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select ``id_cols``, then the zero-filled features as doubles in the given order."""
    return fill_missing(df, features).select(
        *id_cols, *[col(f).cast("double") for f in features]
    )


def predicted_class(probability_col: str = PROBABILITY) -> Column:
    """Return 1 where the probability is strictly above the decision threshold, else 0."""
    return (col(probability_col) > DECISION_THRESHOLD).cast("long")


def latest_cutoffs(df: DataFrame, limit: int) -> list[datetime]:
    """Return up to ``limit`` of the latest distinct cutoffs in ``df``, in ascending order."""
    latest = df.select(CUTOFF).dropna().distinct().orderBy(desc(CUTOFF)).take(limit)
    return sorted(cutoff for (cutoff,) in latest)


def split_at(df: DataFrame, cutoff: datetime | None) -> TrainTestSplit:
    """Split into training rows before ``cutoff`` and test rows at it. Later rows are dropped."""
    time = col(CUTOFF)
    return TrainTestSplit(
        df.where(time < timestamp_ntz_lit(cutoff)),
        df.where(time == timestamp_ntz_lit(cutoff)),
    )


def spine_totals() -> list[Column]:
    """Return aggregate expressions for a spine's row count and distinct cutoff count."""
    n_cutoffs = size(collect_set(CUTOFF)).cast("long")
    return [count("*").alias("n_rows"), n_cutoffs.alias("n_cutoffs")]


def split_balance(split: TrainTestSplit) -> DataFrame:
    """Summarize the size, time range and purchase rate of each non-empty split."""
    grouped = split.tagged().groupBy("split_name")
    return grouped.agg(
        count("*").alias("n_rows"),
        count_distinct(CUTOFF).alias("n_cutoffs"),
        count_distinct("customer_id").alias("n_customers"),
        F.min(CUTOFF).alias("first_cutoff"),
        F.max(CUTOFF).alias("last_cutoff"),
        avg(LABEL).alias("purchase_rate"),
    )
