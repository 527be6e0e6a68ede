"""Helpers to union and unpivot DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    name: str = "feature",
) -> DataFrame:
    """Unpivot numeric columns to long format: ``id_cols``, the column name and its ``value``."""
    numeric_df = df.select(
        *id_cols, *[col(col_name).cast("double") for col_name in value_cols]
    )
    return numeric_df.unpivot(list(id_cols), list(value_cols), name, "value")
