"""Compute features for many small entities, where partial aggregation is ineffective."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from cutline.operators.reshape import union_by_name
from cutline.operators.slices import GROUP, SLICE, Slices


def compute_per_entity(
    df: DataFrame,
    entity_keys: Sequence[str],
    feature_fn: Callable[[DataFrame], DataFrame],
    n_rows: int | None = None,
) -> DataFrame:
    """Apply ``feature_fn`` to ``df``. Each entity's result must depend only on its own rows.

    Rows are first repartitioned by entity into bounded-size partitions, so grouping by the entity
    keys and additional columns needs no further shuffle. Hot keys too large for one task stay
    distributed and rely on Spark's partial aggregation. Pass ``n_rows`` to skip counting the rows.
    """
    slices = Slices.plan(df, entity_keys, entity_keys, n_rows=n_rows)
    if slices.borders is None:
        return feature_fn(slices.gather(df, entity_keys))
    tagged_df = slices.assign(df)
    is_hot_key = isnotnull(GROUP)
    hot_df, regular_df = (
        tagged_df.where(condition).drop(GROUP, SLICE)
        for condition in (is_hot_key, ~is_hot_key)
    )
    return union_by_name(
        [feature_fn(slices.gather(regular_df, entity_keys)), feature_fn(hot_df)]
    )
