"""As-of joins that match each row to the latest snapshot or next event at its timestamp."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, max_by, struct

from cutline.functions.numbers import ColumnOrName, as_column
from cutline.functions.time import epoch_micros
from cutline.operators.running import RunningAggregate
from cutline.operators.timeline import (
    TIMELINE_TS,
    add_timeline_aggregates,
    union_by_name,
)


@dataclass(frozen=True)
class AsOfSource:
    """The right side of an as-of join.

    A row can be matched at or after its ``visible_from`` time. The join selects the entity's
    visible row with the highest ``rank_by`` values. Separating visibility from ranking lets a
    late-published snapshot become visible without replacing a newer one. If ``rows`` is expensive
    to compute, set ``spread_like`` to a cheaper DataFrame to use for hot key detection.
    """

    rows: DataFrame
    visible_from: ColumnOrName
    rank_by: Sequence[str]
    values: Sequence[str] = ()
    spread_like: DataFrame | None = None

    def during(self, start: Column, end: Column, keys: Sequence[str]) -> Self:
        """Prune the source while preserving all matches for timestamps in ``[start, end]``.

        Rows already visible at ``start`` are reduced to one per entity before the shuffle.
        """
        effective_from = greatest(self.visible_from, start).alias("_since")
        visible_df = self.rows.where(as_column(self.visible_from) <= end)
        visible_df = visible_df.select(
            *keys, effective_from, *self.rank_by, *self.values
        )
        changes_df = self.rows.where(as_column(self.visible_from).between(start, end))
        return replace(
            self,
            rows=get_latest_rows(visible_df, [*keys, "_since"], self.rank_by),
            visible_from="_since",
            spread_like=changes_df.select(*keys, effective_from),
        )


def asof_join(
    left_df: DataFrame,
    sources: Mapping[str, AsOfSource],
    keys: Sequence[str],
    time_col: str,
    *,
    split_hot_keys: bool = True,
) -> DataFrame:
    """Add one struct column per source with the matched row's ``rank_by`` and ``values`` columns.

    All fields come from the same row, so nulls are never filled from an older snapshot. The struct
    is null if there is no match. Each left row appears exactly once, and all sources share one
    shuffle.
    """
    timeline_dfs, distribution_dfs = [], []
    for name, source in sources.items():
        timeline_ts = (epoch_micros(source.visible_from) - 1).alias(TIMELINE_TS)
        match = struct(*source.rank_by, *source.values).alias(name)
        timeline_dfs.append(source.rows.select(*keys, timeline_ts, match))
        distribution_dfs.append(
            (source.spread_like or source.rows).select(*keys, timeline_ts)
        )
    return add_timeline_aggregates(
        left_df,
        union_by_name(timeline_dfs),
        keys,
        time_col,
        {name: RunningAggregate("max") for name in sources},
        spread_like=union_by_name(distribution_dfs),
        split_hot_keys=split_hot_keys,
    )


def add_next_event_time(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the time of the entity's first event at or after ``time_col``."""
    event_times_df = events_df.select(*keys, col(event_time).alias(name))
    return add_timeline_aggregates(
        df,
        event_times_df.distinct().withColumn(TIMELINE_TS, epoch_micros(name)),
        keys,
        time_col,
        {name: RunningAggregate("min", following=True)},
        spread_like=event_times_df.withColumn(TIMELINE_TS, epoch_micros(name)),
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``rank_by`` values.

    The ``rank_by`` columns must be non-null. Partial aggregation runs before the shuffle, so
    duplicates and hot keys add no extra cost.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(rank_by) == 1:
        # Aggregating each column separately keeps the buffers flat, allowing hash aggregation.
        latest_values = [max_by(name, rank_by[0]).alias(name) for name in value_cols]
        return df.groupBy(*keys).agg(*latest_values).select(*df.columns)
    row_struct = struct(*rank_by, *[name for name in value_cols if name not in rank_by])
    latest_df = df.groupBy(*keys).agg(F.max(row_struct).alias("_newest"))
    return latest_df.select(*keys, "_newest.*").select(*df.columns)
