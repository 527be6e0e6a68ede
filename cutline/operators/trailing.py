"""Trailing-window aggregates as of each row's timestamp, computed in linear time.

A sliding frame re-aggregates the whole window for every row, and subtracting cumulative sums lets
one huge or infinite value corrupt all later windows. Instead, time is split into blocks of the
window length, so each window is a prefix of its own block plus a suffix of the previous one. Every
event is added to the timeline twice: when it *enters* the window and, one block later, when it
*leaves*. A row's result is the sum of the preceding entering values and the following leaving
values within its block. No subtraction is needed (van Herk, 1992).
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from cutline.functions.numbers import ColumnOrName, null_to_zero
from cutline.functions.time import MICROS_PER_DAY, epoch_micros, period_index
from cutline.operators.entities import compute_per_entity
from cutline.operators.running import RunningAggregate
from cutline.operators.timeline import (
    TIMELINE_TS,
    add_timeline_aggregates,
    union_by_name,
)

FIRST_EVENT = "first_event_ts"
LAST_EVENT = "last_event_ts"


@dataclass(frozen=True)
class TrailingSum:
    """The sum of ``value`` over a trailing window of ``days``."""

    value: ColumnOrName
    days: int


@dataclass(frozen=True)
class TrailingDistinct:
    """The count of distinct non-null values of ``item`` over a trailing window of ``days``."""

    item: str
    days: int


def trailing_aggregates(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time: str,
    measures: Mapping[str, TrailingSum | TrailingDistinct],
) -> DataFrame:
    """Add each measure over the entity's events in ``[time_col - days, time_col)``, or 0 if empty.

    Also adds ``first_event_ts`` and ``last_event_ts``, the entity's earliest and latest event
    timestamps strictly before the row, with unbounded lookback.
    """
    events = events.withColumn(TIMELINE_TS, epoch_micros(event_time))
    sums = {
        name: spec for name, spec in measures.items() if isinstance(spec, TrailingSum)
    }
    n_events = events.count()
    build_sum_entries = partial(
        _sum_entries, keys=keys, event_time=event_time, sums=sums
    )
    entry_dfs = [
        compute_per_entity(events, [*keys, TIMELINE_TS], build_sum_entries, n_events)
    ]
    aggregates = {
        FIRST_EVENT: RunningAggregate("min"),
        LAST_EVENT: RunningAggregate("max"),
    }
    block_cols, result_cols = {}, {}
    for name, spec in measures.items():
        if isinstance(spec, TrailingDistinct):
            build_distinct_entries = partial(
                _distinct_entries, keys=keys, name=name, spec=spec
            )
            non_null_df = events.where(isnotnull(spec.item))
            entry_dfs.append(
                compute_per_entity(
                    non_null_df, [*keys, spec.item], build_distinct_entries, n_events
                )
            )
        block_col = f"_block_{spec.days}"
        block_cols[block_col] = period_index(TIMELINE_TS, spec.days)
        aggregates[_entering_column(name)] = RunningAggregate("sum", within=block_col)
        aggregates[_leaving_column(name)] = RunningAggregate(
            "sum", following=True, within=block_col
        )
        result_cols[name] = null_to_zero(_entering_column(name)) + null_to_zero(
            _leaving_column(name)
        )

    aggregated_df = add_timeline_aggregates(
        df,
        union_by_name(entry_dfs),
        keys,
        time_col,
        aggregates,
        segments=block_cols,
        spread_like=_build_sampling_proxy(
            events, keys, {spec.days for spec in measures.values()}
        ),
    )
    return aggregated_df.withColumns(result_cols).drop(
        *map(_entering_column, measures), *map(_leaving_column, measures)
    )


def _entering_column(name: str) -> str:
    return f"_entering_{name}"


def _leaving_column(name: str) -> str:
    return f"_leaving_{name}"


def _window_offsets(window_lengths: Collection[int]) -> Column:
    """Return the offsets in microseconds at which an event enters (0) and leaves each window."""
    return array(*[lit(days * MICROS_PER_DAY) for days in (0, *window_lengths)])


def _build_sampling_proxy(
    events: DataFrame, keys: Sequence[str], window_lengths: Collection[int]
) -> DataFrame:
    """Explode events by window offset to approximate the entry distribution without a shuffle."""
    exploded_df = events.select(
        *keys, TIMELINE_TS, explode(_window_offsets(window_lengths)).alias("_shift")
    )
    return exploded_df.select(
        *keys, (col(TIMELINE_TS) + col("_shift")).alias(TIMELINE_TS)
    )


def _sum_entries(
    events: DataFrame,
    keys: Sequence[str],
    event_time: str,
    sums: Mapping[str, TrailingSum],
) -> DataFrame:
    """For each entity and timestamp, emit one entering row and one leaving row per window length."""
    totals_df = events.groupBy(*keys, TIMELINE_TS).agg(
        F.max(event_time).alias(LAST_EVENT),
        *[F.sum(spec.value).alias(name) for name, spec in sums.items()],
    )
    offset = col("_shift")
    event_ts = when(offset == 0, col(LAST_EVENT))
    value_cols = [event_ts.alias(FIRST_EVENT), event_ts.alias(LAST_EVENT)]
    for name, spec in sums.items():
        value_cols.append(when(offset == 0, col(name)).alias(_entering_column(name)))
        is_leaving = offset == spec.days * MICROS_PER_DAY
        value_cols.append(when(is_leaving, col(name)).alias(_leaving_column(name)))
    window_lengths = {spec.days for spec in sums.values()}
    exploded_df = totals_df.withColumn(
        "_shift", explode(_window_offsets(window_lengths))
    )
    return exploded_df.select(
        *keys, (col(TIMELINE_TS) + offset).alias(TIMELINE_TS), *value_cols
    )


def _distinct_entries(
    events: DataFrame, keys: Sequence[str], name: str, spec: TrailingDistinct
) -> DataFrame:
    """Emit entries for each item's first event in a block and the expiry of its last prior-block event.

    The entering row is delayed until that expiry if needed, so an item is never double-counted.
    """
    is_entering = col("_shift") == 0
    shifted_ts = col(TIMELINE_TS) + col("_shift")
    item_blocks_df = (
        events.withColumn("_shift", explode(_window_offsets([spec.days])))
        .groupBy(*keys, spec.item, period_index(shifted_ts, spec.days))
        .agg(
            F.min(when(is_entering, shifted_ts)).alias("_enters"),
            F.max(when(~is_entering, shifted_ts)).alias("_leaves"),
        )
    )

    def build_entry(ts: Column, entering: int, leaving: int) -> Column:
        counts = lit(entering).alias(_entering_column(name)), lit(leaving).alias(
            _leaving_column(name)
        )
        return struct(ts.alias(TIMELINE_TS), *counts)

    entering_ts = when(isnotnull("_enters"), greatest("_enters", "_leaves"))
    entries = array(build_entry(entering_ts, 1, 0), build_entry(col("_leaves"), 0, 1))
    return item_blocks_df.select(*keys, inline(entries))
