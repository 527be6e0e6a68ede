"""Running aggregates over ordered groups of any size.

A Spark window sorts each group in one task, which becomes a straggler when the data is skewed
towards one customer, product or model version. This module splits such groups into consecutive
slices, applies the window to each slice independently, and merges in carryover values from a small
table of slice totals. Results are exact for any slice boundaries; they only affect task balance.
Without hot groups, the plan is a plain window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from cutline.operators.reshape import union_by_name
from cutline.operators.slices import GROUP, SLICE, Slices


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows before the current one, or after it if ``following``.

    ``within`` names an additional partition column that must be non-decreasing in the sort order.
    Nulls are ignored, and the aggregate is null if there are no non-null values.
    """

    kind: Literal["sum", "min", "max"]
    following: bool = False
    within: str | None = None

    def aggregate(self, name: str) -> Column:
        """Return the aggregate expression for column ``name``."""
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](name)

    def merge(self, left: Column, right: Column) -> Column:
        """Combine two partial aggregates, either of which may be null."""
        if self.kind == "sum":
            return coalesce(left + right, left, right)
        return least(left, right) if self.kind == "min" else greatest(left, right)

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec, reversed for ``following`` because a shrinking frame is quadratic."""
        direction = desc if self.following else asc
        partition_cols = [*keys, *([self.within] if self.within else [])]
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, order))

    @property
    def segment(self) -> Column:
        """The segment key: the ``within`` column, or a constant if it is not set."""
        return col(self.within) if self.within else lit(0)


def compute_running_aggregates(
    df: DataFrame,
    slices: Slices,
    aggregates: Mapping[str, RunningAggregate],
    contributing_df: DataFrame | None = None,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate, excluding the current row.

    ``df`` is shuffled once, regardless of the number of aggregates. If only some rows have values,
    pass them as ``contributing_df`` to skip the others when computing slice totals.
    """
    if slices.borders is None:
        return _apply_window_aggregates(df, slices.keys, slices, aggregates)

    partial_df = _apply_window_aggregates(
        slices.assign(df), [*slices.keys, SLICE], slices, aggregates
    )
    carryover_df = _compute_slice_carryover(
        df if contributing_df is None else contributing_df, slices, aggregates
    )
    merged_cols = {}
    for name, agg in aggregates.items():
        carryover = col("_carry")[name]
        is_same_segment = carryover["segment"].eqNullSafe(agg.segment)
        merged_cols[name] = agg.merge(
            col(name), when(is_same_segment, carryover["value"])
        )
    return (
        partial_df.join(broadcast(carryover_df), [GROUP, SLICE], "left")
        .withColumns(merged_cols)
        .drop(GROUP, SLICE, "_carry")
    )


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slices: Slices,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    if slices.n_tasks > 1 or len({agg.within for agg in aggregates.values()}) > 1:
        df = slices.gather(df, keys)
    return df.withColumns(
        {
            name: agg.aggregate(name).over(
                agg.window(keys, slices.order).rowsBetween(
                    Window.unboundedPreceding, -1
                )
            )
            for name, agg in aggregates.items()
        }
    )


def _compute_slice_carryover(
    df: DataFrame, slices: Slices, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one row per slice with the nearest segment in other slices and its running aggregate."""
    segment_cols = sorted({agg.within for agg in aggregates.values()} - {None})
    totals_df = (
        slices.assign(df)
        .where(isnotnull(GROUP))
        .groupBy(GROUP, SLICE, *segment_cols)
        .agg(*[agg.aggregate(name).alias(name) for name, agg in aggregates.items()])
    )
    all_slices_df = slices.borders.every_slice().withColumn("_receives", lit(True))
    outgoing_cols, incoming_cols = {}, []
    for name, agg in aggregates.items():
        value = agg.aggregate(name).over(agg.window([GROUP], [SLICE]))
        carryover = struct(agg.segment.alias("segment"), value.alias("value"))
        outgoing_cols[name] = when(isnull("_receives"), carryover)
        group_window = replace(agg, within=None).window([GROUP], [SLICE])
        select_nearest = min_by if agg.following else max_by
        sort_key = when(isnotnull(name), struct(SLICE, agg.segment))
        preceding_window = group_window.rangeBetween(Window.unboundedPreceding, -1)
        incoming_cols.append(
            select_nearest(name, sort_key).over(preceding_window).alias(name)
        )
    return (
        union_by_name([totals_df, all_slices_df])
        .repartition(GROUP)
        .withColumns(outgoing_cols)
        .withColumn("_carry", struct(*incoming_cols))
        .where("_receives")
        .select(GROUP, SLICE, "_carry")
    )


def add_row_number(df: DataFrame, slices: Slices, name: str) -> DataFrame:
    """Add a 1-based row number within each group. The sort order must have no ties."""
    one = lit(1).cast("long")
    counts_df = compute_running_aggregates(
        df.withColumn(name, one), slices, {name: RunningAggregate("sum")}
    )
    return counts_df.withColumn(name, coalesce(col(name) + 1, one))
