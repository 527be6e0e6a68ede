"""Range-partition ordered groups that are too large for one task into consecutive slices."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    isnotnull,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cutline.operators.reshape import union_by_name
from cutline.session import SHUFFLE_PARTITIONS

MIN_SLICE_ROWS_SETTING = "spark.cutline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000
SLICES_PER_SHUFFLE_PARTITION = 4
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 32
TASK_ROWS_SETTING = "spark.cutline.taskRows"
DEFAULT_TASK_ROWS = 250_000

GROUP = "_hot_group"
SLICE = "_slice"

_JSON_WITH_MICROS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum rows per slice, below which splitting costs more than it saves."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def count_rows_per_table(dfs: Sequence[DataFrame]) -> list[int]:
    """Count the rows of each DataFrame in a single job."""
    if len(dfs) == 1:
        return [dfs[0].count()]
    tagged_df = union_by_name(
        [df.select(lit(i).alias("part")) for i, df in enumerate(dfs)]
    )
    return list(
        tagged_df.agg(*[count_if(col("part") == i) for i in range(len(dfs))]).first()
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split hot groups into slices.

    Attributes:
        positions: the boundaries of all groups, concatenated into one constant array so that
            they are never copied into a row.
        groups: each hot group's keys, its offset in ``positions`` as ``GROUP``, and ``_n_borders``.
        most: the maximum number of boundaries in any group.
        crowded: whether rows with the same sort key fill a slice, so no boundary can split them.
    """

    positions: Column
    groups: DataFrame
    most: int
    crowded: bool

    @classmethod
    def of(
        cls, spark: SparkSession, boundary_table: pa.Table, sample_schema: StructType
    ) -> SliceBoundaries:
        """Build from a table of keys and ``_borders``, each group's ascending boundaries as JSON.

        ``sample_schema`` provides the key and position types, so timestamp keys stay timezone-naive.
        """
        *key_fields, position_field = sample_schema.fields
        schema = (
            StructType(key_fields).add(GROUP, "integer").add("_n_borders", "integer")
        )
        sampled_bounds = boundary_table["_borders"].to_pylist()
        distinct_bounds = [list(dict.fromkeys(bounds)) for bounds in sampled_bounds]
        sizes = [len(bounds) for bounds in distinct_bounds]
        groups_table = (
            boundary_table.drop_columns("_borders")
            .append_column(GROUP, pa.array([0, *accumulate(sizes[:-1])], pa.int32()))
            .append_column("_n_borders", pa.array(sizes, pa.int32()))
        )
        bounds_json = lit(f"[{','.join(chain(*distinct_bounds))}]")
        positions = from_json(
            bounds_json, ArrayType(position_field.dataType), _JSON_WITH_MICROS
        )
        groups_df = spark.createDataFrame(groups_table, schema)
        return cls(positions, groups_df, max(sizes), distinct_bounds != sampled_bounds)

    def every_slice(self) -> DataFrame:
        """Return one row of ``GROUP`` and ``SLICE`` per slice."""
        return self.groups.select(
            GROUP, explode(sequence(lit(0), "_n_borders")).alias(SLICE)
        )


@dataclass(frozen=True)
class Slices:
    """A partitioning plan: groups of ``keys`` sorted by ``order``, with boundaries for hot groups.

    ``Slices(keys, order)`` does no splitting, for groups that are known to be small. ``spread``
    names an optional salt column for splitting rows that tie in ``order``. ``n_tasks`` is the
    number of tasks needed to keep the rows per task bounded.
    """

    keys: Sequence[str]
    order: Sequence[str]
    spread: str | None = None
    borders: SliceBoundaries | None = None
    n_tasks: int = 1

    @classmethod
    def plan(
        cls,
        data: DataFrame | Sequence[DataFrame],
        keys: Sequence[str],
        order: Sequence[str],
        salt_col: str | None = None,
        n_rows: int | None = None,
    ) -> Slices:
        """Choose boundaries by sampling ``data``, the input or a cheaper, similarly distributed proxy.

        The sample size and boundary count scale with the number of tasks, up to ``MAX_SLICES``
        slices. Pass the inputs of a union separately so that each is sampled at its scan. They are
        counted first, unless the caller provides an upper bound ``n_rows``.
        """
        dfs = [data] if isinstance(data, DataFrame) else data
        spark = dfs[0].sparkSession
        n_rows = sum(count_rows_per_table(dfs)) if n_rows is None else n_rows
        base_plan = cls(
            keys, order, salt_col, n_tasks=math.ceil(n_rows / task_rows(spark))
        )
        n_partitions = max(int(spark.conf.get(SHUFFLE_PARTITIONS)), base_plan.n_tasks)
        n_slices = min(SLICES_PER_SHUFFLE_PARTITION * n_partitions, MAX_SLICES)
        rows_per_slice = max(min_slice_rows(spark), n_rows // n_slices)
        if n_rows <= 2 * rows_per_slice:
            return base_plan

        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = union_by_name(
            [df.sample(stride / rows_per_slice, seed=0) for df in dfs]
        )
        positions_df = sample_df.select(*keys, base_plan.position.alias("_position"))
        sorted_bounds = sort_array(collect_list("_position"))
        bounds_json = transform(
            sorted_bounds, lambda boundary: to_json(boundary, _JSON_WITH_MICROS)
        )
        window = Window.partitionBy(*keys).orderBy("_position")
        boundary_table = (
            positions_df.withColumn("_n", row_number().over(window))
            .where(col("_n") % stride == 0)
            .groupBy(*keys)
            .agg(bounds_json.alias("_borders"))
            .toArrow()
        )
        if not boundary_table.num_rows:
            return base_plan
        return replace(
            base_plan,
            borders=SliceBoundaries.of(spark, boundary_table, positions_df.schema),
        )

    @property
    def position(self) -> Column:
        """A row's sort key within its group, comparable with the slice boundaries."""
        return struct(*self.order, *([self.spread] if self.spread else []))

    def gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys``, scaling the partition count to keep task size bounded.

        By default Spark sizes tasks by compressed bytes, a poor estimate of the memory used by
        sparse rows, and never creates more tasks than there are shuffle partitions.
        """
        if self.n_tasks <= 1:
            return df.repartition(*keys)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(max(self.n_tasks, parallelism), *keys)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``GROUP`` and find ``SLICE`` by binary search. Both are null outside hot groups."""

        def advance_search(index: Column, stride: Column) -> Column:
            next_index = index + stride
            boundary = try_element_at(self.borders.positions, col(GROUP) + next_index)
            can_advance = (next_index <= col("_n_borders")) & (
                boundary <= self.position
            )
            return when(can_advance, next_index).otherwise(index)

        strides = lit(
            [1 << bit for bit in reversed(range(self.borders.most.bit_length()))]
        )
        key_aliases = {key: f"_key_{key}" for key in self.keys}
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        hot_groups_df = broadcast(self.borders.groups.withColumnsRenamed(key_aliases))
        return (
            df.join(hot_groups_df, join_condition, "left")
            .withColumn(
                SLICE,
                when(isnotnull(GROUP), aggregate(strides, lit(0), advance_search)),
            )
            .drop("_n_borders", *key_aliases.values())
        )
