"""Approximate distinct counts in bounded memory, using mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    when,
    xxhash64,
)

from cutline.functions.numbers import ColumnOrName

LOG2_REGISTERS = 13
"""At most 8 kB per sketch, with about 1% standard error. Exact up to a few hundred values."""


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), LOG2_REGISTERS)


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate the distinct count of a sketch, independent of insertion order.

    An unmerged sketch uses a running estimate that depends on insertion order. Merging the sketch
    with itself forces the estimate to be computed from its registers alone.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
