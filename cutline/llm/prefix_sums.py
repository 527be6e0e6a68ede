"""Prefix sums over groups of any size, from built-in functions alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct


def with_prefix_sum(
    rows: DataFrame, value: str, keys: Sequence[str], levels: Sequence[str], name: str
) -> DataFrame:
    """Add as ``name`` the sum of ``value`` over the earlier rows with the same ``keys``.

    ``levels`` are the columns that order the rows, from coarse to fine. They form a tree, and a
    window only ever spans the children of one node; what lies before the node comes from the
    totals one level up. So no task sees more rows than one level has values.
    """
    *coarser, finest = levels
    node = [*keys, *coarser]
    siblings = (
        Window.partitionBy(*node)
        .orderBy(finest)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = rows.withColumn(name, coalesce(F.sum(value).over(siblings), lit(0)))
    if not coarser:
        return local

    totals = rows.groupBy(*node).agg(F.sum(value).alias(value))
    carried = with_prefix_sum(totals, value, keys, coarser, "_carried")
    carried = carried.select(
        struct(*node).alias("_node"), col("_carried").alias("_carry")
    )
    return (
        local.withColumn("_node", struct(*node))
        .join(carried, "_node")
        .withColumn(name, col(name) + col("_carry"))
        .drop("_node", "_carry")
    )
