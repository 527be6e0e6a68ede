"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from cutline.llm.joins import look_up
from cutline.session import staged


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges must satisfy ``low`` < ``high``. Root nodes have no output row. In each iteration, a node
    takes its smallest neighbour as its parent, its parent edge is rewired to the grandparent, and
    other edges are rewired to the parents of their endpoints (Liu and Tarjan, 2019). This takes
    O(log^2 n) iterations and never collects all edges of a high-degree node in one task.
    """
    edges_df = staged(edges_df.select("low", "high"), "links")
    while True:
        parents_df = edges_df.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        parents_df = staged(parents_df, "parents")
        is_parent_edge = col("low") == col("of_high")
        high_target = when(is_parent_edge, col("high")).otherwise(col("of_high"))
        low_target = coalesce("of_low", "low")
        with_high_parent_df = look_up(
            edges_df, parents_df.toDF("high", "of_high"), "high"
        )
        degrees_df = edges_df.groupBy("low").count()
        rewired_df = (
            look_up(
                with_high_parent_df,
                parents_df.toDF("low", "of_low"),
                "low",
                "left",
                degrees_df,
            )
            .where(low_target != high_target)
            .select(
                least(low_target, high_target).alias("low"),
                greatest(low_target, high_target).alias("high"),
                ((low_target != col("low")) | (high_target != col("high"))).alias(
                    "has_moved"
                ),
            )
        )
        edges_df = staged(rewired_df, "links")
        if edges_df.where("has_moved").isEmpty():
            return parents_df
