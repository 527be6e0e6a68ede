"""Find the similarity edges remaining in each bucket after comparing its members to the leader.

Members of the leader's component (followers) need not be compared with each other. Most other
members are pruned because they have too many unique shingles to match. The remaining candidates,
all close to the threshold, are compared exactly in tiles of bounded size. Each tile is one matrix
product and emits only a spanning forest, so large buckets cause neither skew nor all-pairs output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from cutline.llm.arrays import run_slices
from cutline.llm.joins import look_up, with_join_hint
from cutline.session import staged

# Minimum size counted per document in a block, since a tile also stores a value per document pair.
_MIN_SHINGLES = 512
_SHINGLES_PER_MATMUL = 2048
# Tolerance so that floating-point rounding does not reject pairs exactly at the threshold.
_EPSILON = 1e-9


def meets_jaccard_threshold[T: (Column, np.ndarray)](
    overlap: T, combined_size: T, threshold: float
) -> T:
    """Check if two bags whose sizes sum to ``combined_size`` meet the Jaccard ``threshold``."""
    return overlap >= combined_size * (threshold / (1 + threshold) * (1 - _EPSILON))


def find_remaining_edges(
    members_df: DataFrame, bags_df: DataFrame, threshold: float, shingles_per_block: int
) -> DataFrame:
    """Return edges (``low`` < ``high``) connecting components with similar members in a bucket.

    Args:
        members_df: ``bucket``, ``node``, its component ``root`` and a ``follows_leader`` flag.
        bags_df: each ``node`` with its ``bag`` of distinct shingle IDs.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _spanning_edges(
            tile["root"].to_numpy(), tile["bag"].combine_chunks(), threshold
        )

    mixed_buckets_df = members_df.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("is_mixed")
    )
    mixed_buckets_df = staged(
        mixed_buckets_df.where("is_mixed").select("bucket"), "mixed-buckets"
    )
    members_df = look_up(members_df, mixed_buckets_df, "bucket")
    members_df = members_df.join(
        with_join_hint(_unique_shingle_bounds(members_df, bags_df, threshold)), "node"
    )
    return (
        _assign_tiles(members_df, shingles_per_block)
        .join(bags_df.hint("merge"), "node")
        .select("bucket", "tile", "root", "bag")
        .groupBy("bucket", "tile")
        .applyInArrow(find_tile_edges, "low long, high long")
    )


def _unique_shingle_bounds(
    members_df: DataFrame, bags_df: DataFrame, threshold: float
) -> DataFrame:
    """Count each document's unique shingles and prune documents with too many to match.

    ``own`` counts the shingles found in no other component. Documents in different components can
    overlap only in shared shingles, while the unique shingles of both add to their union. An edge
    therefore requires the sum of their ``own`` counts to be within each document's ``allowance``.
    """
    shingles_df = bags_df.join(
        members_df.select("node", "root").distinct(), "node"
    ).select("node", "root", size("bag").alias("size"), explode("bag").alias("shingle"))
    shingle_stats_df = shingles_df.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_shared"), count("*").alias("count")
    )
    shared_df = staged(
        shingle_stats_df.where("is_shared").drop("is_shared"), "shared-shingles"
    )
    matched_df = look_up(
        shingles_df, shared_df.select("shingle"), "shingle", counts=shared_df
    )
    shared_counts_df = matched_df.groupBy("node", "size").count()
    n_unique = col("size") - col("count")
    max_unique = col("count") * (1 / threshold - 1 + _EPSILON)
    bounds_df = shared_counts_df.select(
        "node", "size", n_unique.alias("own"), max_unique.alias("allowance")
    )
    return staged(bounds_df.where("own <= allowance"), "allowances")


def _assign_tiles(members_df: DataFrame, shingles_per_block: int) -> DataFrame:
    """Explode members into one row per ``tile``: a block pair with at most one follower block."""
    is_follower = col("follows_leader")

    def count_blocks(condition: Column) -> Column:
        weight = when(condition, greatest("size", lit(_MIN_SHINGLES))).otherwise(0)
        return ceil(F.sum(weight) / shingles_per_block)

    bucket_stats_df = members_df.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("is_mixed"),
        F.min("own").alias("least_own"),
        count_blocks(~is_follower).alias("n_open"),
        count_blocks(is_follower).alias("n_following"),
    )
    bucket_stats_df = staged(
        bucket_stats_df.where("is_mixed").drop("is_mixed"), "bucket-blocks"
    )
    n_unmatched_blocks = col("n_open")
    n_follower_blocks = col("n_following")
    n_blocks = n_unmatched_blocks + n_follower_blocks
    node_hash = xxhash64("node")
    block_id = when(
        is_follower, n_unmatched_blocks + pmod(node_hash, n_follower_blocks)
    ).otherwise(pmod(node_hash, n_unmatched_blocks))
    partner_block_ids = sequence(
        lit(0), when(is_follower, n_unmatched_blocks).otherwise(n_blocks) - 1
    )
    return (
        look_up(members_df, bucket_stats_df, "bucket")
        .where("own + least_own <= allowance")
        .withColumn("partner", explode(partner_block_ids))
        .withColumn(
            "tile",
            least(block_id, "partner") * n_blocks + greatest(block_id, "partner"),
        )
    )


def _spanning_edges(
    roots: np.ndarray, bags: pa.ListArray, threshold: float
) -> pa.Table:
    sizes = bags.value_lengths().to_numpy()
    adjacency = meets_jaccard_threshold(
        _pairwise_overlaps(bags.flatten().to_numpy(), sizes),
        sizes[:, None] + sizes,
        threshold,
    )
    min_roots = np.full(len(roots), -1)
    for start in np.argsort(roots):
        frontier = [start] if min_roots[start] < 0 else []
        while len(frontier):
            min_roots[frontier] = roots[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (min_roots < 0))
    low, high = np.unique(np.stack([min_roots, roots])[:, min_roots < roots], axis=1)
    return pa.table({"low": low, "high": high})


def _pairwise_overlaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct bags."""
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    matches_previous = np.append(False, equals_next)
    matches_next = np.append(equals_next, False)
    is_shared = matches_previous | matches_next
    bag_ids = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    chunk_ids, columns = np.divmod(
        np.cumsum(~matches_previous[is_shared]), _SHINGLES_PER_MATMUL
    )

    overlaps = np.zeros((len(sizes), len(sizes)))
    for run in run_slices(chunk_ids):
        incidence = np.zeros((len(sizes), columns[run][-1] + 1), np.float32)
        incidence[bag_ids[run], columns[run]] = 1
        overlaps += incidence @ incidence.T
    return overlaps
