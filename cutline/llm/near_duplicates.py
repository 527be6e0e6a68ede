"""Near-duplicate detection using BagMinHash, LSH banding and exact multiset overlap.

Each text is represented as a bag (multiset) of lowercase word shingles. Two texts share an edge if
the weighted Jaccard similarity of their bags meets the threshold. Duplicate clusters (``classes``)
are the connected components.

Every pair of texts that share a band is covered, without enumerating all pairs in a bucket:

1. Exact duplicates are collapsed before banding.
2. Bucket members are compared with the bucket's leader, the member with the largest total bucket
   size. Among near-duplicates this is the most representative text, so a few comparisons per member
   suffice.
3. Members of a bucket that are still in different clusters are resolved in ``bucket_overlaps``.

A single text, bucket, leader or cluster may cover much of the corpus, so joins on these keys are
salted to handle skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    min_by,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    unhex,
)

from cutline.llm.arrays import (
    TokenizedTexts,
    split_batches,
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
)
from cutline.llm.bag_minhash import compute_signatures
from cutline.llm.bucket_overlaps import meets_jaccard_threshold, find_remaining_edges
from cutline.llm.columns import text_or_empty, unique_column_name
from cutline.llm.components import connected_components
from cutline.llm.joins import join_on_keys, look_up, salted_join, with_join_hint
from cutline.session import ship_library, staged, stage_in_small_batches


def _row_key() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id").cast("long"),
        "digest": unhex(sha2(text_or_empty(), 256)),
    }


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*[expr.alias(name) for name, expr in _row_key().items()], "text")


def _with_root(df: DataFrame, roots: DataFrame, node_col: str, name: str) -> DataFrame:
    joined = look_up(df, roots.toDF(node_col, name), node_col, "left")
    return joined.withColumn(name, coalesce(name, node_col))


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds clusters of near-duplicate documents.

    The threshold is inclusive. With the default bands, the false negative probability is 6e-5 for
    a pair at the threshold and 3e-7 at a similarity of 0.85. A text shorter than a shingle counts
    as one shingle, so all null, empty and blank texts form one cluster. Texts are never truncated.
    Repeated rows are treated as exact duplicates, null ids sort last, and empty input produces
    empty output.

    Attributes:
        block_shingles: the block size used when comparing the members of a large bucket. It bounds
            per-task memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 6
    block_shingles: int = 100_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` per row."""
        texts = self._classified_texts(docs)
        cluster_stats = texts.groupBy("root").agg(
            F.min("doc_id").alias("class_id"), F.sum("n_rows").alias("class_size")
        )
        labelled = look_up(texts, staged(cluster_stats, "classes"), "root")
        labelled = staged(
            labelled.select("digest", "class_id", "class_size"), "text-classes"
        )
        digest_counts = texts.select("digest", col("n_rows").alias("count"))
        joined = salted_join(
            _keyed_texts(docs).drop("text"), labelled, "digest", counts=digest_counts
        )
        return joined.select("doc_id", "class_id", "class_size")

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to the row with the minimum id per cluster, preserving all columns."""
        first = F.min(struct(isnull("doc_id"), "doc_id", "digest", "is_repeated"))
        canonical = (
            self._classified_texts(docs).groupBy("root").agg(first.alias("first"))
        )
        canonical = staged(
            canonical.select("first.doc_id", "first.digest", "first.is_repeated"),
            "kept",
        )

        def select_docs(condition: Column) -> DataFrame:
            return join_on_keys(
                docs, canonical.where(condition).drop("is_repeated"), _row_key(), "semi"
            )

        digest_col = unique_column_name(docs, "_digest")
        duplicates = select_docs(col("is_repeated")).withColumn(
            digest_col, _row_key()["digest"]
        )
        return select_docs(~col("is_repeated")).union(
            duplicates.dropDuplicates([digest_col]).drop(digest_col)
        )

    def _classified_texts(self, docs: DataFrame) -> DataFrame:
        """Return ``_distinct_texts`` with the ``root`` node of each text's cluster."""
        ship_library(docs.sparkSession)
        texts = self._distinct_texts(docs)
        node_buckets = texts.select("node", explode("buckets").alias("bucket"))
        bucket_sizes = staged(
            node_buckets.groupBy("bucket").count().where("count > 1"), "bucket-sizes"
        )
        members = staged(
            look_up(node_buckets, bucket_sizes, "bucket", counts=bucket_sizes),
            "bucket-members",
        )
        node_scores = members.groupBy("node").agg(F.sum("count").alias("company"))
        candidates = staged(
            texts.select("node", *_row_key()).join(node_scores, "node"), "candidates"
        )
        bags = self._bags(docs, candidates.drop("company"))

        leaders = (
            members.join(with_join_hint(candidates.select("node", "company")), "node")
            .groupBy("bucket")
            .agg(F.max(struct("company", "node"))["node"].alias("leader"))
        )
        leaders = staged(leaders, "bucket-leaders")
        with_leaders = look_up(
            members.drop("count"), leaders, "bucket", counts=bucket_sizes
        )
        non_leaders = with_leaders.where("node != leader")
        roots = connected_components(self._links_to_leaders(non_leaders, bags))

        clustered = _with_root(
            _with_root(non_leaders, roots, "node", "root"), roots, "leader", "led_by"
        )
        in_leader_cluster = (col("root") == col("led_by")).alias("follows_leader")
        clustered = staged(
            clustered.select("bucket", "node", "root", in_leader_cluster),
            "bucket-classes",
        )
        remaining_edges = find_remaining_edges(
            clustered, bags, self.threshold, self.block_shingles
        )
        known_edges = roots.select(col("root").alias("low"), col("node").alias("high"))
        roots = connected_components(known_edges.unionByName(remaining_edges))
        return _with_root(texts.drop("buckets"), roots, "node", "root")

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        """Return ``digest``, ``buckets``, ``n_rows``, minimum ``doc_id`` and ``node`` id per distinct text."""
        schema = "doc_id long, digest binary, buckets array<long>"
        buckets = F.first("buckets").alias("buckets")
        min_id_row_count = coalesce(min_by("n_rows", "doc_id"), F.sum("n_rows"))
        texts = (
            _keyed_texts(docs)
            .mapInArrow(self._sign, schema)
            .groupBy("digest", "doc_id")
            .agg(buckets, count("*").alias("n_rows"))
            .groupBy("digest")
            .agg(
                buckets,
                F.min("doc_id").alias("doc_id"),
                F.sum("n_rows").alias("n_rows"),
                (min_id_row_count > 1).alias("is_repeated"),
            )
        )
        with_node_ids = texts.withColumn("node", monotonically_increasing_id())
        return stage_in_small_batches(with_node_ids, "signed-texts")

    def _bags(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``node`` id and shingle ``bag`` for each row of ``texts``."""
        joined = join_on_keys(docs.select("doc_id", "text"), texts, _row_key(), "inner")
        deduped = joined.select("node", "text").dropDuplicates(["node"])
        bags = deduped.mapInArrow(self._list_bags, "node long, bag array<long>")
        return stage_in_small_batches(bags, "bags")

    def _links_to_leaders(self, members: DataFrame, bags: DataFrame) -> DataFrame:
        """Return the ``node``-``leader`` edges that meet the threshold, with the lower id first."""
        overlap = size(array_intersect("bag", "leader_bag"))
        pairs = staged(members.select("node", "leader").distinct(), "leader-pairs")
        leader_counts = pairs.groupBy("leader").count()
        with_bags = pairs.join(bags.hint("merge"), "node")
        return (
            salted_join(
                with_bags,
                bags.toDF("leader", "leader_bag"),
                "leader",
                counts=leader_counts,
            )
            .where(
                meets_jaccard_threshold(
                    overlap, size("bag") + size("leader_bag"), self.threshold
                )
            )
            .select(least("node", "leader"), greatest("node", "leader"))
            .toDF("low", "high")
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of text index, hash and count for each text's distinct shingles."""
        words = TokenizedTexts.of(texts)
        width = self.shingle_words
        padded_lengths = np.maximum(words.lengths, width)
        starts = lengths_to_offsets(padded_lengths)
        padded = np.zeros(starts[-1] + width, np.uint64)
        shifts = np.repeat(
            starts[:-1] - lengths_to_offsets(words.lengths)[:-1], words.lengths
        )
        padded[np.arange(len(shifts)) + shifts] = words.hashes()[words.codes]

        hashes = padded[:-width]
        for offset in range(1, width):
            hashes = combine_hashes(hashes, padded[offset : offset - width])
        counts = padded_lengths - (width - 1)
        sorted_hashes = np.concatenate(
            [np.sort(hashes[start : start + n]) for start, n in zip(starts, counts)]
        )
        is_first = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        is_first[lengths_to_offsets(counts)[:-1]] = True
        run_starts = np.flatnonzero(is_first)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        return (
            text_indices[run_starts],
            sorted_hashes[run_starts],
            np.diff(run_starts, append=len(sorted_hashes)),
        )

    def _sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            n_slots = self.bands * self.slots_per_band
            signatures = compute_signatures(
                *self._shingles(chunk["text"]), len(chunk), n_slots
            ).view(np.uint32)
            buckets = np.tile(np.arange(self.bands, dtype=np.uint64), len(chunk))
            for slot_values in signatures.reshape(-1, self.slots_per_band).T:
                buckets = combine_hashes(buckets, slot_values)
            buckets_per_text = to_list_array(
                buckets.view(np.int64), np.full(len(chunk), self.bands)
            )
            yield chunk.drop_columns("text").append_column("buckets", buckets_per_text)

    def _list_bags(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build each text's bag, numbering repeated shingles so multiset overlap becomes set overlap."""
        for chunk in split_batches(batches, "text"):
            text_indices, shingles, counts = self._shingles(chunk["text"])
            occurrence_indices = np.arange(counts.sum()) - np.repeat(
                lengths_to_offsets(counts)[:-1], counts
            )
            indexed_shingles = (
                np.repeat(shingles.view(np.int64), counts) + occurrence_indices
            )
            bags = to_list_array(
                indexed_shingles, np.bincount(np.repeat(text_indices, counts))
            )
            yield chunk.drop_columns("text").append_column("bag", bags)
