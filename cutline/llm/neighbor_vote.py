"""A k-nearest-neighbors (k-NN) classifier for document quality."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from cutline.llm.arrays import split_batches
from cutline.llm.latent_semantics import (
    N_TERMS,
    LatentSpace,
    inverse_document_frequencies,
    term_counts,
)
from cutline.session import ship_library

TEXTS_PER_BLOCK = 128


@dataclass(frozen=True)
class KnnScorer:
    """Scores documents by exact k-NN search over labelled vectors in a latent space.

    The score is the mean label of the nearest neighbors, weighted by cosine similarity, and depends
    only on the text. All examples tied with the k-th neighbor are included. A text with no similar
    example, such as a null or empty one, gets the mean of all labels, or 0.5 if there are none.
    Texts are never truncated. Every row is scored regardless of its id, and empty input produces
    an empty result.
    """

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbors: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        dimensions: int = 48,
        n_neighbors: int = 9,
    ) -> Self:
        """Fit on ``labels``, a DataFrame of ``doc_id`` and a ``label`` between 0 and 1.

        IDF weights are computed over all documents. The latent space and reference vectors use a
        hash-based sample of at most ``max_examples`` labelled documents, which bounds the broadcast
        size. Null labels and labels with no matching document are ignored. Multiple labels for the
        same id are averaged.
        """
        ship_library(docs.sparkSession)
        examples = _collect_examples(docs, labels, max_examples)
        blocks = [
            np.frombuffer(b"".join(batch["counts"].to_pylist()), np.int32).reshape(
                -1, N_TERMS
            )
            for batch in examples.to_batches(TEXTS_PER_BLOCK)
        ]
        space = LatentSpace.fit(blocks, inverse_document_frequencies(docs), dimensions)
        vectors = np.vstack(
            [np.zeros((0, dimensions), np.float32), *map(space.embed, blocks)]
        )
        return cls(space, vectors, examples["label"].to_numpy(), n_neighbors)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` between 0 and 1 for each row, without a shuffle."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, "text"):
                vectors = broadcast_model.value.space.embed(term_counts(chunk["text"]))
                blocks = np.array_split(vectors, 1 + len(vectors) // TEXTS_PER_BLOCK)
                scores = np.concatenate(
                    [broadcast_model.value.vote(block) for block in blocks]
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        texts = docs.select(col("doc_id").cast("long"), "text")
        return texts.mapInArrow(score_batches, "doc_id long, score double")

    def vote(self, query_vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each query vector's nearest neighbors."""
        if not len(self.labels):
            return np.full(len(query_vectors), 0.5)
        similarities = query_vectors @ self.vectors.T
        kth = -min(self.n_neighbors, len(self.labels))
        thresholds = np.maximum(np.partition(similarities, kth, axis=1)[:, [kth]], 1)
        rows, neighbors = np.nonzero(similarities >= thresholds)
        weights = similarities[rows, neighbors].astype(float)
        weight_sums = np.bincount(rows, weights, len(query_vectors))
        votes = np.bincount(rows, weights * self.labels[neighbors], len(query_vectors))
        return np.where(
            weight_sums > 0, votes / np.maximum(weight_sums, 1), self.labels.mean()
        )


def _collect_examples(docs: DataFrame, labels: DataFrame, limit: int) -> pa.Table:
    """Collect ``label`` and packed term ``counts`` for up to ``limit`` documents, sorted by id."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            packed = [
                row.tobytes() for row in term_counts(chunk["text"]).astype(np.int32)
            ]
            yield chunk.drop_columns("text").append_column("counts", pa.array(packed))

    sampled_labels = (
        labels.where(col("label").between(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").cast("double").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    return (
        docs.select(col("doc_id").cast("long"), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .mapInArrow(count_terms, "doc_id long, label double, counts binary")
        .groupBy("doc_id", "label")
        .agg(F.min("counts").alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
