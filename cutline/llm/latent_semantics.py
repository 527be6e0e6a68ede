"""Latent semantic analysis: low-dimensional text embeddings whose dot products give cosine similarity."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.llm.arrays import TokenizedTexts, split_batches, combine_hashes

WORD_TERMS = 956
SHAPE_TERMS = 64
REPETITION_TERMS = 4
N_TERMS = WORD_TERMS + SHAPE_TERMS + REPETITION_TERMS

# Vectors are scaled to this norm and rounded to integers. Their dot products then stay below 2^24
# and are exact in float32, so they do not depend on the batch or the processor.
VECTOR_LENGTH = 4000


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix with one row of ``N_TERMS`` counts per text.

    Each word contributes to three terms: its hash bucket, its shape, and whether it repeats the
    previous word or an earlier trigram.
    """
    words = TokenizedTexts.of(texts)
    text_indices = words.owners()
    hashes = words.hashes()[words.codes]
    terms = np.stack(
        [
            (hashes % WORD_TERMS).astype(np.int64),
            WORD_TERMS + _shapes(words.spellings)[words.codes],
            WORD_TERMS + SHAPE_TERMS + _repetition_flags(text_indices, hashes),
        ]
    )
    counts = np.bincount(
        (text_indices * N_TERMS + terms).ravel(), minlength=len(texts) * N_TERMS
    )
    return counts.reshape(len(texts), N_TERMS)


def _shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's case, character classes, punctuation and length as a six-bit mask."""
    trimmed = pc.ascii_trim(vocabulary, ".,;:?\"'()")
    flags = [
        pc.utf8_is_lower(trimmed),
        pc.utf8_is_upper(trimmed),
        pc.utf8_is_alpha(trimmed),
        pc.utf8_is_alnum(trimmed),
        pc.equal(trimmed, vocabulary),
        pc.greater(pc.utf8_length(trimmed), 3),
    ]
    return sum(
        np.asarray(flag).astype(np.int64) << bit for bit, flag in enumerate(flags)
    )


def _repetition_flags(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag words that repeat the previous word (bit 0) or end a trigram already seen in the text (bit 1)."""
    positions = np.arange(len(text_indices)) - np.searchsorted(
        text_indices, text_indices
    )
    trigram_hashes = text_indices.astype(np.uint64)
    for lag in range(3):
        trigram_hashes = combine_hashes(trigram_hashes, np.roll(hashes, lag))
    flags = ((positions >= 1) & (hashes == np.roll(hashes, 1))).astype(np.int64)
    flags[positions >= 2] += 2 * pd.Index(trigram_hashes[positions >= 2]).duplicated()
    return flags


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the document count.
        totals = np.zeros(N_TERMS + 1, np.int64)
        for chunk in split_batches(batches, "text"):
            totals += np.append(
                np.count_nonzero(term_counts(chunk["text"]), axis=0), len(chunk)
            )
        yield pa.record_batch({"term": np.arange(len(totals)), "n": totals})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "term long, n long"
    )
    totals = np.zeros(N_TERMS + 1)
    for term, n in partial_counts.groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 1e-9, norms, np.inf)


@dataclass(frozen=True)
class LatentSpace:
    """The top singular vectors of a TF-IDF matrix, premultiplied by the term weights."""

    projection: np.ndarray

    @classmethod
    def fit(
        cls, batches: Iterable[np.ndarray], term_weights: np.ndarray, dimensions: int
    ) -> Self:
        """Fit the projection on batches of ``term_counts`` rows."""
        gram = np.zeros((N_TERMS, N_TERMS))
        for counts in batches:
            tfidf = _normalize_rows(np.sqrt(counts) * term_weights)
            gram += tfidf.T @ tfidf
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        components = eigenvectors[:, -dimensions:] * (eigenvalues[-dimensions:] > 1e-9)
        return cls(term_weights[:, None] * components)

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Return one embedding per row of ``term_counts``; texts without words get the zero vector."""
        vectors = _normalize_rows(np.sqrt(counts) @ self.projection)
        return (vectors * VECTOR_LENGTH).round().astype(np.float32)
