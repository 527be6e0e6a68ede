"""NumPy utilities for the text operators that process Arrow batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 2 << 20
# Minimum size counted per row, since some intermediate arrays scale with rows rather than bytes.
ROW_BYTES = 512


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``column`` data."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = (
            np.cumsum(np.maximum(row_sizes, ROW_BYTES), dtype=np.int64) // CHUNK_BYTES
        )
        for run in run_slices(chunk_ids):
            yield batch[run]


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries) if end > start]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and per-row ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix ``values`` into ``hashes``. The result is order-dependent."""
    return mix64(hashes * 0x9E3779B97F4A7C15 + values)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded to process each distinct word once.

    Attributes:
        spellings: the vocabulary of distinct words.
        codes: the words of all texts in order, as indices into ``spellings``.
        lengths: the word count of each text, or 0 for a null text.
    """

    spellings: pa.StringArray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize an Arrow array of texts."""
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        lengths = tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased vocabulary word."""
        lowercased = (
            pc.utf8_lower(self.spellings)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)
