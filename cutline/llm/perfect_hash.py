"""A minimal perfect hash function of about three bits per key (BBHash; Limasset et al., 2017)."""

from typing import Self

import numpy as np

from cutline.llm.arrays import combine_hashes, lengths_to_offsets

BITS_PER_KEY_AND_LEVEL = 2
MAX_LEVELS = 64


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64)
    for key_column in keys.T:
        hashes = combine_hashes(hashes, key_column)
    return (hashes % (64 * n_words)).astype(np.int64)


class PerfectHash:
    """Maps n distinct keys to the indices 0 to n - 1. A key is a row of unsigned 64-bit integers.

    Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys are
    rehashed into the next, smaller level. A key's index is its rank (the number of set bits before
    its own). A lookup takes 1.6 probes on average, regardless of n.
    """

    def __init__(self, level_words: list[int], bits: np.ndarray) -> None:
        self._level_words = level_words
        self._bits = bits
        self._ranks = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a minimal perfect hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            n_words = 1 + BITS_PER_KEY_AND_LEVEL * len(keys) // 64
            positions = _bit_positions(keys, len(levels), n_words)
            has_single_key = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize the output of ``to_bytes``."""
        words = np.frombuffer(data, "<u8")
        header_end = 1 + int(words[0])
        return cls(words[1:header_end].tolist(), words[header_end:])

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bit arrays as little-endian 64-bit words."""
        header = np.array([len(self._level_words), *self._level_words], "<u8")
        return header.tobytes() + self._bits.tobytes()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's index. An unknown key returns -1 or the index of another key."""
        indices = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self._level_words):
            if not len(pending):
                break
            positions = _bit_positions(keys[pending], level, n_words)
            word_index = level_offset + (positions >> 6)
            word = self._bits[word_index]
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = word & mask != 0
            ranks = self._ranks[word_index] + np.bitwise_count(word & (mask - 1))
            indices[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return indices
