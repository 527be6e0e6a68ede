"""Encode text as packed token ids using the ``tokenizers`` library."""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 40

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([!#$%&*,.:;?]*)")
_PROBE_TEXT = f" It's 42 naïve\tCamelCase words, really?!\n\n{_LETTERS}.".encode()


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition, serialized with each task, and the storage format of its ids.

    Attributes:
        end_id: the end-of-document token id, appended to every document.
        dtype: a little-endian unsigned integer type wide enough for every token id.
        by_word: whether the tokenizer discards whitespace, splits on it and between letters and
            punctuation, and keeps runs of letters intact. If so, a text's ids are the
            concatenation of its words' ids, so they can be cached per word.
    """

    definition: str = field(repr=False)
    end_id: int
    dtype: str
    by_word: bool

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, by_word: bool = False) -> Self:
        """Load a tokenizer JSON file, which only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        encoding = cls(definition, end_id, "<u2" if max_id < 2**16 else "<u4", by_word)
        if encoder(encoding)(_PROBE_TEXT) != encoder(replace(encoding, by_word=False))(
            _PROBE_TEXT
        ):
            raise ValueError(f"{path} does not encode a text word by word")
        return encoding


class _TokenIdCache(dict[bytes, bytes]):
    """Bounded cache of token ids per word. It never evicts, since frequent words appear early.

    Most cache misses are purely alphabetic. These go straight to the tokenizer's model, using a
    precomputed per-letter mapping in place of the normalizer and pre-tokenizer, which avoids most
    of the cost of a full encode call.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._dtype = np.dtype(dtype)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))[0][
                0
            ]
            for letter in _LETTERS
        }

    def __missing__(self, word: bytes) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = _encode(self._tokenizer, self._dtype, word)
        elif match[2]:
            ids = self[match[1].encode()] + self[match[2].encode()]
        else:
            tokens = self._tokenize(match[1].translate(self._spelling))
            ids = np.array([token.id for token in tokens], self._dtype).tobytes()
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _encode(tokenizer: Tokenizer, dtype: np.dtype | str, text: bytes) -> bytes:
    ids = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    return np.array(ids, dtype).tobytes()


@lru_cache(maxsize=1)
def encoder(encoding: Encoding) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed ids plus ``end_id``; cached across tasks."""
    tokenizer = Tokenizer.from_str(encoding.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    end_token = np.array([encoding.end_id], encoding.dtype).tobytes()
    if not encoding.by_word:
        return lambda text: _encode(tokenizer, encoding.dtype, text) + end_token
    encode_word = _TokenIdCache(tokenizer, encoding.dtype).__getitem__
    return lambda text: b"".join(map(encode_word, text.split())) + end_token
