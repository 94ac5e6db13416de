"""Exact token counts of whole texts, huge ones included.

A huge text is encoded in chunks that overlap.  Where two chunks overlap, both
encodings are searched for a token that begins after white space at the same
place in both and is followed by the same tokens; no token of the supported
tokenizers reaches across white space, so the text can be cut there without
changing a token.  If an overlap has no such place, it is widened, at worst to
the whole text.

Texts of one chunk need no cut; they are counted word by word, and each word is
encoded once.  Null counts as the empty text, which has no tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsroute.llm.tokens import CACHED

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
#: White space that all supported tokenizers know as such.
WHITE = " \t\n\r\v\f"
#: Tokens after a cut that both chunks must agree on.
AGREEING = 4

Encode = Callable[[str], tuple[np.ndarray, np.ndarray]]


def _cut(text: str, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], least: int) -> int | None:
    """A place where both encodings may be spliced; each is (token starts, ids)."""
    for at in np.intersect1d(left[0], right[0]):
        if at <= least or text[at - 1] not in WHITE:
            continue
        i, j = np.searchsorted(left[0], at), np.searchsorted(right[0], at)
        ours, theirs = left[1][i : i + AGREEING], right[1][j : j + AGREEING]
        if len(ours) == AGREEING and np.array_equal(ours, theirs):
            return int(at)
    return None


def count_in_chunks(text: str, encode: Encode, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text by chunks; ``encode`` gives token starts and ids of a piece."""

    def encoded(begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        starts, ids = encode(text[begin:end])
        return starts + begin, ids

    total, counted, begin, end, width = 0, 0, 0, min(len(text), chunk + overlap), overlap
    here = encoded(begin, end)
    while end < len(text):
        after = end - width, min(len(text), end + chunk)
        following = encoded(*after)
        at = _cut(text, here, following, max(counted, after[0]))
        if at is None:
            end, width = min(len(text), end + width), 2 * width
            here = encoded(begin, end)
            continue
        total += int(np.searchsorted(here[0], at) - np.searchsorted(here[0], counted))
        here, counted, width = following, at, overlap
        begin, end = after
    return total + len(here[0]) - int(np.searchsorted(here[0], counted))


class Counter(dict):
    """Token counts under a tokenizer file whose tokens never hold white space."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED:
            self.clear()
        found = self[word] = len(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array([start for start, _ in found.offsets], np.int64), np.array(found.ids, np.int64)

    def count(self, text: str) -> int:
        if len(text) > CHUNK_CHARS:
            return count_in_chunks(text, self.encode)
        return sum(map(self.__getitem__, text.encode().split()))  # at ASCII white space only


@lru_cache(maxsize=1)
def _counter(file: str) -> Counter:
    return Counter(file)


def token_count(text: Column, file: str) -> Column:
    """Number of tokens of each text, without added special tokens."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(file)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)
