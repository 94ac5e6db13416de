"""Words, lines and their hashes for whole Arrow batches of texts, in numpy.

A word is a run of bytes other than space and the ASCII controls tab to
carriage return; other white space counts as part of a word.  Texts are taken
in slices of about a megabyte, so memory does not grow with the batch, and a
longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes of terms: digits, letters with A to Z in lower case, and all of other scripts.
_TERM = np.zeros(256, np.uint8)
for _code in [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]:
    _TERM[_code] = _code
_TERM[0x41:0x5B] = _TERM[0x61:0x7B]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
#: Bytes that end a phrase, and with blanks and tabs those that end its words.
_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_PHRASE_WORD = ~_STOP
_PHRASE_WORD[[0x20, 0x09]] = False
_POWERS = np.ones(1, np.uint64)


class Texts(NamedTuple):
    """Neighbouring texts: their UTF-8 bytes, and where each begins (and the last ends)."""

    data: np.ndarray
    bounds: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value per byte over each text."""
        totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(totals[self.bounds])


class Runs(NamedTuple):
    """Words or lines of neighbouring texts, in order."""

    hashes: np.ndarray  # of their bytes
    chars: np.ndarray  # code points in each
    starts: np.ndarray  # byte where each begins
    bounds: np.ndarray  # index of each text's first run (and the end of the last)

    @property
    def text(self) -> np.ndarray:
        """The text that each run belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(texts: pa.Array) -> Iterator[Texts]:
    """The texts in order, about a megabyte at a time; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        yield Texts(data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(length: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < length:
        factors = np.full(max(length, 4096), BASE)
        factors[0] = 1
        _POWERS = np.cumprod(factors, dtype=np.uint64)
    return _POWERS


def _runs(texts: Texts, inside: np.ndarray) -> Runs:
    data, bounds = texts
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = inside[heads]
    at, starts = np.flatnonzero(inside), np.flatnonzero(begins)
    firsts = np.searchsorted(starts, bounds)
    if not len(starts):
        return Runs(np.zeros(0, np.uint64), np.zeros(0, np.int64), starts, firsts)
    own = np.flatnonzero(begins[at])
    place = np.arange(len(at)) - np.repeat(own, np.diff(np.append(own, len(at))))
    data = data[at]
    values = (data.astype(np.uint64) + np.uint64(1)) * _powers(int(place.max()) + 1)[place]
    chars = np.add.reduceat((data & 0xC0) != 0x80, own, dtype=np.int64)
    return Runs(mixed(np.add.reduceat(values, own)), chars, starts, firsts)


def words(texts: Texts) -> Runs:
    return _runs(texts, ~_WHITE[texts.data])


def terms(texts: Texts) -> Runs:
    """Words without ASCII punctuation or case."""
    letters = _TERM[texts.data]
    return _runs(Texts(letters, texts.bounds), letters > 0)


def phrase_words(texts: Texts) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Words with A to Z in lower case, their lengths in bytes, and the number of the phrase that holds each.

    Punctuation and line ends close a phrase, as does the end of a text.
    """
    inside = _PHRASE_WORD[texts.data]
    found = _runs(Texts(_LOWER[texts.data], texts.bounds), inside)
    before = np.append(0, np.cumsum(inside))
    sizes = np.diff(before[np.append(found.starts, len(inside))])
    phrases = np.cumsum(_STOP[texts.data])[found.starts] + found.text
    return found, sizes, phrases


def lines(texts: Texts) -> Runs:
    """Lines between newlines that hold at least one word."""
    found = _runs(texts, texts.data != 0x0A)
    if not len(found.starts):
        return found
    solid = ~_WHITE[texts.data]
    holds = np.add.reduceat(solid, found.starts, dtype=np.int64) > 0
    bounds = np.concatenate([[0], np.cumsum(holds)])[found.bounds]
    return Runs(found.hashes[holds], found.chars[holds], found.starts[holds], bounds)


def repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks keys that occur twice or more in their text, and those seen earlier in it."""
    keys = keys ^ mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, earlier
