"""Quality rules on repetition: how much of a text lies in repeated passages.

Word n-grams of several lengths are hashed by rolling from one length to the
next; a text is rejected when too many of its characters lie in n-grams or
lines that it has already used before.

Null and empty texts have no words and are rejected as too short.  Rows are
judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from newsroute.llm.words import BASE, Runs, Texts, lines, repeats, slices, words

MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5
#: Largest share of a text's word characters in n-grams that occurred earlier in it, by n.
MAX_REPEATED_CHARS = {3: 0.35, 5: 0.30, 10: 0.25}
MAX_LINE_CHARS = 0.30
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["dup_line_chars", *(f"dup_{n}gram_chars" for n in MAX_REPEATED_CHARS)]
MEASURES = StructType()
for _name in COUNTS + SHARES:
    MEASURES.add(_name, LongType() if _name in COUNTS else DoubleType())


def _covered(marks: np.ndarray, n: int, size: int) -> np.ndarray:
    """Words inside the marked windows of n words."""
    steps = np.zeros(size + 1, np.int64)
    at = np.flatnonzero(marks)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + n, -1)
    return np.cumsum(steps[:-1]) > 0


def _per_text(runs: Runs, values: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[runs.bounds])


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Word, symbol and repetition measures of each text."""
    found, rows = words(texts), lines(texts)
    text, size = found.text, len(found.hashes)
    chars = _per_text(found, found.chars)
    _, earlier = repeats(rows.hashes, rows.text)
    all_chars = np.maximum(_per_text(rows, rows.chars), 1)
    out = {
        "n_words": np.diff(found.bounds),
        "word_chars": chars,
        "n_symbols": texts.per_text(_SYMBOLS[texts.data]),
        "n_dup_lines": _per_text(rows, earlier),
        "dup_line_chars": _per_text(rows, earlier * rows.chars) / all_chars,
    }
    rolled = np.zeros(size, np.uint64)
    for n in range(1, max(MAX_REPEATED_CHARS) + 1):
        rolled = rolled[: max(0, size - n + 1)] * BASE + found.hashes[n - 1 :]
        if n not in MAX_REPEATED_CHARS:
            continue
        whole = np.flatnonzero(text[: len(rolled)] == text[n - 1 :])
        again, earlier = np.zeros(len(rolled), bool), np.zeros(len(rolled), bool)
        again[whole], earlier[whole] = repeats(rolled[whole], text[whole])
        if n == 3:
            out["n_repeat_words"] = _per_text(found, _covered(again, n, size))
        out[f"dup_{n}gram_chars"] = _per_text(found, _covered(earlier, n, size) * found.chars) / np.maximum(chars, 1)
    return out


@F.arrow_udf(MEASURES)
def repetition(texts: pa.Array) -> pa.Array:
    """The measures of each text as a struct column."""
    parts = [measure(part) for part in slices(texts)]
    columns = []
    for name in MEASURES.names:
        kind = np.int64 if name in COUNTS else np.float64
        columns.append(pa.array(np.concatenate([np.zeros(0, kind), *(part[name] for part in parts)])))
    return pa.StructArray.from_arrays(columns, names=MEASURES.names)


def too_thin(measures: Column) -> Column:
    """Too few words, or most of them in repeated three-word windows."""
    return (measures.n_words < MIN_WORDS) | (measures.n_repeat_words > MAX_REPEATED_WORDS * measures.n_words)


def passes(measures: Column) -> Column:
    """True for texts that every rule accepts."""
    kept = ~too_thin(measures) & (measures.dup_line_chars <= MAX_LINE_CHARS)
    for n, most in MAX_REPEATED_CHARS.items():
        kept &= measures[f"dup_{n}gram_chars"] <= most
    return kept
