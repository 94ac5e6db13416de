"""Small made-up documents with nulls, repeats and clashing column names."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, size string, kept string, row string"
SYLLABLES = "ka lo mi nu ser ta vo wen xi yor".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def rows() -> list[tuple]:
    texts = [prose(seed, 60 + seed) for seed in range(40)]
    texts += [texts[3], texts[3].upper(), texts[5] + " end", None, "", "  \n ", "one", "two words", "x" * 3000, prose(99, 9000)]
    texts += ["é " + texts[7], "same line\n" * 40, "a b c\x1fd " * 30, "<|endoftext|> inside " + texts[8]]
    found = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or ""), "a", "b", "c", "d") for i, t in enumerate(texts)]
    return [*found, found[1], found[1], (None, texts[2], None, None, None, None, None, None, None), (None,) * 9]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
