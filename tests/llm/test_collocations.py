"""Phrase counts and scores against a plain version."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsroute.llm import collocations
from newsroute.llm.double_array import DEAD, ROOT, DoubleArray

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows: list[tuple], most: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        total = sum(count for phrase, count in f.items() if len(phrase) == 1)
        often = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= collocations.MIN_COUNT}
        covered = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for phrase, a in often.items():
            if phrase not in covered:
                cuts = [(2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]], total))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def rows() -> list[tuple]:
    rng = random.Random(4)
    made = []
    for i in range(400):
        words = rng.choices("the a New york city of Öl ß and x\x1fy w#1  z".split(" "), k=60)
        words += ["united", "states", "of", "America"] * (i % 3) + ["rare"] * (i % 2)
        text = "".join(word + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for word in words)
        made.append((i, text, ["en", "fr", None][i % 3]))
    return [*made, made[0], made[0], (None, None, "en"), (901, "", "de"), (902, "one", None), (903, "?! \n", "de")]


@pytest.mark.parametrize("phrases", [collocations.TRIE_PHRASES, 40])
def test_collocations_equal_a_plain_version(spark, monkeypatch, phrases):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", phrases)
    docs = spark.createDataFrame([(*row, "k", "c") for row in rows()], "doc_id bigint, text string, lang string, key string, count string")
    found = collocations.top_collocations(docs, 50)
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.select(*columns).collect())) == plain(rows(), 50)


def test_tables_without_phrases(spark, docs, no_docs):
    assert collocations.top_collocations(no_docs, 9).count() == 0
    assert collocations.top_collocations(docs.where("length(text) < 12"), 9).count() == 0


def test_trie_holds_its_sequences_only():
    rng = np.random.default_rng(2)
    numbers = rng.integers(1, 3000, (5000, 4)) * (np.arange(4) < rng.integers(1, 5, (5000, 1)))
    numbers[:2000, 0] = 7  # a state with very many followers
    trie, known = DoubleArray(numbers, 3000), {tuple(filter(None, row)) for row in numbers.tolist()}
    prefixes = {sequence[:n] for sequence in known for n in range(1, 5)}
    tried = np.concatenate([numbers, rng.integers(1, 3000, (5000, 4))])
    states, ends = np.full(len(tried), ROOT, np.int32), {}
    for n in range(4):
        states = np.where(tried[:, n] > 0, trie.step(states, tried[:, n]), DEAD)
        for row, state in zip(tried[:, : n + 1].tolist(), states.tolist()):
            assert (state != DEAD) == (0 not in row and tuple(row) in prefixes)
            if state != DEAD:
                assert ends.setdefault(state, tuple(row)) == tuple(row)
    assert all(ends[state] == tuple(filter(None, row)) for state, row in zip(trie.ends.tolist(), numbers.tolist()))
