"""Removal of repeated passages against a plain version."""

from __future__ import annotations

import random

from newsroute.llm import suffix_dedup


def plain(rows: list[tuple]) -> list[tuple]:
    """Rows of id, size, removed, spans and kept."""
    least = suffix_dedup.LEAST
    texts = [(suffix_dedup.NO_ID if i is None else i, i, (text or "").encode()) for i, text in rows]
    first: dict[bytes, int] = {}
    for order, _, data in texts:
        for at in range(len(data) - least + 1):
            string = data[at : at + least]
            first[string] = min(first.get(string, order), order)
    found = []
    for order, i, data in texts:
        gone = [False] * len(data)
        for at in range(len(data) - least + 1):
            if first[data[at : at + least]] < order:
                gone[at : at + least] = [True] * least
        runs = sum(now and not before for before, now in zip([False, *gone], gone))
        found.append((i, len(data), sum(gone), runs, bytes(byte for byte, out in zip(data, gone) if not out)))
    return found


def rows() -> list[tuple]:
    rng = random.Random(8)
    passages = ["".join(rng.choices("abcdé ", k=size)) for size in (49, 50, 51, 80, 200)] + ["x" * 120, "ab" * 60]
    made = []
    for i in range(150):
        parts = ["".join(rng.choices("efgh ü", k=rng.randint(0, 90))) for _ in range(4)]
        made.append((i * 7 % 150, "".join(part + rng.choice([*passages, ""]) for part in parts)))
    odd = [(500, None), (501, ""), (502, "short"), (None, made[3][1]), (None, made[3][1]), (503, made[5][1]), (504, passages[1]), (505, passages[4] * 30)]
    return [*made, *odd, made[9], made[9], (made[9][0], made[10][1])]


def test_removes_what_a_plain_version_removes(spark):
    docs = spark.createDataFrame([(*row, "a", "b") for row in rows()], "doc_id bigint, text string, id string, row string")
    found = suffix_dedup.remove_repeats(docs).collect()
    by_text = lambda row: str(row)
    assert sorted(((r.id, r["size"], r.removed, r.spans, bytes(r.kept)) for r in found), key=by_text) == sorted(plain(rows()), key=by_text)


def test_empty_tables_and_texts_without_repeats(spark, no_docs):
    assert suffix_dedup.remove_repeats(no_docs).count() == 0
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id bigint, text string")
    assert [(r.removed, r.spans) for r in suffix_dedup.remove_repeats(docs).collect()] == [(0, 0), (0, 0)]
