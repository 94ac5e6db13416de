"""Distributed positions against a brute force, and dictionary rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsroute.operators import positions
from newsroute.operators.positions import dense_positions, row_at
from newsroute.operators.report import neighbours, section_positions
from newsroute.sources.dictionary import (
    DictionaryError,
    read_dictionary_lines,
    read_section_codes_csv,
    validate_section_codes,
    write_section_codes,
)


def order_key(r):
    """id, then text, nulls first."""
    return (r[1] is not None, r[1] if r[1] is not None else 0, r[2] is not None, r[2] or "")


def test_positions_with_a_hot_group(spark, tmp_path):
    # One section holds a third of the rows, many of them identical.
    rows = [("hot", i % 7, f"t{i % 3}") for i in range(300)] + [("cold", i, None) for i in range(600)]
    rows += [("hot", None, "x"), ("hot", None, None)]
    df = spark.createDataFrame(rows, "section string, id bigint, text string").repartition(5)
    out = section_positions(df, str(tmp_path / "pos"), group_limit=2).collect()
    for section in ("hot", "cold"):
        got = sorted(((r.position, r.id, r.text) for r in out if r.section == section))
        want = sorted([r for r in rows if r[0] == section], key=order_key)
        assert [p for p, _, _ in got] == list(range(len(want)))
        assert [(i, t) for _, i, t in got] == [(r[1], r[2]) for r in want]


def test_row_at_any_position_with_a_hot_value(spark, monkeypatch):
    monkeypatch.setattr(positions, "SORTED_ROWS", 6)
    monkeypatch.setattr(positions, "PIVOTS", 4)
    rows = [("s", 5, "same")] * 150 + [("s", i % 90, f"t{i % 5}") for i in range(300)] + [("s", None, "x"), ("s", None, None), ("s", 8, None)]
    df = spark.createDataFrame(rows, "section string, id bigint, text string").repartition(4)
    want = sorted(rows, key=order_key)
    for at in (0, 1, 7, 60, 170, 226, 300, len(rows) - 8, len(rows) - 1):
        assert tuple(row_at(df, ["id", "text"], at).first()) == want[at]


def test_neighbours_across_files(spark, tmp_path):
    rows = [("a", i, f"{i:04}") for i in range(500)]
    df = spark.createDataFrame(rows, "section string, id bigint, text string").repartition(6)
    out = neighbours(section_positions(df, str(tmp_path / "n"), 2)).collect()
    assert len(out) == 500
    assert all((int(r.prev_text), int(r.next_text)) == (max(r.position - 1, 0), min(r.position + 1, 499)) for r in out)


def test_neighbours_stop_at_section_ends(spark, tmp_path):
    rows = [("a", 1, "one"), ("a", 2, "two"), ("a", 3, "three"), ("b", 1, "solo")]
    df = spark.createDataFrame(rows, "section string, id bigint, text string")
    out = {(r.section, r.position): r for r in neighbours(section_positions(df, str(tmp_path / "n"), 2)).collect()}
    assert (out[("a", 0)].prev_text, out[("a", 0)].next_text) == ("one", "two")
    assert (out[("a", 2)].prev_text, out[("a", 2)].next_text) == ("two", "three")
    assert (out[("b", 0)].prev_text, out[("b", 0)].next_text, out[("b", 0)].size) == ("solo", "solo", 1)


def test_global_positions_dense(spark, tmp_path):
    df = spark.range(0, 1000).select(F.col("id").alias("k")).repartition(7)
    out = dense_positions(df, ["k"], str(tmp_path / "g")).collect()
    assert sorted((r.position, r.k) for r in out) == [(i, i) for i in range(1000)]


@pytest.mark.parametrize(
    "rows",
    [
        [("A", 0), ("A", 1)],
        [("A", 0), ("B", 0)],
        [("A", 0), (None, 1)],
        [("A", None)],
    ],
)
def test_dictionary_rejects_repeats_and_nulls(spark, rows):
    with pytest.raises(DictionaryError):
        validate_section_codes(spark.createDataFrame(rows, "section string, code int"))


def test_dictionary_round_trip(spark, tmp_path):
    rows = [("Tech & gadgets", 2), ("Café society", 0), ('Odd, "quoted"', 1), ("Markets ", 3)]
    d = validate_section_codes(spark.createDataFrame(rows, "section string, code int"))
    target = str(tmp_path / "codes")
    write_section_codes(d, target)
    back = read_dictionary_lines(spark, target).collect()
    assert [(r.line, r.section, r.code) for r in back] == [
        (1, "Café society", 0),
        (2, 'Odd, "quoted"', 1),
        (3, "Tech & gadgets", 2),
        (4, "Markets ", 3),
    ]
    assert read_section_codes_csv(spark, target).size == 4
    with pytest.raises(DictionaryError):
        write_section_codes(d, target, source_path=target)
