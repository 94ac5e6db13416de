"""Column functions: number parsing, cleaning, message encoding and decoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsroute.functions import (
    clean_text,
    compose_text,
    decode_message,
    encode_message,
    finite_number,
    whole_code,
    whole_number,
)
from newsroute.functions.time import parse_instant
from newsroute.operators.split import hash_bucket


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_whole_number(spark):
    values = ["7", " 7", "-3", "12.5", "1e3", "abc", "", None, "11.0", "99999999999999999999"]
    assert one_column(spark, values, whole_number) == [7, 7, -3, None, None, None, None, None, None, None]


def test_finite_number(spark):
    values = ["4", " 4", "4.0", "1e3", "NaN", "Infinity", "word", None, "1e999", ".5"]
    assert one_column(spark, values, finite_number) == [4.0, 4.0, 4.0, 1000.0, None, None, None, None, None, 0.5]


def test_whole_code(spark):
    values = ["11.0", "11", "None", "4.5", "x", None, "1e10"]
    assert one_column(spark, values, whole_code) == [11, 11, None, None, None, None, None]


def test_clean_text_examples_and_idempotence(spark):
    values = ["Café", "3.5%", "a\n\tb  c", "<b>Drama</b>", "", None, "we'll see"]
    once = one_column(spark, values, clean_text)
    assert once == ["Caf ", "3 5 ", "a b c", " b Drama b ", "", None, "we ll see"]
    twice = one_column(spark, once, clean_text)
    assert twice == once


def test_compose_text_keeps_spaces_and_nulls(spark):
    # Article fields made up for the test.
    df = spark.createDataFrame(
        [("Late goal!", "City won 2-1.\nFans cheered", "<b>Drama</b>"), ("'Café' prices", "Up 3.5% | we'll see", ""), ("x", None, "z")],
        "h string, b string, t string",
    )
    got = [r[0] for r in df.select(compose_text(F.col("h"), F.col("b"), F.col("t"))).collect()]
    assert got == ["Late goal  City won 2 1 Fans cheered  b Drama b ", " Caf prices Up 3 5 we ll see ", None]


def test_decode_inverts_encode(spark):
    rows = [(0, "Late goal  City won", 11), (5, " cup final ", 4), (7, "", 0)]
    df = spark.createDataFrame(rows, "id bigint, text string, code int")
    enc = df.select(encode_message(F.col("id"), F.col("text"), F.col("code")).alias("v"))
    dec = enc.select(decode_message(F.col("v")).alias("m")).select("m.*").collect()
    assert [(r.id, r.text, r.label, r.reason) for r in dec] == [(i, t, float(c), None) for i, t, c in rows]


def test_decode_rejects_and_loose_fields(spark):
    # Malformed messages and invalid UTF-8 bytes, made up for the test.
    values = [b"5|cup final|11", b"5|cup final|11|extra", b"x|cup final|y", b"5|cup final", b"\xff", None, b" 7|a|11.0"]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in values], "v binary")
    got = [tuple(r) for r in df.select(decode_message(F.col("v")).alias("m")).select("m.*").collect()]
    assert got == [
        (5, "cup final", 11.0, None),
        (5, "cup final", 11.0, None),
        (None, "cup final", None, None),
        (None, None, None, "too_few_fields"),
        (None, None, None, "invalid_utf8"),
        (None, None, None, "null_value"),
        (7, "a", 11.0, None),
    ]


def test_hash_bucket_is_md5_based(spark):
    import hashlib

    ids = [0, 1, 2, 12345, None]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [r[0] for r in df.select(hash_bucket(F.col("id"))).collect()]
    want = [int(hashlib.md5(f"12345:{'' if i is None else i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_instants_with_and_without_seconds_and_fractions(spark):
    values = ["2026-02-05T00:00Z", "2026-02-05T01:00:00+01:00", "2026-02-05T00:00:00.5Z", "2026-02-05T00:00:00.1234567Z", "2026-02-05T00:00:00.123456789Z"]
    found = one_column(spark, [*values, "2026-02-05", "2026-02-05T00:00:00", "", None], lambda c: F.unix_micros(parse_instant(c)))
    midnight = 1_770_249_600_000_000
    assert found == [midnight, midnight, midnight + 500_000, midnight + 123_456, midnight + 123_456, None, None, None, None]
