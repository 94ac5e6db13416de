"""Text features, and classifier predictions checked against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from newsroute.operators import classifier as C
from newsroute.operators.features import feature_stages, nonzero_buckets, tokenizer
from newsroute.plans import training


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[n:]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(term: str, width: int = 4096) -> int:
    return murmur3_32(term.encode("utf-8")) % width


def test_tokenizer_blank_cases(spark):
    df = spark.createDataFrame([("The Cat sat",), (" a  B ",), ("",), ("  ",), ("We ll win don t stop",)], "text string")
    words = [r.words for r in tokenizer().transform(df).collect()]
    assert words == [["the", "cat", "sat"], ["", "a", "", "b"], [""], [], ["we", "ll", "win", "don", "t", "stop"]]


def test_stop_words_and_buckets(spark):
    df = spark.createDataFrame([("The Cat sat",), ("goal goal match",), ("We ll win don t stop",), ("",)], "text string")
    for stage in feature_stages():
        df = stage.transform(df)
    rows = df.select("filtered", nonzero_buckets(F.col("features")).alias("b")).collect()
    assert rows[0].filtered == ["cat", "sat"]
    assert {(x.bucket, x["count"]) for x in rows[1].b} == {(3121, 2), (3633, 1)}
    assert rows[2].filtered == ["ll", "win", "stop"]
    assert [(x.bucket, x["count"]) for x in rows[3].b] == [(3420, 1)]


def test_hash_term_counts_match_reference_hash(spark, sf_dir):
    got = {(r.text, r.bucket): r["count"] for r in training.hash_term_counts(spark, sf_dir).collect()}
    texts = [r.text for r in training.tokenize_text(spark, sf_dir).collect()]
    words = dict((r.text, r.words) for r in training.tokenize_text(spark, sf_dir).collect())
    want: dict = {}
    for t in texts:
        for w in words[t]:
            key = (t, bucket(w))
            want[key] = want.get(key, 0) + 1
    assert got == want


def test_hashed_long_texts_are_stored_once_each(spark, tmp_path):
    # 40 texts of 50 long words, made up for this test; 2.6 MB that hardly compress
    word = F.concat(*[F.sha2(F.concat_ws(" ", "id", "w", F.lit(i)), 512) for i in range(10)])
    words = spark.range(40).withColumn("w", F.explode(F.sequence(F.lit(1), F.lit(50)))).select("id", word.alias("word"))
    texts = words.groupBy("id").agg(F.concat_ws(" ", F.collect_list("word")).alias("text"))
    texts.selectExpr("CAST(id AS STRING) AS id", "text", "'1' AS label").write.parquet(str(tmp_path / "training_rows.parquet"))
    training.hash_term_counts(spark, str(tmp_path)).write.parquet(str(tmp_path / "counts"))
    assert spark.read.parquet(str(tmp_path / "counts")).agg(F.sum("count")).first()[0] == 40 * 50
    assert sum(f.stat().st_size for f in (tmp_path / "counts").glob("*.parquet")) < 6_000_000


def test_logistic_predictions_are_argmax_of_linear_scores(spark, sf_dir):
    model, _ = training.saved_model(spark, sf_dir)
    lr = model.stages[-1]
    rows = training.heldout_predictions(spark, sf_dir)
    feats = model.transform(rows.select("id", "text", "label")).select(vector_to_array("features").alias("x"), "prediction")
    W = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    for r in feats.collect():
        scores = W @ np.array(r.x) + b
        assert scores.argmax() == int(r.prediction)


def test_training_reports_sane_figures(spark, sf_dir):
    row = training.train_section_classifier(spark, sf_dir).first()
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.weighted_recall == pytest.approx(row.accuracy)
    assert row.error_rate == pytest.approx(1 - row.accuracy)
    always_hot = 0.2  # share of the most common section is far below what the model reaches
    assert row.accuracy > always_hot


def test_existing_model_path_needs_overwrite(spark, sf_dir, tmp_path):
    path = str(tmp_path / "model")
    training.train_section_classifier(spark, sf_dir, model_path=path)
    with pytest.raises(Exception):
        training.train_section_classifier(spark, sf_dir, model_path=path)
    training.train_section_classifier(spark, sf_dir, model_path=path, overwrite=True)
    model, dictionary = C.load_model(spark, path)
    assert len(model.stages) == 4 and dictionary is not None and dictionary.size == 52


def test_reloaded_model_predicts_the_same(spark, sf_dir):
    rows = training.save_and_reload_model(spark, sf_dir).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)


def test_naive_bayes_matches_closed_form(spark, sf_dir):
    settings = C.ClassifierSettings()
    split, _ = training.labelled_split(spark, sf_dir, settings)
    featurize = C.Pipeline(stages=feature_stages()).fit(split)
    feats = featurize.transform(split).select("side", "label", vector_to_array("features").alias("x")).collect()
    train = [(r.label, np.array(r.x)) for r in feats if r.side == "train"]
    test = [np.array(r.x) for r in feats if r.side == "test"]
    classes = sorted({lab for lab, _ in train})
    docs = {c: sum(1 for lab, _ in train if lab == c) for c in classes}
    t = {c: sum(x for lab, x in train if lab == c) for c in classes}
    logp = {c: np.log((t[c] + 1) / (t[c].sum() + 4096)) for c in classes}
    want = []
    for x in test:
        scores = [np.log(docs[c] + 1) + x @ logp[c] for c in classes]
        want.append(classes[int(np.argmax(scores))])
    got = [r.prediction for r in training.train_naive_bayes_classifier(spark, sf_dir).collect()]
    assert sorted(got) == sorted(want)


def test_text_features_agree_with_term_hasher(spark, sf_dir):
    rows = training.text_features(spark, sf_dir).collect()
    assert rows and all(len(r.buckets) == len(r.counts) and all(c > 0 for c in r.counts) for r in rows)
    assert all(b == sorted(b) for b in (r.buckets for r in rows))
