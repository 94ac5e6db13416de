"""The served model gives way only to a better one."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsroute import tables
from newsroute.plans import serving
from newsroute.plans.reports import read_prediction_log
from newsroute.plans.training import model_of_corpus, saved_model
from newsroute.sources.dictionary import load_section_codes


def test_counts_equal_a_plain_loop_and_decide_what_is_served(spark, small_dir, tmp_path):
    register = f"{tmp_path}/served"
    serving.serve(spark, register, "old model")
    found = {row.code: row for row in serving.replace_model_if_better(spark, small_dir, register).collect()}

    model, _ = saved_model(spark, small_dir)
    log = read_prediction_log(spark, small_dir).withColumnRenamed("prediction", "logged").where("label is not null").fillna("", "text")
    due = {code: [0] * 5 for code in found}
    for row in model.transform(log).select("label", "logged", "prediction").collect():
        if row.label in due:
            old, new = row.logged == row.label, row.prediction == row.label
            due[row.label] = [a + b for a, b in zip(due[row.label], (1, old, new, new and not old, old and not new))]
    assert len(found) == 52 and {code: list(row[2:]) for code, row in found.items()} == due
    better = sum(row.new_correct for row in found.values()) > sum(row.old_correct for row in found.values())
    assert serving.served_model(spark, register) == (model_of_corpus(spark, small_dir) if better else "old model")


def test_an_equally_good_model_is_not_served(spark, small_dir, tmp_path):
    model, _ = saved_model(spark, small_dir)
    texts = read_prediction_log(spark, small_dir).where("label is not null").fillna("", "text")
    logged = model.transform(texts.drop("prediction")).select("id", "text", "prediction", "label")
    logged.select(*(F.col(name).cast("string") for name in logged.columns)).write.parquet(f"{tmp_path}/prediction_log.parquet")
    for name in (tables.TRAINING_ROWS, tables.SECTION_CODES):
        tables.load(spark, small_dir, name).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    found = serving.replace_model_if_better(spark, str(tmp_path), f"{tmp_path}/served", model_of_corpus(spark, small_dir))
    assert found.where("mended + broken > 0").isEmpty() and serving.served_model(spark, f"{tmp_path}/served") is None


def test_null_predictions_are_wrong(spark, small_dir):
    dictionary = load_section_codes(spark, tables.table_path(small_dir, tables.SECTION_CODES))
    judged = spark.createDataFrame([(1, None, 1.0), (1, 1, None), (1, None, None), (77, 77, 77.0)], "label int, logged int, prediction double")
    found = {row.code: tuple(row[2:]) for row in serving.mended_and_broken(judged, dictionary).collect()}
    assert found.pop(1) == (3, 1, 1, 1, 1) and set(found.values()) == {(0, 0, 0, 0, 0)}
