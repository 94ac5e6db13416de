"""Quality figures from the confusion table."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from newsroute.operators.metrics import class_metrics, confusion_counts, quality_summary

PAIRS = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0), (2, 1)]


def test_worked_example(spark):
    df = spark.createDataFrame(PAIRS, "label int, prediction int")
    row = quality_summary(confusion_counts(df)).first()
    assert row.pairs == 8
    assert row.accuracy == pytest.approx(0.5)
    assert row.error_rate == pytest.approx(0.5)
    assert row.weighted_recall == pytest.approx(0.5)
    assert row.weighted_precision == pytest.approx(11 / 24)
    assert row.weighted_f1 == pytest.approx(0.475)


def test_agrees_with_spark_evaluator(spark):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in PAIRS], "label double, prediction double")
    row = quality_summary(confusion_counts(df)).first()
    for metric, value in [("f1", row.weighted_f1), ("weightedPrecision", row.weighted_precision), ("weightedRecall", row.weighted_recall), ("accuracy", row.accuracy)]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert ev.evaluate(df) == pytest.approx(value)


def test_no_pairs_gives_nulls(spark):
    df = spark.createDataFrame([(None, 1), (2, None)], "label int, prediction int")
    row = quality_summary(confusion_counts(df)).first()
    assert row.pairs == 0
    assert row.accuracy is None and row.weighted_f1 is None and row.weighted_precision is None


def test_per_class(spark):
    df = spark.createDataFrame(PAIRS, "label int, prediction int")
    rows = {r.code: r for r in class_metrics(confusion_counts(df)).collect()}
    assert rows[2].predicted == 0 and rows[2].precision is None and rows[2].recall == 0.0
    assert rows[3].support == 0 and rows[3].recall is None and rows[3].f1 == 0.0
    assert rows[0].support == 4 and rows[0].correct == 3 and rows[0].precision == pytest.approx(0.75)
