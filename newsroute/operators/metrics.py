"""Quality figures of predictions, all derived from one confusion table.

The confusion table (label, prediction, rows) is a partial-then-final hash
aggregate over the predictions: one pass, and at most classes x classes rows
leave the map side.  Every figure below works on that small table.

For class c: n = rows with label c, p = rows predicted c, tp = rows with both;
N = all rows.  accuracy = sum tp / N; weighted recall = sum (n/N)(tp/n), which
equals accuracy; weighted precision = sum (n/N)(tp/p), a class never
predicted adding 0; weighted F1 = sum (n/N) 2tp/(n+p), which is not the
harmonic mean of the other two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, prediction, rows`` over rows where both are present."""
    return (
        pairs.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
        .groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def per_class(confusion: DataFrame) -> DataFrame:
    """``code, n, p, tp`` for every code seen as a label or a prediction.

    Each confusion cell contributes once as a label and once as a
    prediction; one aggregate over those contributions gives all three
    counts, so the predictions are scanned once.
    """
    same = F.col("label") == F.col("prediction")
    contributions = confusion.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("code"),
                    F.col("rows").alias("n"),
                    F.lit(0).cast("bigint").alias("p"),
                    F.when(same, F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("tp"),
                ),
                F.struct(
                    F.col("prediction").alias("code"),
                    F.lit(0).cast("bigint").alias("n"),
                    F.col("rows").alias("p"),
                    F.lit(0).cast("bigint").alias("tp"),
                ),
            )
        ).alias("c")
    ).select("c.*")
    return contributions.groupBy("code").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("p").cast("bigint").alias("p"), F.sum("tp").cast("bigint").alias("tp")
    )


def quality_summary(confusion: DataFrame) -> DataFrame:
    """One row: pairs, accuracy, error_rate, weighted_recall, weighted_precision, weighted_f1."""
    classes = per_class(confusion)
    n, p, tp = F.col("n"), F.col("p"), F.col("tp")
    total = F.sum(n)
    agg = classes.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("pairs"),
        (F.sum(tp) / total).alias("accuracy"),
        (F.sum(F.when(n > 0, tp)) / total).alias("weighted_recall"),
        (F.sum(F.when(n > 0, n * F.coalesce(F.try_divide(tp, p), F.lit(0.0)))) / total).alias("weighted_precision"),
        (F.sum(F.when(n > 0, 2.0 * tp * n / (n + p))) / total).alias("weighted_f1"),
    )
    has = F.col("pairs") > 0
    return agg.select(
        "pairs",
        F.when(has, F.col("accuracy")).alias("accuracy"),
        F.when(has, 1.0 - F.col("accuracy")).alias("error_rate"),
        F.when(has, F.col("weighted_recall")).alias("weighted_recall"),
        F.when(has, F.col("weighted_precision")).alias("weighted_precision"),
        F.when(has, F.col("weighted_f1")).alias("weighted_f1"),
    )


def class_metrics(confusion: DataFrame) -> DataFrame:
    """``code, support, predicted, correct, precision, recall, f1`` per class."""
    c = per_class(confusion)
    return c.select(
        F.col("code").cast("int").alias("code"),
        F.col("n").alias("support"),
        F.col("p").alias("predicted"),
        F.col("tp").alias("correct"),
        F.try_divide(F.col("tp"), F.col("p")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("n")).cast("double").alias("recall"),
        (2.0 * F.col("tp") / (F.col("n") + F.col("p"))).alias("f1"),
    )
