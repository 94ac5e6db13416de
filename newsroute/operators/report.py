"""Report views over scored articles: names, counts, browsing.

Section names come from an equi-join of the predicted code to the
dictionary, broadcast while the dictionary is small.  The true label plays
no part here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsroute.operators.positions import dense_positions, with_neighbours
from newsroute.sources.dictionary import SectionDictionary


def name_predictions(scored: DataFrame, dictionary: SectionDictionary) -> DataFrame:
    """``id, text, section`` for rows whose prediction is a dictionary code."""
    side = dictionary.join_side().select(F.col("code").alias("__code"), "section")
    return scored.join(side, F.col("prediction") == F.col("__code"), "inner").select("id", "text", "section")


def unnamed_predictions(scored: DataFrame, dictionary: SectionDictionary) -> DataFrame:
    """Rows whose prediction is null or no dictionary code."""
    side = dictionary.join_side().select(F.col("code").alias("__code"))
    return scored.join(side, F.col("prediction") == F.col("__code"), "left_anti")


def section_counts(named: DataFrame) -> DataFrame:
    """``section, articles``: rows per named section, sections without rows absent."""
    return named.groupBy("section").agg(F.count(F.lit(1)).alias("articles"))


def rank_by_name(counts: DataFrame) -> DataFrame:
    """Add ``rank`` 1 for the greatest name in binary (code point) order.

    The counts hold at most one row per dictionary section, so the ranking
    window is bounded by the dictionary.
    """
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.col("section").desc())).cast("int"))


def count_in_section(named: DataFrame, section: str | None) -> DataFrame:
    """One row ``section, articles``: all named rows, or those of ``section``."""
    rows = named if section is None else named.where(F.col("section") == F.lit(section))
    return rows.agg(F.count(F.lit(1)).alias("articles")).select(
        F.lit(section).cast("string").alias("section"), F.col("articles").cast("bigint")
    )


def empty_sections(dictionary: SectionDictionary, predictions: DataFrame) -> DataFrame:
    """Dictionary sections no prediction names: ``code, section``.

    The predictions are reduced to their distinct codes first (a partial
    aggregate), so the anti-join only sees a handful of rows.
    """
    used = predictions.where(F.col("prediction").isNotNull()).select(F.col("prediction").alias("code")).distinct()
    return dictionary.frame.join(used, "code", "left_anti").select("code", "section")


def section_positions(named: DataFrame, folder: str, group_limit: int) -> DataFrame:
    """Named rows with ``position`` in their section (by id, then text, nulls
    first) and the section ``size``."""
    return dense_positions(
        named,
        [F.col("id").asc_nulls_first(), F.col("text").asc_nulls_first()],
        folder,
        group=["section"],
        position="position",
        size="size",
        group_limit=group_limit,
    )


def neighbours(positioned: DataFrame) -> DataFrame:
    """Add ``prev_text`` and ``next_text``; the ends of a section point to themselves."""
    linked = with_neighbours(positioned, "text", "__p", "__n")
    return linked.select(
        "section",
        F.col("position").cast("int").alias("position"),
        "id",
        "text",
        F.when(F.col("position") == 0, F.col("text")).otherwise(F.col("__p")).alias("prev_text"),
        F.when(F.col("position") == F.col("size") - 1, F.col("text")).otherwise(F.col("__n")).alias("next_text"),
        F.col("size").cast("bigint").alias("size"),
    )


def section_quality(confusion: DataFrame, dictionary: SectionDictionary) -> DataFrame:
    """Support, predictions, hits, precision and recall of every section (zeros kept)."""
    by_label = confusion.groupBy(F.col("label").alias("code")).agg(F.sum("rows").alias("support"))
    by_prediction = confusion.groupBy(F.col("prediction").alias("code")).agg(
        F.sum("rows").alias("predicted"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows"))).alias("correct")
    )
    joined = dictionary.frame.join(by_label, "code", "left").join(by_prediction, "code", "left")
    counts = joined.select("code", "section", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("support", "predicted", "correct")))
    return counts.select(
        "*",
        F.try_divide("correct", "predicted").alias("precision"),
        F.try_divide("correct", "support").alias("recall"),
    )
