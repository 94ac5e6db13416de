"""Jobs on the prediction log: typed reading, quality figures and report views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.operators import metrics as M
from newsroute.operators import report as R
from newsroute.operators.positions import row_at
from newsroute.sources.dictionary import SectionDictionary, load_section_codes
from newsroute.sources.predictions import coerce_prediction_log, write_typed_log
from newsroute.workspace import job_folder

# The section browsed when none is named.
DEFAULT_BROWSE_SECTION = "Regional affairs"


def _log(spark: SparkSession, folder: str, keep_raw: bool = False) -> DataFrame:
    return coerce_prediction_log(tables.load(spark, folder, tables.PREDICTION_LOG), keep_raw)


def _dictionary(spark: SparkSession, folder: str) -> SectionDictionary:
    return load_section_codes(spark, tables.table_path(folder, tables.SECTION_CODES))


def _named(spark: SparkSession, folder: str) -> tuple[DataFrame, SectionDictionary]:
    dictionary = _dictionary(spark, folder)
    return R.name_predictions(_log(spark, folder), dictionary), dictionary


def read_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log as typed rows, repeated header lines dropped."""
    return _log(spark, folder)


def compact_prediction_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rewrite the text log as a typed Parquet table and return that table.

    The table at ``target`` is replaced as a whole, so running twice leaves
    the same table.
    """
    target = target or f"{job_folder(spark, 'compact_log')}/log"
    write_typed_log(_log(spark, folder), target)
    return spark.read.parquet(target).select("id", "text", "prediction", "label")


def decode_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """``id, text, section`` for logged predictions that name a dictionary section."""
    return _named(spark, folder)[0]


def unmatched_prediction_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Logged predictions naming no section, counted by the stored prediction text."""
    unmatched = R.unnamed_predictions(_log(spark, folder, keep_raw=True), _dictionary(spark, folder))
    return unmatched.groupBy("raw_prediction").agg(F.count(F.lit(1)).alias("rows"))


def section_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Named predictions per section, in no particular order."""
    return R.section_counts(_named(spark, folder)[0])


def section_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-section counts ranked by name descending, as the report chart orders them."""
    return R.rank_by_name(R.section_counts(_named(spark, folder)[0])).select("section", "articles", "rank")


def article_count(spark: SparkSession, folder: str, section: str | None = None) -> DataFrame:
    """Named predictions overall, or of one section (0 when none match)."""
    return R.count_in_section(_named(spark, folder)[0], section)


def in_section(spark: SparkSession, folder: str, section: str = DEFAULT_BROWSE_SECTION) -> DataFrame:
    """``id, text`` of logged articles predicted for exactly ``section``."""
    named = _named(spark, folder)[0]
    return named.where(F.col("section") == F.lit(section)).select("id", "text")


def browse_section(spark: SparkSession, folder: str, section: str = DEFAULT_BROWSE_SECTION, index: int = 0) -> DataFrame:
    """The article at ``index`` (clamped into range) of a section ordered by id, then text.

    No row when the section has no articles or is not in the dictionary.
    """
    articles = _named(spark, folder)[0].where(F.col("section") == F.lit(section)).select("id", "text")
    at = min(max(index, 0), max(articles.count() - 1, 0))
    return row_at(articles, ["id", "text"], at).select(F.lit(at).alias("position"), "id", "text")


def article_neighbours(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Each named article's position in its section with the previous and next text."""
    named, dictionary = _named(spark, folder)
    work = work or job_folder(spark, "neighbours")
    return R.neighbours(R.section_positions(named, work, dictionary.size))


def empty_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary sections that no logged prediction names."""
    return R.empty_sections(_dictionary(spark, folder), _log(spark, folder))


def correct_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Logged rows whose prediction equals the true label: ``id, text, code``."""
    log = _log(spark, folder)
    return log.where(F.col("label") == F.col("prediction")).select("id", "text", F.col("prediction").alias("code"))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (label, prediction) pair of the log."""
    return M.confusion_counts(_log(spark, folder))


def prediction_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The five quality figures of the log from one confusion aggregate."""
    return M.quality_summary(M.confusion_counts(_log(spark, folder)))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return prediction_quality_summary(spark, folder).select("pairs", "accuracy")


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    return prediction_quality_summary(spark, folder).select("pairs", "error_rate")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    return prediction_quality_summary(spark, folder).select("pairs", "weighted_f1")


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    return prediction_quality_summary(spark, folder).select("pairs", "weighted_recall")


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    return prediction_quality_summary(spark, folder).select("pairs", "weighted_precision")


def per_section_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Support, precision, recall and F1 per code, named by section where known."""
    dictionary = _dictionary(spark, folder)
    metrics = M.class_metrics(M.confusion_counts(_log(spark, folder)))
    return metrics.join(dictionary.join_side(), "code", "left").select(
        "code", "section", "support", "predicted", "correct", "precision", "recall", "f1"
    )
