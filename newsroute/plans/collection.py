"""Collecting a training corpus from landed pages, and dictionary upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.functions.text import compose_text
from newsroute.operators import articles as A
from newsroute.operators.classifier import ClassifierSettings
from newsroute.plans.training import evaluation_row, split_sizes, train_and_save
from newsroute.operators import classifier as C
from newsroute.operators.split import TEST, split_by_hash
from newsroute.sources.corpus import read_corpus_file, write_corpus
from newsroute.sources.dictionary import (
    SectionDictionary,
    load_section_codes,
    read_dictionary_lines,
    validate_section_codes,
    write_section_codes,
)
from newsroute.workspace import job_folder

# Collection schedule used unless told otherwise: weekly periods from this date.
DEFAULT_PERIOD_START = dt.date(2026, 1, 5)
DEFAULT_STEP_DAYS = 7
DEFAULT_ITERATIONS = 10


def _dictionary(spark: SparkSession, folder: str) -> SectionDictionary:
    return load_section_codes(spark, tables.table_path(folder, tables.SECTION_CODES))


def collected_articles(
    pages: DataFrame, dictionary: SectionDictionary, start: dt.date, step_days: int, iterations: int
) -> DataFrame:
    """Kept results of consecutive periods in one scan: ``page_id, pos, period, id, text, label``.

    Each result's period is computed from its UTC publication date, in place
    of one date-range query per period; ids restart on every page.
    """

    def keep(e: F.Column) -> F.Column:
        p = A.period_of(e["published_at"], start, step_days)
        return (p >= 0) & (p < iterations)

    numbered = A.select_and_number(pages, dictionary, keep)
    return numbered.select(
        "page_id",
        "pos",
        A.period_of(F.col("published_at"), start, step_days).alias("period"),
        "id",
        compose_text(F.col("headline"), F.col("body_text"), F.col("trail_text")).alias("text"),
        F.col("code").cast("double").alias("label"),
    )


def collect_training_corpus(
    spark: SparkSession,
    folder: str,
    start: dt.date = DEFAULT_PERIOD_START,
    step_days: int = DEFAULT_STEP_DAYS,
    iterations: int = DEFAULT_ITERATIONS,
    target: str | None = None,
) -> DataFrame:
    """Accumulate articles of ``iterations`` periods into a labelled corpus.

    The corpus is written as ``id|text|label`` files (one header per file);
    rejected results go to a quarantine folder beside it.  Returns the
    collected rows with their page, position and period.
    """
    pages = tables.load(spark, folder, tables.SEARCH_PAGES)
    work = job_folder(spark, "collect")
    target = target or f"{work}/corpus"
    A.result_rejects(A.flatten_articles(pages)).write.mode("overwrite").parquet(f"{work}/quarantine")
    rows = collected_articles(pages, _dictionary(spark, folder), start, step_days, iterations)
    rows.write.mode("overwrite").parquet(f"{work}/rows")
    stored = spark.read.parquet(f"{work}/rows")
    write_corpus(stored.select("id", "text", "label"), target)
    return stored


def corpus_period_counts(
    spark: SparkSession,
    folder: str,
    start: dt.date = DEFAULT_PERIOD_START,
    step_days: int = DEFAULT_STEP_DAYS,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Collected articles per period and dictionary section, zero counts included.

    The period-by-section grid is generated from the dictionary with
    ``sequence`` (no join), then the counts are left-joined onto it.
    """
    dictionary = _dictionary(spark, folder)
    pages = tables.load(spark, folder, tables.SEARCH_PAGES)
    rows = collected_articles(pages, dictionary, start, step_days, iterations)
    counts = rows.groupBy("period", F.col("label").cast("int").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    grid = dictionary.frame.select(
        "section", "code", F.explode(F.sequence(F.lit(0), F.lit(iterations - 1))).alias("period")
    )
    return grid.join(counts, ["period", "code"], "left").select(
        F.col("period").cast("int"), "section", F.coalesce("n", F.lit(0)).cast("bigint").alias("articles")
    )


def retrain_on_collected_corpus(
    spark: SparkSession,
    folder: str,
    start: dt.date = DEFAULT_PERIOD_START,
    step_days: int = DEFAULT_STEP_DAYS,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Collect a corpus, write it, then train, evaluate and save on what was written."""
    settings = ClassifierSettings()
    work = job_folder(spark, "retrain")
    corpus_path = f"{work}/corpus"
    collect_training_corpus(spark, folder, start, step_days, iterations, target=corpus_path)
    dictionary = _dictionary(spark, folder)
    corpus = read_corpus_file(spark, corpus_path)
    split = split_by_hash(corpus, settings.seed, settings.train_percent)
    train_rows, test_rows = split_sizes(split)
    model = train_and_save(spark, split, dictionary, f"{work}/model", settings)
    predictions = C.score(model, split.where(F.col("side") == TEST))
    result = evaluation_row(spark, predictions, train_rows, test_rows)
    return spark.createDataFrame([result.first()], result.schema)


def read_section_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The validated dictionary: ``section, code`` exactly as stored."""
    return _dictionary(spark, folder).frame


def list_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Every section in code order for a section picker: ``position, section, code``."""
    frame = _dictionary(spark, folder).frame
    return frame.select(
        F.row_number().over(Window.orderBy("code")).cast("int").alias("position"), "section", "code"
    )


def write_section_codes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the dictionary as headerless ``name,code`` lines and read it back."""
    source = tables.table_path(folder, tables.SECTION_CODES)
    target = target or f"{job_folder(spark, 'dictionary')}/section_codes"
    from newsroute.sources.dictionary import write_section_codes as write_codes

    write_codes(load_section_codes(spark, source), target, source_path=source)
    return read_dictionary_lines(spark, target)


def grown_dictionary(pages: DataFrame, dictionary: SectionDictionary) -> DataFrame:
    """``section, code, is_new``: the dictionary plus names first seen in pages.

    First sightings are a partial-then-final ``min`` aggregate per name, so a
    name on a third of all results costs no more than any other.  Only the
    new names (a handful) are ranked in one window.
    """
    results = A.article_heads(pages).withColumnRenamed("section_name", "section")
    seen = (
        results.where(F.col("section").isNotNull())
        .groupBy("section")
        .agg(F.min(F.struct("fetched_at", "page_id", "pos")).alias("first"))
    )
    new = seen.join(dictionary.join_side().select("section"), "section", "left_anti")
    top = dictionary.frame.agg(F.max("code").alias("m")).first()["m"]
    top = -1 if top is None else int(top)
    numbered = new.select(
        "section",
        (F.lit(top) + F.row_number().over(Window.orderBy("first.fetched_at", "first.page_id", "first.pos"))).cast(
            "int"
        ).alias("code"),
        F.lit(True).alias("is_new"),
    )
    return dictionary.frame.select("section", "code", F.lit(False).alias("is_new")).unionByName(numbered)


def refresh_section_dictionary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Grow the dictionary with new section names and replace the stored copy.

    The grown dictionary is validated, written as ``name,code`` lines in
    code order to ``target`` (never the path it was read from) and returned.
    """
    source = tables.table_path(folder, tables.SECTION_CODES)
    dictionary = load_section_codes(spark, source)
    grown = grown_dictionary(tables.load(spark, folder, tables.SEARCH_PAGES), dictionary)
    work = job_folder(spark, "refresh_dictionary")
    grown.write.mode("overwrite").parquet(f"{work}/grown")
    stored = spark.read.parquet(f"{work}/grown")
    target = target or f"{work}/section_codes"
    from newsroute.sources.dictionary import write_section_codes as write_codes

    write_codes(validate_section_codes(stored.select("section", "code")), target, source_path=source)
    return stored
