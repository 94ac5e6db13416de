"""Jobs that watch the section classifier: what it predicts over time, and why."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.functions.messages import decode_message, encode_message
from newsroute.functions.text import compose_text
from newsroute.functions.time import day_number, utc_day_number
from newsroute.operators import articles as A
from newsroute.operators import classifier as C
from newsroute.operators.features import term_hasher
from newsroute.operators.split import TRAIN
from newsroute.plans.training import labelled_split, saved_model
from newsroute.sources.dictionary import SectionDictionary, load_section_codes
from newsroute.workspace import job_folder

DEFAULT_CUTOFF = dt.date(2026, 3, 2)


def _dictionary(spark: SparkSession, folder: str) -> SectionDictionary:
    return load_section_codes(spark, tables.table_path(folder, tables.SECTION_CODES))


def feed_articles(spark: SparkSession, folder: str, dictionary: SectionDictionary) -> DataFrame:
    """``day, id, text, label`` of every publishable result, read as the scorer reads its message.

    ``day`` counts from 1970-01-01 by the UTC date of publication.
    """
    numbered = A.select_and_number(tables.load(spark, folder, tables.SEARCH_PAGES), dictionary, lambda e: F.lit(True))
    text = compose_text(F.col("headline"), F.col("body_text"), F.col("trail_text"))
    message = decode_message(encode_message(F.col("id"), text, F.col("code"))).alias("m")
    return numbered.select(utc_day_number("published_at").alias("day"), message).select("day", "m.id", "m.text", "m.label")


def _date(day: F.Column) -> F.Column:
    return F.date_from_unix_date(day.cast("int"))


def section_share_by_day(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Each predicted section's share of a publication day's articles."""
    dictionary = _dictionary(spark, folder)
    model, _ = saved_model(spark, folder, model_path=model_path)
    scored = model.transform(feed_articles(spark, folder, dictionary))
    counts = scored.groupBy("day", F.col("prediction").cast("int").alias("code")).agg(F.count("*").alias("articles"))
    named = counts.join(dictionary.join_side(), "code", "left").groupBy("day", "section").agg(F.sum("articles").alias("articles"))
    of_day = F.sum("articles").over(Window.partitionBy("day"))
    return named.withColumn("day_articles", of_day).select(
        _date(F.col("day")).alias("day"), "section", "articles", "day_articles", (F.col("articles") / F.col("day_articles")).alias("share")
    )


def model_ageing_by_week(
    spark: SparkSession, folder: str, cutoff: dt.date = DEFAULT_CUTOFF, step_days: int = 7, model_path: str | None = None
) -> DataFrame:
    """Accuracy in each later period of a classifier that knows only articles before ``cutoff``.

    Without earlier articles there is nothing to train on, and no period is judged.
    """
    dictionary = _dictionary(spark, folder)
    work = job_folder(spark, "model_ageing")
    feed_articles(spark, folder, dictionary).write.parquet(f"{work}/articles")
    articles = spark.read.parquet(f"{work}/articles")
    period = F.floor((F.col("day") - day_number(cutoff)) / step_days)
    earlier, later = articles.where(F.col("day") < day_number(cutoff)), articles.where(F.col("day") >= day_number(cutoff))
    if earlier.isEmpty():
        return spark.createDataFrame([], "period_start date, articles bigint, correct bigint, accuracy double")
    model = C.fit(C.logistic_pipeline(), earlier)
    C.save_model(model, model_path or f"{work}/model", dictionary)
    judged = model.transform(later).groupBy(period.alias("period"))
    judged = judged.agg(F.count("*").alias("articles"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    start = _date(F.col("period") * step_days + day_number(cutoff))
    return judged.select(start.alias("period_start"), "articles", "correct", (F.col("correct") / F.col("articles")).alias("accuracy"))


def telling_terms_per_section(spark: SparkSession, folder: str, k: int = 20, model_path: str | None = None) -> DataFrame:
    """The ``k`` terms of each section's training texts that weigh most for it in the saved model."""
    settings = C.ClassifierSettings()
    model, _ = saved_model(spark, folder, settings, model_path)
    split, dictionary = labelled_split(spark, folder, settings)
    words, stop_words, hasher, last = model.stages
    texts = split.where(F.col("side") == TRAIN).select("label", F.coalesce("text", F.lit("")).alias("text"))
    tokens = stop_words.transform(words.transform(texts))
    terms = tokens.select(F.col("label").cast("int").alias("code"), F.explode(hasher.getInputCol()).alias("term"))
    terms = terms.groupBy("code", "term").agg(F.count("*").alias("uses"))
    hashed = term_hasher("terms", "hashed", hasher.getNumFeatures()).transform(terms.withColumn("terms", F.array("term")))
    bucket = F.unwrap_udt("hashed")["indices"][0]
    # One row of weights per section; for two sections the model stores only that of the second.
    rows = last.coefficientMatrix.toArray()
    rows = [-rows[0], rows[0]] if last.numClasses == 2 and len(rows) == 1 else rows
    weights = [(code, row.tolist()) for code, row in enumerate(rows)]
    weights = spark.createDataFrame(weights, "code int, weights array<double>")
    weighed = hashed.withColumn("bucket", bucket).join(weights, "code").withColumn("weight", F.col("weights")[F.col("bucket")])
    order = Window.partitionBy("code").orderBy(F.desc("weight"), F.desc("uses"), "term")
    top = weighed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(dictionary.join_side(), "code").select("section", "term", "rank", "weight", "uses")
