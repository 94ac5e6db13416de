"""Which model is served, and its replacement by one that does better on logged articles.

A register lists every model that was ever served.  A replacement adds one row to it as its
last step, so a job that fails midway leaves the old model in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.plans.reports import read_prediction_log
from newsroute.plans.training import model_of_corpus, saved_model
from newsroute.sources.dictionary import SectionDictionary, load_section_codes
from newsroute.workspace import job_folder, path_exists

SERVED = "number bigint, model string"


def _last_served(spark: SparkSession, register: str) -> tuple[int, str | None]:
    if not path_exists(spark, register):
        return 0, None
    last = spark.read.schema(SERVED).parquet(register).agg(F.max(F.struct("number", "model")).alias("last")).first().last
    return (last.number, last.model) if last else (0, None)


def served_model(spark: SparkSession, register: str) -> str | None:
    """Path of the model that scorers should load, if any was registered."""
    return _last_served(spark, register)[1]


def serve(spark: SparkSession, register: str, model_path: str) -> None:
    """Makes the model at ``model_path`` the one that is served from now on."""
    number, present = _last_served(spark, register)
    if present != model_path:
        spark.createDataFrame([(number + 1, model_path)], SERVED).coalesce(1).write.mode("append").parquet(register)


def mended_and_broken(judged: DataFrame, dictionary: SectionDictionary) -> DataFrame:
    """Per section, how a new prediction changes what the logged one got right or wrong.

    ``judged`` has a true ``label`` with the ``logged`` and the new ``prediction``; a
    null prediction is wrong.  Sections without articles have zeros.
    """
    old, new = (F.coalesce(F.col(name) == F.col("label"), F.lit(False)) for name in ("logged", "prediction"))
    kinds = {"articles": F.lit(True), "old_correct": old, "new_correct": new, "mended": new & ~old, "broken": old & ~new}
    counts = judged.groupBy(F.col("label").alias("code")).agg(*(F.count_if(kind).alias(name) for name, kind in kinds.items()))
    joined = dictionary.frame.join(counts, "code", "left")
    return joined.select("code", "section", *(F.coalesce(name, F.lit(0)).alias(name) for name in kinds))


def replace_model_if_better(
    spark: SparkSession, folder: str, register: str | None = None, model_path: str | None = None
) -> DataFrame:
    """What the new model mends and breaks per section, over all logged articles.

    The new model, by default that of the present corpus, is entered in ``register`` if
    it gets more articles right than the log did.
    """
    work = job_folder(spark, "replace_model")
    model_path = model_path or model_of_corpus(spark, folder)
    model, _ = saved_model(spark, folder, model_path=model_path)
    log = read_prediction_log(spark, folder).where("label is not null")
    articles = log.select(F.coalesce("text", F.lit("")).alias("text"), "label", F.col("prediction").alias("logged"))
    dictionary = load_section_codes(spark, tables.table_path(folder, tables.SECTION_CODES))
    mended_and_broken(model.transform(articles), dictionary).write.parquet(f"{work}/sections")
    sections = spark.read.parquet(f"{work}/sections")
    gain = sections.agg(F.sum(F.col("new_correct") - F.col("old_correct"))).first()[0]
    if gain and gain > 0:
        serve(spark, register or f"{work}/served", model_path)
    return sections
