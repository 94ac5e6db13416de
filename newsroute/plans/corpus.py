"""Jobs on the labelled corpus: typed reading, rejects, splits, storage, balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.functions.messages import encode_key, encode_message
from newsroute.functions.numbers import finite_number, whole_number
from newsroute.operators.split import DEFAULT_SEED, split_at_random, split_by_hash
from newsroute.sources.corpus import coerce_training_rows, is_header, read_corpus_file, write_corpus
from newsroute.sources.dictionary import SectionDictionary, load_section_codes
from newsroute.workspace import job_folder

REJECT_NULL_TEXT = "null_text"
REJECT_BAD_LABEL = "bad_label"
REJECT_UNKNOWN_LABEL = "unknown_label"
REJECT_NULL_ID = "null_id"
REJECT_PIPE_IN_TEXT = "pipe_in_text"
REJECT_FRACTIONAL_LABEL = "fractional_label"

_LONG_LIMIT = 9.2e18


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.TRAINING_ROWS)


def _dictionary(spark: SparkSession, folder: str) -> SectionDictionary:
    return load_section_codes(spark, tables.table_path(folder, tables.SECTION_CODES))


def with_training_reason(rows: DataFrame, dictionary: SectionDictionary) -> DataFrame:
    """Typed rows with ``reason`` (null when trainable).

    A row trains when its text is present and its label is a whole number
    equal to a dictionary code.  The label is checked by a left join against
    the (broadcast) dictionary codes.
    """
    codes = dictionary.join_side().select(F.col("code").cast("double").alias("__code"))
    joined = rows.join(codes, F.col("label") == F.col("__code"), "left")
    reason = (
        F.when(F.col("text").isNull(), F.lit(REJECT_NULL_TEXT))
        .when(F.col("label").isNull(), F.lit(REJECT_BAD_LABEL))
        .when(F.col("__code").isNull(), F.lit(REJECT_UNKNOWN_LABEL))
    )
    return joined.withColumn("reason", reason).drop("__code")


def trainable_rows(rows: DataFrame, dictionary: SectionDictionary) -> DataFrame:
    """``id, text, label`` rows a classifier can learn from."""
    return with_training_reason(rows, dictionary).where(F.col("reason").isNull()).select("id", "text", "label")


def read_training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as typed ``id, text, label`` rows, repeated headers dropped."""
    return coerce_training_rows(_raw(spark, folder))


def rejected_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows training leaves out, with the first reason that applies."""
    rows = (
        _raw(spark, folder)
        .where(~is_header())
        .select(
            whole_number("id").alias("id"),
            F.col("text"),
            finite_number("label").alias("label"),
            F.col("label").alias("raw_label"),
        )
    )
    judged = with_training_reason(rows, _dictionary(spark, folder))
    return judged.where(F.col("reason").isNotNull()).select("id", "text", "raw_label", "reason")


def _trainable(spark: SparkSession, folder: str) -> DataFrame:
    return trainable_rows(read_training_corpus(spark, folder), _dictionary(spark, folder))


def split_corpus_hash(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, train_percent: int = 80) -> DataFrame:
    """Trainable rows with a stable hash-of-id side."""
    return split_by_hash(_trainable(spark, folder), seed, train_percent).select("id", "text", "label", "side")


def split_corpus_random(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, train_weight: float = 0.8) -> DataFrame:
    """Trainable rows with a per-row random side (about 80/20)."""
    return split_at_random(_trainable(spark, folder), train_weight, seed).select("id", "text", "label", "side")


def corpus_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trainable rows per dictionary section with their share (zeros kept).

    The counts are a partial aggregate by label joined to the dictionary;
    the share window runs over one row per section.
    """
    dictionary = _dictionary(spark, folder)
    counts = _trainable(spark, folder).groupBy(F.col("label").cast("int").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    per_section = dictionary.frame.join(counts, "code", "left").select(
        "code", "section", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy())
    return per_section.select("code", "section", "rows", F.when(total > 0, F.col("rows") / total).alias("share"))


def write_training_corpus(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the typed corpus as ``id|text|label`` files and read them back.

    Rows with a missing field or a delimiter in the text go to a quarantine
    folder beside the files instead.
    """
    work = job_folder(spark, "corpus_files")
    target = target or f"{work}/corpus"
    write_corpus(read_training_corpus(spark, folder), target, rejects_path=f"{work}/rejects")
    return read_corpus_file(spark, target)


def encode_corpus_messages(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Corpus rows as topic messages ``key, value`` to replay them through scoring.

    Rows without an id, with null text or a pipe in it, or with a label that
    is not a whole number are quarantined with a reason.
    """
    rows = read_training_corpus(spark, folder)
    whole = (F.col("label") == F.floor("label")) & (F.abs("label") < F.lit(_LONG_LIMIT))
    reason = (
        F.when(F.col("id").isNull(), F.lit(REJECT_NULL_ID))
        .when(F.col("text").isNull(), F.lit(REJECT_NULL_TEXT))
        .when(F.col("text").contains("|"), F.lit(REJECT_PIPE_IN_TEXT))
        .when(F.col("label").isNull(), F.lit(REJECT_BAD_LABEL))
        .when(~whole, F.lit(REJECT_FRACTIONAL_LABEL))
    )
    tagged = rows.withColumn("reason", reason)
    quarantine = quarantine or f"{job_folder(spark, 'encode_corpus')}/rejects"
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    good = tagged.where(F.col("reason").isNull())
    return good.select(
        encode_key(F.col("id")).alias("key"),
        encode_message(F.col("id"), F.col("text"), F.col("label").cast("bigint")).alias("value"),
    )
