"""Text features of the section classifier, built from Spark ML stages.

text -> words: lower-cased, split at every single white-space character
(so double spaces leave empty tokens, which are features too);
words -> filtered: Spark's English stop-word list removed, order and repeats
kept; filtered -> features: raw term counts in hashed buckets (MurmurHash3,
seed 42), no weighting.  The same stages run at training and scoring time.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_FEATURES = 4096
STOP_WORD_LOCALE = "en_US"

#: Well below the 1 MB that Parquet keeps in the dictionary of a column by default.
TEXT_BYTES_PER_PARTITION = 400_000


def tokenizer(input_col: str = "text", output_col: str = "words") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_word_remover(input_col: str = "words", output_col: str = "filtered") -> StopWordsRemover:
    return StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=StopWordsRemover.loadDefaultStopWords("english"),
        locale=STOP_WORD_LOCALE,
    )


def term_hasher(
    input_col: str = "filtered", output_col: str = "features", num_features: int = DEFAULT_NUM_FEATURES
) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def feature_stages(num_features: int = DEFAULT_NUM_FEATURES) -> list:
    """Tokenizer, stop-word remover and term hasher, chained on ``text``."""
    return [tokenizer(), stop_word_remover(), term_hasher(num_features=num_features)]


def nonzero_buckets(features: Column) -> Column:
    """``array<struct<bucket int, count int>>`` of a hashed-count vector's
    non-empty buckets, in bucket order."""
    sparse = F.unwrap_udt(features)
    return F.transform(
        F.arrays_zip(sparse["indices"].alias("bucket"), sparse["values"].alias("count")),
        lambda s: F.struct(s["bucket"].alias("bucket"), s["count"].cast("int").alias("count")),
    )


def distinct_texts(rows: DataFrame) -> DataFrame:
    """Distinct non-null texts; a partial aggregate, so repeats never cross the network twice."""
    return rows.where(F.col("text").isNotNull()).select("text").distinct()


def spread_texts(texts: DataFrame) -> DataFrame:
    """``texts`` in partitions of about ``TEXT_BYTES_PER_PARTITION``, for results that repeat a text on many rows.

    A Parquet file of such a partition holds each text once, in its dictionary.
    With more text the dictionary overflows, and a text is written again on each row.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return texts.repartition(max(math.ceil(total / TEXT_BYTES_PER_PARTITION), 1), "text")
