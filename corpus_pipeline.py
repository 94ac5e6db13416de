"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept and is stored before the next begins,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute.llm import exact_dedup, mixing, packing, quality_rules, simhash
from newsroute.llm.storage import pick_rows, stored
from newsroute.llm.tokens import tokenizer_file
from newsroute.tables import load


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that every quality rule accepts."""
    return docs.where(quality_rules.passes(quality_rules.repetition("text")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, by a digest index made for this run."""
    return exact_dedup.deduplicate(docs, exact_dedup.DigestIndex(spark))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs).groupBy("group")
    first = F.min_by("row_key", F.struct(F.col("id").isNull(), "id", "row_key")).alias("row_key")
    return pick_rows(docs, groups.agg(first).withColumn("copies", F.lit(1)), "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mixing.schedule(mixing.sized_documents(docs)).groupBy("row_key").agg(F.count("*").alias("copies"))
    return pick_rows(docs, taken, "doc_id", "text", "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their sequences and offsets."""
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
