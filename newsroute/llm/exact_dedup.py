"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are first
reduced to one candidate per digest, then an anti-join drops the digests that
the index already holds, and the rest is appended.  The index side of that
join is never shuffled, so a small delivery costs little against a large index.

Texts are equal when they agree after lower-casing A to Z; null counts as the
empty text.  Of equal new texts the largest id stays (null is smallest); of rows
that repeat an id and a text, one stays.  A text that the index has already
stays as it was first indexed, and all its new copies go.

The index is extended before the caller has stored what is new.  A job that may be
lost in between names its delivery: run again under that name, it finds the same
documents new as before.
"""

from __future__ import annotations

import hashlib
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute.llm.storage import stored
from newsroute.workspace import job_folder

DIGEST = "__digest"


def text_digest(text: str) -> Column:
    """SHA-256 in hexadecimal of a text with A to Z in lower case."""
    whole = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(whole) == F.char_length(whole)
    lowered = F.translate(whole, string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(F.when(ascii_only, F.lower(whole)).otherwise(lowered).cast("binary"), 256)


class DigestIndex:
    """Digests of all documents kept so far, with the id and delivery that brought each.

    ``path`` names the folder of an index to open or to create; without it a new
    one is made in the shared job folder.  ``buckets`` must stay the same for the
    life of an index.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.path = path or job_folder(spark, "digest-index")
        self.table = f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:32]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, kept_id BIGINT, delivery STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.path}'"
        )

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, candidates: DataFrame, delivery: str | None = None) -> str:
        """Appends the digests that are new; returns the name of this delivery, by default a fresh one."""
        delivery = delivery or uuid.uuid4().hex
        fresh = candidates.join(self.entries().hint("merge"), "digest", "left_anti")
        fresh = fresh.select("digest", "kept_id", F.lit(delivery).alias("delivery"))
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        return delivery


def find_copies(
    docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text", delivery: str | None = None
) -> DataFrame:
    """One row per document: id, keep_id, group_size (in this delivery), kept, text_sha256."""
    rows = docs.select(F.col(key).alias("id"), text_digest(text).alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "text-digests")
    groups = rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("top"), F.count("*").alias("group_size"))
    delivery = index.add(groups.select("digest", F.col("top.id").alias("kept_id")), delivery)
    known = groups.join(index.entries().hint("merge"), "digest")
    stays = (F.col("delivery") == delivery) & (F.col("row") == F.col("top.row"))
    return rows.join(known, "digest").select(
        F.col("id").alias(key),
        F.col("kept_id").alias("keep_id"),
        "group_size",
        stays.alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def deduplicate(
    docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text", delivery: str | None = None
) -> DataFrame:
    """The whole rows that stay, each new text once.

    Copies are reduced before the shuffle, so a text that fills a third of the
    table still reaches its task as a few rows.
    """
    digests = docs.select(F.col(key).alias("id"), text_digest(text).alias("digest"))
    delivery = index.add(digests.groupBy("digest").agg(F.max("id").alias("kept_id")), delivery)
    order = F.struct(F.col(key), F.xxhash64(text))
    best = docs.groupBy(text_digest(text).alias(DIGEST)).agg(F.max_by(F.struct(*docs.columns), order).alias("row"))
    added = index.entries().where(F.col("delivery") == delivery).select(F.col("digest").alias(DIGEST))
    return best.join(added.hint("merge"), DIGEST, "left_semi").select("row.*")
