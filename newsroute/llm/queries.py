"""Each corpus operator applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsroute.llm import (
    centroids,
    collocations,
    exact_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
)
from newsroute.llm.tokens import tokenizer_file
from newsroute.tables import load

SHARDS = 40
COMPONENTS = 64
TOP_PHRASES = 2000
TOKEN_LIMIT = 2048
GOOD_FROM = 0.3
TOXIC_FROM = 0.7


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "documents")


def _fold(key: str, folds: int) -> Column:
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def _labels(spark: SparkSession, folder: str, label: str, held_out: Column) -> DataFrame:
    """Labels to learn from: all but those of the held-out fold."""
    return load(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text; a fifth of the labels is held out to test that."""
    docs, held_out = _documents(spark, folder), F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    model = quality_classifier.fit_quality(docs, _labels(spark, folder, "quality", held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of each document, and whether the rules keep it."""
    measured = _documents(spark, folder).select("doc_id", quality_rules.repetition("text").alias("m"))
    verdicts = quality_rules.too_thin(F.col("m")).alias("base_failed"), quality_rules.passes(F.col("m")).alias("kept")
    return measured.select("doc_id", "m.*", *verdicts)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.packed_documents(_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds the context limit."""
    tokens = token_counts.token_count(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = _documents(spark, folder).select("doc_id", n_bytes.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document's text, by a new digest index."""
    return exact_dedup.find_copies(_documents(spark, folder), exact_dedup.DigestIndex(spark))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document, with shards of nearly equal bytes."""
    placed = sharding.assign_shards(_documents(spark, folder), SHARDS)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", law, "shard", "slot", grown)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels is held out to test that."""
    docs, held_out = _documents(spark, folder), F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    model = toxicity.fit_toxicity(docs, _labels(spark, folder, "toxic", held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of known formats, and all spans as kind:start:end."""
    found = secret_scan.secrets(_documents(spark, folder)).withColumnRenamed("id", "doc_id")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.filter("found", lambda s: s.kind.isin(*secret_scan.KNOWN)))
    return found.select(
        "doc_id", *map(of, secret_scan.KNOWN), F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(_documents(spark, folder))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    sized = mixing.sized_documents(_documents(spark, folder))
    taken = mixing.schedule(sized).groupBy("row").agg(F.sum("size").alias("taken"))
    return sized.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of each usable embedding, with its cluster's figures."""
    found = centroids.cluster(load(spark, folder, "embeddings"), "vec_id", "embedding", COMPONENTS)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    inertia = F.sum("inertia").over(Window.partitionBy())  # over one row for each cluster
    clusters = found.centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), inertia.alias("inertia"), digest.alias("centroid_sha256"))
    return found.members.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    found = collocations.top_collocations(_documents(spark, folder), TOP_PHRASES)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one has, and a digest of what is left."""
    found = suffix_dedup.remove_repeats(_documents(spark, folder))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_bytes"),
        F.col("removed").alias("n_removed"),
        F.col("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
