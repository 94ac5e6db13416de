"""Jobs on the message topic read in batch: decoding and decode outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.functions.messages import decode_message

OUTCOME_OK = "ok"


def decoded(records: DataFrame) -> DataFrame:
    """``partition, offset, id, text, label, reason`` for each topic record."""
    return records.select("partition", "offset", decode_message(F.col("value")).alias("m")).select(
        "partition", "offset", "m.id", "m.text", "m.label", "m.reason"
    )


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record decoded as the scorer reads it, or its reject reason."""
    return decoded(tables.load(spark, folder, tables.TOPIC_RECORDS))


def reject_counts(decoded_records: DataFrame) -> DataFrame:
    """Records per decode outcome, with null ids and labels among accepted ones."""
    outcome = F.coalesce(F.col("reason"), F.lit(OUTCOME_OK))
    ok = F.col("reason").isNull()
    return decoded_records.groupBy(outcome.alias("reason")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(ok & F.col("id").isNull(), F.lit(1))).alias("null_id"),
        F.count(F.when(ok & F.col("label").isNull(), F.lit(1))).alias("null_label"),
    )


def message_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records counted by decode outcome, to watch producer quality."""
    return reject_counts(decode_messages(spark, folder))


LATE_HOURS = 48
OFFSETS_PER_SLICE = 1_000_000


def score_topic_by_partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each topic partition that lag its newest, and those delivered after much newer ones.

    The newest record before each one is found within slices of the offsets and
    then across them, so a busy partition is not left to one task.
    """
    records = tables.load(spark, folder, tables.TOPIC_RECORDS).select(
        "partition", "offset", "timestamp", F.floor(F.col("offset") / OFFSETS_PER_SLICE).alias("slice")
    )
    slices = records.groupBy("partition", "slice").agg(F.max("timestamp").alias("newest_here"))
    by_slice = Window.partitionBy("partition").orderBy("slice")
    slices = slices.select(
        "partition",
        "slice",
        F.max("newest_here").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("newest_earlier"),
        F.max("newest_here").over(Window.partitionBy("partition")).alias("newest"),
    )
    before = Window.partitionBy("partition", "slice").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    placed = records.withColumn("newest_before", F.max("timestamp").over(before)).join(slices, ["partition", "slice"])
    late = F.expr(f"INTERVAL {LATE_HOURS} HOURS")
    return placed.groupBy("partition").agg(
        F.count("*").alias("records"),
        F.max("newest").alias("newest"),
        F.count_if(F.col("timestamp") < F.col("newest") - late).alias("behind_newest"),
        F.count_if(F.col("timestamp") < F.greatest("newest_before", "newest_earlier") - late).alias("delivered_late"),
    )
