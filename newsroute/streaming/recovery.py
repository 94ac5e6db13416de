"""Completes the scorer's log after an outage: finds, scores and appends what it lacks.

The log holds no offsets and ids repeat, so records and log rows are matched by content:
as often as a message came, it has to be in the log.  Only digests and their counts are
shuffled for that; texts are read again for the missed messages alone.  A run that is lost
midway appended nothing or everything, and the next run finds what is still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsroute.operators import classifier as C
from newsroute.plans.messages import decoded
from newsroute.streaming.jobs import SCORED_SCHEMA, read_batches
from newsroute.workspace import job_folder

MESSAGE = ["id", "text", "label"]
#: The part of a log that completes it; the scorer numbers its own batches from 0.
ADDED = "batch=-1"


def _content() -> Column:
    """Equal for equal messages, nulls included."""
    return F.sha2(F.to_json(F.struct(*MESSAGE), {"ignoreNullFields": "false"}).cast("binary"), 256).alias("content")


def missed_messages(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Messages (id, text, label) that came more often than the log holds them, with the difference as ``times``."""
    came, logged = messages.select(_content(), F.lit(1).alias("n")), log.select(_content(), F.lit(-1).alias("n"))
    missed = came.union(logged).groupBy("content").agg(F.sum("n").alias("times")).where("times > 0")
    return messages.select(_content(), *MESSAGE).join(missed, "content").dropDuplicates(["content"]).drop("content")


def complete_log(records: DataFrame, model, target: str) -> DataFrame:
    """Scores the topic records that the log at ``<target>/log`` lacks, appends and returns them.

    Records that are no messages are listed with their reason at ``<target>/missed_rejects``.
    """
    spark = records.sparkSession
    messages = decoded(records)
    rejects = messages.where("reason is not null").select("partition", "offset", "reason")
    rejects.write.mode("overwrite").parquet(f"{target}/missed_rejects")
    log = read_batches(spark, f"{target}/log", SCORED_SCHEMA)
    scored = model.transform(missed_messages(messages.where("reason is null"), log))
    each = F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))
    path = f"{job_folder(spark, 'missed_messages')}/scored"
    scored.withColumn("copy", each).select("id", "text", "prediction", "label").write.parquet(path)
    added = spark.read.schema(SCORED_SCHEMA).parquet(path)
    added.write.mode("append").parquet(f"{target}/log/{ADDED}")
    return added
