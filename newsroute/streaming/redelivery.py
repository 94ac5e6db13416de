"""The topic as a stream without the records that producers delivered again.

A record is a redelivery if its partition holds the same key and value at a smaller
offset, with a timestamp at most ``WITHIN`` away.  Time is cut into spans of that length:
of equal records in one span only the first can be new, so a batch has to compare no
more than one record of each span with those of the two spans beside it.  For later
batches it is enough to remember the earliest and latest time of each content in a span,
however often it came.

Contents are remembered until they are too old for any record that comes at most
``WITHIN`` behind the newest of its partition.  A redelivery that comes later than that
may pass.  New records always pass, and so do those without partition, offset or timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.streaming.jobs import BATCH_RECORDS, TOPIC_COLUMNS, read_batches, run_to_end
from newsroute.streaming.sources import landed_table, open_topic, topic_from_conf
from newsroute.workspace import delete_folder, job_folder

WITHIN = dt.timedelta(hours=48)
RECORDS = "partition int, offset bigint, key binary, value binary, timestamp timestamp"
REMEMBERED = "partition int, content string, span bigint, earliest bigint, latest bigint"
CONTENT = ["partition", "content", "span"]


def _digest(column: str) -> Column:
    return F.coalesce(F.sha2(column, 256), F.lit("null"))


def _seen(records: DataFrame, within: int) -> DataFrame:
    """Place, content and time (in microseconds) of each record, without its bytes."""
    content = F.sha2(F.concat(_digest("key"), F.lit(" "), _digest("value")).cast("binary"), 256)
    at = F.unix_micros("timestamp")
    found = records.select("partition", "offset", content.alias("content"), at.alias("at"), F.floor(at / within).alias("span"))
    return found.dropna()


def _beside(firsts: DataFrame) -> DataFrame:
    """Each row once for its own span and once for either span beside it."""
    spans = F.explode(F.array(F.col("span") - 1, F.col("span"), F.col("span") + 1))
    return firsts.withColumn("first_span", F.col("span")).withColumn("span", spans)


def redelivered(seen: DataFrame, remembered: DataFrame, within: int) -> DataFrame:
    """Partition and offset of the redeliveries of a batch, given what earlier batches held."""
    firsts = seen.groupBy(*CONTENT).agg(F.min(F.struct("offset", "at")).alias("first"))
    firsts = _beside(firsts.select(*CONTENT, F.col("first.offset").alias("first_offset"), F.col("first.at").alias("first_at")))
    pairs = seen.join(firsts, CONTENT)
    same_span, close = F.col("span") == F.col("first_span"), F.abs(F.col("at") - F.col("first_at")) <= within
    again = (
        F.when(same_span & (F.col("offset") > F.col("first_offset")), F.col("offset"))
        .when(~same_span & close & (F.col("offset") < F.col("first_offset")), F.col("first_offset"))
    )
    close = (F.col("earliest") <= F.col("first_at") + within) & (F.col("latest") >= F.col("first_at") - within)
    before = remembered.join(firsts, CONTENT).where(close).select("partition", F.col("first_offset").alias("offset"))
    return pairs.select("partition", again.alias("offset")).where("offset is not null").union(before).distinct()


def remember(seen: DataFrame, remembered: DataFrame, within: int) -> DataFrame:
    """What later batches need to know of this one and of those before it."""
    now = seen.select(*CONTENT, F.col("at").alias("earliest"), F.col("at").alias("latest"))
    spans = now.union(remembered).groupBy(*CONTENT).agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
    newest = now.union(remembered).groupBy("partition").agg(F.max("latest").alias("newest"))
    return spans.join(newest, "partition").where(F.col("latest") >= F.col("newest") - 2 * within).drop("newest")


def pass_new_records(records: DataFrame, target: str, within: dt.timedelta = WITHIN) -> list[dict]:
    """Appends the new records of a stream to ``<target>/records``.

    The stream has to bring each partition in the order of its offsets.  Started again
    with the same ``target`` it goes on where it stopped, and a batch that is run again
    replaces what it wrote.
    """
    micros, written = within // dt.timedelta(microseconds=1), set()

    def memory(batch_id: int) -> str:
        return f"{target}/remembered/batch={batch_id}"

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        remembered = read_batches(spark, memory(batch_id - 1), REMEMBERED)
        seen = _seen(batch, micros).persist()
        new = batch.join(redelivered(seen, remembered, micros), ["partition", "offset"], "left_anti")
        new.select(*TOPIC_COLUMNS).write.mode("overwrite").parquet(f"{target}/records/batch={batch_id}")
        remember(seen, remembered, micros).write.mode("overwrite").parquet(memory(batch_id))
        seen.unpersist()
        written.add(batch_id)
        if batch_id - 2 in written:  # a restart needs the last two at most
            delete_folder(spark, memory(batch_id - 2))
            written.remove(batch_id - 2)

    return run_to_end(records.writeStream.foreachBatch(keep_new).option("checkpointLocation", f"{target}/checkpoint"))


def topic_without_redeliveries(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The records of the topic, each content once within ``WITHIN``.

    A landed topic is read as one batch, because its files need not follow the offsets.
    """
    target = target or job_folder(spark, "new_records")
    source = topic_from_conf(spark, landed_table(spark, folder, tables.TOPIC_RECORDS))
    pass_new_records(open_topic(spark, source, max_records=BATCH_RECORDS if source.kind == "kafka" else None), target)
    return read_batches(spark, f"{target}/records", RECORDS)
