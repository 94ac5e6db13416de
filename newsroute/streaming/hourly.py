"""Counts of topic records per hour and section, kept while the records arrive.

A record belongs to the hour of its timestamp.  An hour's count is closed once a record
has come that is newer than its end by more than the allowed delay; what arrives for it
after that is counted in a table of its own, so a closed count never changes and no
record is lost.  A batch writes its sums, which are few, and the newest time seen so far.
Nothing is held in memory between batches, and a batch that is run again replaces what
it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.functions.messages import decode_message
from newsroute.sources.dictionary import SectionDictionary, load_section_codes
from newsroute.streaming.jobs import read_batches, run_to_end
from newsroute.streaming.sources import landed_table, open_topic, topic_from_conf
from newsroute.workspace import job_folder

COUNTS = "hour timestamp, section string, records bigint"
NEWEST = "newest timestamp"
HOUR = 3600
ALLOWED_DELAY = dt.timedelta(hours=24)


def _closed(newest: dt.datetime | None, delay: dt.timedelta) -> Column:
    """Whether an hour's count is closed when ``newest`` is the latest timestamp seen."""
    return F.lit(False) if newest is None else F.col("hour") < F.lit(newest - delay - dt.timedelta(seconds=HOUR))


def _newest(spark: SparkSession, target: str, batch_id: int) -> dt.datetime | None:
    """The latest timestamp up to and including a batch."""
    return None if batch_id < 0 else spark.read.schema(NEWEST).parquet(f"{target}/newest/batch={batch_id}").first().newest


def count_hours(records: DataFrame, dictionary: SectionDictionary, target: str, delay: dt.timedelta = ALLOWED_DELAY) -> list[dict]:
    """Counts all waiting records of a stream (value, timestamp) into the tables at ``target``."""
    names = dictionary.join_side().select("section", F.col("code").cast("double").alias("label"))

    def count(batch: DataFrame, batch_id: int) -> None:
        before = _newest(batch.sparkSession, target, batch_id - 1)
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / HOUR) * HOUR).alias("hour")
        sums = batch.select(hour, decode_message(F.col("value")).label.alias("label"), "timestamp").groupBy("hour", "label")
        sums = sums.agg(F.count("*").alias("records"), F.max("timestamp").alias("newest")).persist()
        newest = sums.agg(F.greatest(F.max("newest"), F.lit(before).cast("timestamp")).alias("newest"))
        named = sums.join(names, "label", "left").groupBy("hour", "section").agg(F.sum("records").alias("records"))
        late = _closed(before, delay)
        for name, frame in {"hours": named.where(~late), "late": named.where(late), "newest": newest.coalesce(1)}.items():
            frame.write.mode("overwrite").parquet(f"{target}/{name}/batch={batch_id}")
        sums.unpersist()

    return run_to_end(records.writeStream.foreachBatch(count).option("checkpointLocation", f"{target}/checkpoint"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour", "section").agg(F.sum("records").alias("records"))


def closed_hours(spark: SparkSession, target: str, delay: dt.timedelta = ALLOWED_DELAY) -> DataFrame:
    """Counts that will not change any more; late records are not among them."""
    newest = read_batches(spark, f"{target}/newest", NEWEST).agg(F.max("newest")).first()[0]
    return _summed(read_batches(spark, f"{target}/hours", COUNTS).where(_closed(newest, delay)))


def late_records(spark: SparkSession, target: str) -> DataFrame:
    """Counts of the records that came after their hour was closed."""
    return _summed(read_batches(spark, f"{target}/late", COUNTS))


def all_hours(spark: SparkSession, target: str) -> DataFrame:
    """Closed, open and late counts taken together."""
    return _summed(read_batches(spark, f"{target}/hours", COUNTS).union(read_batches(spark, f"{target}/late", COUNTS)))


def hourly_topic_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Records of the topic per hour and section (null if they name none), late ones included."""
    target = target or job_folder(spark, "hourly_counts")
    topic = topic_from_conf(spark, landed_table(spark, folder, tables.TOPIC_RECORDS))
    count_hours(open_topic(spark, topic), load_section_codes(spark, tables.table_path(folder, tables.SECTION_CODES)), target)
    return all_hours(spark, target)
