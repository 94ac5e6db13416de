"""Streaming jobs, each run to completion on what is available (``availableNow``).

A production deployment runs the same plans with a processing-time trigger;
the checkpoint folder is what makes a restart resume where the last
committed batch ended.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsroute import tables
from newsroute.operators import articles as A
from newsroute.functions.messages import decode_message
from newsroute.operators import classifier as C
from newsroute.operators import metrics as M
from newsroute.operators import report as R
from newsroute.plans.messages import decoded
from newsroute.plans.pages import DEFAULT_END, DEFAULT_START, publish_feed_messages, publishable_messages
from newsroute.plans.training import model_of_corpus, saved_model
from newsroute.sources.dictionary import SectionDictionary, load_section_codes
from newsroute.sources.predictions import coerce_prediction_log
from newsroute.streaming.sources import TopicSource, landed_table, open_table_stream, open_topic, topic_from_conf
from newsroute.workspace import job_folder, path_exists

TOPIC_COLUMNS = ["partition", "offset", "key", "value", "timestamp"]
DECODED_SCHEMA = "partition int, offset bigint, id bigint, text string, label double, reason string"


def _dictionary(spark: SparkSession, folder: str) -> SectionDictionary:
    return load_section_codes(spark, tables.table_path(folder, tables.SECTION_CODES))


def _topic(spark: SparkSession, folder: str) -> TopicSource:
    return topic_from_conf(spark, landed_table(spark, folder, tables.TOPIC_RECORDS))


def run_to_end(writer) -> list[dict]:
    """Start a stream with an ``availableNow`` trigger, wait for it, return its progress."""
    return run_all_to_end([writer])


def run_all_to_end(writers: list) -> list[dict]:
    """Like ``run_to_end`` for streams that run side by side; if one fails, the others are stopped."""
    queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return [p for query in queries for p in query.recentProgress]


def per_batch_folders(target: str, transform: Callable[[DataFrame], dict[str, DataFrame]]):
    """A ``foreachBatch`` function writing each output of a batch to
    ``<target>/<output>/batch=<id>``, overwriting: a replayed batch replaces
    its earlier files, so the outputs stay exactly-once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, frame in transform(batch).items():
                frame.write.mode("overwrite").parquet(f"{target}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Everything written by ``per_batch_folders`` under ``folder``."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, folder):  # no batch has run yet
        return empty
    return spark.read.schema(empty.schema).parquet(folder).select(*empty.columns)


def latest_complete_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table written by the last batch of a complete-mode stream."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    ids = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(path) if s.getPath().getName().startswith("batch=")]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch={max(ids)}").select(*spark.createDataFrame([], schema).columns)


# --- Landing and decoding the topic ------------------------------------------------------------


def land_topic(
    spark: SparkSession, source: TopicSource, target: str, checkpoint: str, max_records_per_file: int | None = None
) -> list[dict]:
    """Copy topic records to Parquet files at ``target``, exactly once.

    The file sink commits each batch in its log; the checkpoint holds the
    source offsets, so a restart resumes after the last committed batch.
    """
    records = open_topic(spark, source).select(*TOPIC_COLUMNS)
    writer = records.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    return run_to_end(writer.outputMode("append"))


def read_topic_records(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Land every record of the topic once: ``partition, offset, key, value, timestamp``."""
    work = work or job_folder(spark, "topic_landing")
    land_topic(spark, _topic(spark, folder), f"{work}/records", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/records").select(*TOPIC_COLUMNS)


#: A landed topic is decoded by so many streams side by side.  Shares that have been
#: landed are read by their number, so a smaller figure needs a new work folder.
PACED_STREAMS = 8


def land_shares(spark: SparkSession, source: TopicSource, target: str, checkpoint: str, max_records: int) -> None:
    """Copy topic records to ``<target>/batch=<id>/share=<n>``, in files of at most ``max_records`` rows.

    There is a share for each of the ``PACED_STREAMS``.  A replayed batch
    replaces its earlier files, so every record is landed once.
    """
    share = F.pmod(F.xxhash64("partition", "offset"), F.lit(PACED_STREAMS))

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.withColumn("share", share).write.mode("overwrite").option("maxRecordsPerFile", max_records)
        writer.partitionBy("share").parquet(f"{target}/batch={batch_id}")

    records = open_topic(spark, source).select(*TOPIC_COLUMNS)
    run_to_end(records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def paced_decode(spark: SparkSession, source: TopicSource, max_records: int, target: str, checkpoint: str):
    """A stream writer that decodes the topic with at most ``max_records`` records per micro-batch.

    Each batch goes to ``<target>/batch=<id>`` and replaces what an earlier try left there.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    messages = decoded(open_topic(spark, source, max_records=max_records))
    return messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def paced_message_decoding(
    spark: SparkSession, folder: str, max_records: int = 500, work: str | None = None
) -> DataFrame:
    """Decode the topic as rate-bounded streams and return the decoded records.

    From Kafka, ``maxOffsetsPerTrigger`` bounds each batch.  From files, the
    records are first landed in files of at most ``max_records`` rows, and
    each batch admits one file.  A small batch is mostly waiting for its
    checkpoint, so ``PACED_STREAMS`` streams share the files; at most that many
    batches are in work at any time.
    """
    work = work or job_folder(spark, "paced_decoding")
    source = _topic(spark, folder)
    if source.kind == "kafka":
        shares = [source]
    else:
        land_shares(spark, source, f"{work}/landed", f"{work}/landing_checkpoint", max_records)
        shares = [TopicSource(kind="parquet", path=f"{work}/landed/batch=*/share={n}") for n in range(PACED_STREAMS)]
    progress = run_all_to_end(
        [
            paced_decode(spark, share, max_records, f"{work}/decoded/share={n}", f"{work}/checkpoints/{n}")
            for n, share in enumerate(shares)
        ]
    )
    biggest = max([p["numInputRows"] for p in progress] or [0])
    if biggest > max_records:
        raise RuntimeError(f"a micro-batch read {biggest} records, above the bound of {max_records}")
    return read_batches(spark, f"{work}/decoded", DECODED_SCHEMA)


# --- Scoring the topic ------------------------------------------------------------------------

SCORED_SCHEMA = "id bigint, text string, prediction double, label double"
REJECT_SCHEMA = "partition int, offset bigint, reason string"


#: Bounds of one scoring batch, so that a backlog is worked off in parts.
BATCH_RECORDS = 1_000_000
BATCH_FILES = 64


def scoring(records: DataFrame, model, target: str, checkpoint: str):
    """A stream writer that decodes and scores topic records.

    Predictions are appended to ``<target>/log`` and rejected records, with
    their partition and offset, to ``<target>/rejects``.  The model is loaded
    by the caller once, before the stream starts.  Set a trigger and start it,
    or let ``run_to_end`` work off what there is.
    """
    messages = decoded(records)

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        ok = batch.where(F.col("reason").isNull())
        return {
            "log": C.score(model, ok).select("id", "text", "prediction", "label"),
            "rejects": batch.where(F.col("reason").isNotNull()).select("partition", "offset", "reason"),
        }

    return messages.writeStream.foreachBatch(per_batch_folders(target, split)).option("checkpointLocation", checkpoint)


def score_records(records: DataFrame, model, target: str, checkpoint: str) -> list[dict]:
    """Score the records that are there, and return the progress of the batches."""
    return run_to_end(scoring(records, model, target, checkpoint))


def keep_scoring(
    spark: SparkSession, folder: str, model_path: str, target: str, every: str = "10 seconds", max_files: int = BATCH_FILES
) -> StreamingQuery:
    """Start to score the topic with the model at ``model_path``, until the query is stopped.

    Restarted with the same ``target``, it goes on where it stopped.
    """
    model, _ = C.load_model(spark, model_path)
    source = _topic(spark, folder)
    bound = {"max_records": BATCH_RECORDS} if source.kind == "kafka" else {"max_files": max_files}
    writer = scoring(open_topic(spark, source, **bound), model, target, f"{target}/checkpoint")
    return writer.trigger(processingTime=every).start()


def score_message_stream(
    spark: SparkSession, folder: str, work: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Score every topic record with the saved model; return the prediction log."""
    work = work or job_folder(spark, "score_stream")
    model, _ = saved_model(spark, folder, model_path=model_path)
    source = _topic(spark, folder)
    bound = {"max_records": BATCH_RECORDS} if source.kind == "kafka" else {"max_files": BATCH_FILES}
    score_records(open_topic(spark, source, **bound), model, work, f"{work}/checkpoint")
    return read_batches(spark, f"{work}/log", SCORED_SCHEMA).select("id", "text", "prediction", "label")


def report_scored_topic(
    spark: SparkSession, folder: str, model_path: str | None = None, work: str | None = None, every: str = "0 seconds"
) -> DataFrame:
    """Score what the topic holds with a saved model, then report quality per section from the log."""
    work = work or job_folder(spark, "report_scored_topic")
    query = keep_scoring(spark, folder, model_path or model_of_corpus(spark, folder), work, every)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    log = coerce_prediction_log(read_batches(spark, f"{work}/log", SCORED_SCHEMA))
    counts = log.groupBy("label", "prediction").agg(F.count("*").alias("rows"))
    return R.section_quality(counts, _dictionary(spark, folder))


def live_predicted_section_counts(
    spark: SparkSession, folder: str, work: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Per-section prediction counts of the scored topic, kept current per micro-batch.

    The state is one row per section; the dictionary joins as a static
    (broadcast) side.
    """
    work = work or job_folder(spark, "live_predicted_counts")
    model, stored = saved_model(spark, folder, model_path=model_path)
    dictionary = stored or _dictionary(spark, folder)
    messages = decoded(open_topic(spark, _topic(spark, folder))).where(F.col("reason").isNull())
    named = R.name_predictions(C.score(model, messages), dictionary)
    counts = named.groupBy("section").agg(F.count(F.lit(1)).alias("articles"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(per_batch_folders(work, lambda b: {"counts": b}))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    run_to_end(writer)
    return latest_complete_table(spark, f"{work}/counts", "section string, articles bigint")


# --- Live views of the prediction log ----------------------------------------------------------


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_prediction_log(open_table_stream(spark, folder, tables.PREDICTION_LOG))


def live_section_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per-section totals of the prediction log read as a stream (complete output)."""
    work = work or job_folder(spark, "live_section_counts")
    named = R.name_predictions(_log_stream(spark, folder), _dictionary(spark, folder))
    counts = named.groupBy("section").agg(F.count(F.lit(1)).alias("articles"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(per_batch_folders(work, lambda b: {"counts": b}))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    run_to_end(writer)
    return latest_complete_table(spark, f"{work}/counts", "section string, articles bigint")


def live_confusion_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Label-by-prediction counts of the prediction log read as a stream."""
    work = work or job_folder(spark, "live_confusion")
    counts = M.confusion_counts(_log_stream(spark, folder))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(per_batch_folders(work, lambda b: {"counts": b}))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    run_to_end(writer)
    return latest_complete_table(spark, f"{work}/counts", "label int, prediction int, rows bigint")


# --- Publishing pages as they land -------------------------------------------------------------

MESSAGE_SCHEMA = "page_id bigint, pos int, id bigint, code int, key binary, value binary"


def stream_publish_pages(
    spark: SparkSession,
    folder: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    work: str | None = None,
) -> DataFrame:
    """Publish messages from pages as they land, one replay-safe folder per batch.

    Numbering works on each page's own results array, so the plan is
    map-only and legal on a stream.
    """
    work = work or job_folder(spark, "stream_publish")
    dictionary = _dictionary(spark, folder)
    pages = open_table_stream(spark, folder, tables.SEARCH_PAGES)

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "messages": publishable_messages(batch, dictionary, start, end),
            "quarantine": A.page_rejects(batch).unionByName(A.result_rejects(A.flatten_articles(batch))),
        }

    writer = pages.writeStream.foreachBatch(per_batch_folders(work, outputs)).option(
        "checkpointLocation", f"{work}/checkpoint"
    )
    run_to_end(writer)
    return read_batches(spark, f"{work}/messages", MESSAGE_SCHEMA)


def score_feed_pages(
    spark: SparkSession,
    folder: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    work: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Publish messages from landed pages to a key/value file sink, then score
    that sink as a stream and append one log row per message.

    Result: ``page_id, pos, id, text, label, prediction``.
    """
    work = work or job_folder(spark, "score_feed")
    publish_feed_messages(spark, folder, start, end, sink=f"{work}/topic", quarantine=f"{work}/quarantine")
    model, _ = saved_model(spark, folder, model_path=model_path)
    published = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{work}/topic")
    parsed = published.select("page_id", "pos", decode_message(F.col("value")).alias("m")).select(
        "page_id", "pos", "m.id", "m.text", "m.label", "m.reason"
    )

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        ok = batch.where(F.col("reason").isNull())
        scored = model.transform(ok.select("page_id", "pos", "id", "text", "label"))
        return {"log": scored.select("page_id", "pos", "id", "text", "label", "prediction")}

    writer = parsed.writeStream.foreachBatch(per_batch_folders(work, outputs)).option(
        "checkpointLocation", f"{work}/checkpoint"
    )
    run_to_end(writer)
    return read_batches(
        spark, f"{work}/log", "page_id bigint, pos int, id bigint, text string, label double, prediction double"
    )

