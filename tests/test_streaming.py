"""Streams equal batch, respect their rate bound, and survive a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from newsroute.plans.messages import decode_messages
from newsroute.plans.reports import confusion_counts, section_counts
from newsroute.streaming import jobs as J
from newsroute.streaming.sources import TopicSource
from tests.frames import spark_rows


def split_topic(spark, sf_dir, folder, parts=4):
    """Copy the topic table into several files so a stream sees several batches."""
    spark.read.parquet(os.path.join(sf_dir, "topic_records.parquet")).repartition(parts).write.parquet(folder)
    return TopicSource(kind="parquet", path=folder)


def test_landing_is_exactly_once_across_restart(spark, sf_dir, tmp_path):
    source = split_topic(spark, sf_dir, str(tmp_path / "topic"))
    target, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    J.land_topic(spark, source, target, ckpt)
    first = spark.read.parquet(target).count()
    progress = J.land_topic(spark, source, target, ckpt)
    assert sum(p["numInputRows"] for p in progress) == 0
    assert spark.read.parquet(target).count() == first == spark.read.parquet(source.path).count()


def test_paced_decoding_bounds_batches_and_equals_batch(spark, sf_dir, tmp_path):
    out = J.paced_message_decoding(spark, sf_dir, max_records=150, work=str(tmp_path / "paced"))
    assert sorted(spark_rows(out), key=str) == sorted(spark_rows(decode_messages(spark, sf_dir)), key=str)


def test_live_counts_equal_batch(spark, sf_dir, tmp_path):
    live = J.live_section_counts(spark, sf_dir, work=str(tmp_path / "live"))
    assert sorted(spark_rows(live)) == sorted(spark_rows(section_counts(spark, sf_dir)))
    conf = J.live_confusion_counts(spark, sf_dir, work=str(tmp_path / "conf"))
    assert sorted(spark_rows(conf)) == sorted(spark_rows(confusion_counts(spark, sf_dir)))


def test_stream_scoring_equals_batch_scoring_and_restarts_cleanly(spark, sf_dir, tmp_path):
    from newsroute.operators import classifier as C
    from newsroute.plans.training import saved_model

    model, _ = saved_model(spark, sf_dir)
    source = split_topic(spark, sf_dir, str(tmp_path / "topic"))
    from newsroute.streaming.sources import open_topic

    work = str(tmp_path / "score")
    J.score_records(open_topic(spark, source), model, work, f"{work}/checkpoint")
    J.score_records(open_topic(spark, source), model, work, f"{work}/checkpoint")
    streamed = J.read_batches(spark, f"{work}/log", J.SCORED_SCHEMA)
    batch = decode_messages(spark, sf_dir).where(F.col("reason").isNull())
    expected = C.score(model, batch).select("id", "text", "prediction", "label")
    assert sorted(spark_rows(streamed), key=str) == sorted(spark_rows(expected), key=str)
    rejects = J.read_batches(spark, f"{work}/rejects", J.REJECT_SCHEMA).count()
    assert rejects == decode_messages(spark, sf_dir).where(F.col("reason").isNotNull()).count()


def test_paced_decoding_shares_a_backlog_and_restarts_cleanly(spark, tmp_path):
    # Messages made up for this test.
    records = spark.range(240).selectExpr(
        "CAST(id AS STRING) AS k", "concat(id, '|made up ', id, '|3') AS v", "CAST(id % 2 AS INT) AS partition", "id AS offset"
    )
    records.selectExpr(
        "CAST(k AS BINARY) AS key", "CAST(v AS BINARY) AS value", "'t' AS topic", "partition", "offset",
        "TIMESTAMP'2026-01-01' AS timestamp",
    ).write.parquet(str(tmp_path / "in" / "topic_records.parquet"))
    work = str(tmp_path / "paced")
    for _ in range(2):
        out = J.paced_message_decoding(spark, str(tmp_path / "in"), max_records=10, work=work)
        assert sorted((r.offset, r.id, r.text, r.label) for r in out.collect()) == [
            (i, i, f"made up {i}", 3.0) for i in range(240)
        ]
    batches = spark.read.parquet(f"{work}/decoded").groupBy("share", "batch").count().collect()
    assert max(b["count"] for b in batches) <= 10
    # no stream is left with most of the batches, which would wait for each other
    assert max(b.batch for b in batches) + 1 <= len(batches) / 4
