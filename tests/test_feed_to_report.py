"""From landed pages to messages, scores and reports, on made-up pages and records."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from newsroute.operators import classifier as C
from newsroute.plans import corpus, drift, messages, pages, reports, training
from newsroute.streaming import jobs as J
from newsroute.sources.dictionary import load_section_codes
from tests.frames import spark_rows

DAY = "2026-02-05T00:00:00.250Z"
CODES = [("Society", 0), ("Business", 4), ("Television & radio", 7), ("Football", 11)]


def result(section, *texts, published=DAY):
    fields = dict(zip(("headline", "bodyText", "trailText"), texts))
    return {"sectionName": section, "webPublicationDate": published, "fields": fields}


RESULTS = [
    result("Football", "Late goal!", "City won 2-1.\nFans cheered", "<b>Drama</b>"),
    "not an object",
    result("Unlisted", "x", "y", "z"),
    result("Business", "'Café' prices", "Up 3.5% | we'll see", "", published="2026-02-28T10:00:00+01:00"),
    result("football", "x", "y", "z"),
    result("Television & radio", "", "", ""),
    result("Business", "No trail", "x"),
]


@pytest.fixture()
def feed(spark, tmp_path):
    payload = json.dumps({"response": {"status": "ok", "results": RESULTS}})
    rows = [(1, dt.datetime(2026, 3, 1), payload), (2, dt.datetime(2026, 3, 1), "{'response': {'status': 'ok', 'results': []}}")]
    rows.append((3, dt.datetime(2026, 3, 1), payload + " and more"))
    spark.createDataFrame(rows, "page_id bigint, fetched_at timestamp, payload string").write.parquet(f"{tmp_path}/search_pages.parquet")
    spark.createDataFrame(CODES, "section string, code int").write.parquet(f"{tmp_path}/section_codes.parquet")
    return str(tmp_path)


def values(df) -> list[str]:
    return sorted(bytes(row.value).decode() for row in df.collect())


def test_page_gives_its_messages(spark, feed):
    assert values(pages.publish_feed_messages(spark, feed)) == [
        "0|Late goal  City won 2 1 Fans cheered  b Drama b |11",
        "1| Caf prices Up 3 5 we ll see |4",
        "2|  |7",
    ]


def test_odd_results_cost_only_themselves(spark, feed):
    rejected = {(row.page_id, row.pos, row.reason) for row in pages.rejected_page_results(spark, feed).collect()}
    assert rejected == {(1, 1, "no_section"), (1, 6, "missing_field"), (2, None, "unparsable"), (3, None, "unparsable")}
    assert pages.ingest_summary_per_page(spark, feed).where("page_id = 1").first()[1:] == (7, 2, 2, 0, 3)


def test_windows_add_up_in_one_sink(spark, feed, tmp_path):
    sink = str(tmp_path / "topic")
    windows = [(dt.date(2026, 2, 1), dt.date(2026, 2, 9)), (dt.date(2026, 2, 10), dt.date(2026, 3, 1))]
    for start, end in [*windows, windows[0]]:
        pages.publish_feed_messages(spark, feed, start, end, sink=sink)
    assert len(values(spark.read.parquet(sink))) == 3
    held = pages.publish_periods_to_topic(spark, feed, dt.date(2026, 2, 1), 10, 3)
    assert sorted((row.period, row.pos, row.id) for row in held.collect()) == [(0, 0, 0), (0, 5, 1), (2, 3, 0)]


def test_pages_that_land_late_are_published_once(spark, feed, tmp_path):
    sink, path = str(tmp_path / "topic"), f"{feed}/search_pages.parquet"
    assert len(values(pages.publish_feed_messages(spark, feed, sink=sink))) == 3
    late = json.dumps({"response": {"status": "ok", "results": [result("Football", "Late", "page", "here")]}})
    spark.createDataFrame([(9, dt.datetime(2026, 3, 2), late)], "page_id bigint, fetched_at timestamp, payload string").write.mode("append").parquet(path)
    for _ in range(2):
        assert values(pages.publish_feed_messages(spark, feed, sink=sink))[1] == "0|Late page here|11"
        assert len(values(spark.read.parquet(sink))) == 4


def test_only_new_articles_and_revisions_are_published(spark, tmp_path):
    codes = spark.createDataFrame(CODES, "section string, code int")
    codes.write.parquet(f"{tmp_path}/codes.parquet")
    dictionary = load_section_codes(spark, f"{tmp_path}/codes.parquet")

    def page(number, *results):
        payload = json.dumps({"response": {"status": "ok", "results": [r | {"id": i} for i, r in results]}})
        return number, dt.datetime(2026, 3, number), payload

    first, second = result("Football", "One", "goal", ""), result("Football", "Two", "goals", "")
    landed = [page(2, ("a", first), ("b", first), ("a", first)), page(1, ("b", first), (None, first))]
    runs = [landed, landed, [*landed, page(4, ("b", first), ("a", second), ("c", first))]]
    for seen in runs:
        table = spark.createDataFrame(seen, "page_id bigint, fetched_at timestamp, payload string")
        found = pages.publish_new_articles(table, dictionary, f"{tmp_path}/sink")
    held = sorted((row.run, row.page_id, row.pos, row.article_id, row.id) for row in found.collect())
    assert held == [(1, 1, 0, "b", 0), (1, 2, 0, "a", 0), (2, 4, 1, "a", 0), (2, 4, 2, "c", 1)]


def test_messages_that_the_topic_did_not_take_are_sent_again(spark, feed, tmp_path, monkeypatch):
    sent, broken = [], [True]

    def publish(messages, topic):
        if broken.pop():
            raise ConnectionError("the topic is away")
        sent.append(values(messages))

    monkeypatch.setattr(pages, "publish", publish)
    spark.conf.set("spark.newsroute.topic.brokers", "none:0")
    try:
        with pytest.raises(ConnectionError):
            pages.publish_feed_messages(spark, feed, sink=str(tmp_path / "topic"))
        broken.append(False)
        for _ in range(2):
            held = values(pages.publish_feed_messages(spark, feed, sink=str(tmp_path / "topic")))
    finally:
        spark.conf.unset("spark.newsroute.topic.brokers")
    assert sent == [held] and len(held) == 3


def test_one_parse_per_page_and_no_texts_for_dates(spark, feed):
    plan = pages.articles_between_dates(spark, feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 2 and "bodyText" not in plan


def as_folder(spark, sf_dir, folder) -> str:
    """The tables with the topic in several part files."""
    for name in os.listdir(sf_dir):
        if name not in ("topic_records.parquet", "prediction_log.parquet"):
            os.symlink(os.path.join(sf_dir, name), f"{folder}/{name}")
    spark.read.parquet(f"{sf_dir}/topic_records.parquet").repartition(5).write.parquet(f"{folder}/topic_records.parquet")
    return str(folder)


def test_topic_jobs_read_every_part_file(spark, sf_dir, tmp_path):
    split = as_folder(spark, sf_dir, tmp_path)
    model = training.model_of_corpus(spark, sf_dir)
    for job in (J.read_topic_records, J.paced_message_decoding):
        assert sorted(spark_rows(job(spark, split)), key=str) == sorted(spark_rows(job(spark, sf_dir)), key=str)
    for job in (J.score_message_stream, J.live_predicted_section_counts):
        found = sorted(spark_rows(job(spark, split, model_path=model)), key=str)
        assert found and found == sorted(spark_rows(job(spark, sf_dir, model_path=model)), key=str)


def test_restarted_scorer_logs_each_record_once_and_reports_read_its_log(spark, sf_dir, tmp_path):
    folder, log = as_folder(spark, sf_dir, tmp_path), f"{tmp_path}/work"
    model = training.model_of_corpus(spark, sf_dir)
    decoded = messages.decode_messages(spark, folder).where("reason IS NULL").count()
    J.report_scored_topic(spark, folder, model, log)
    spark.read.parquet(f"{sf_dir}/topic_records.parquet").write.mode("append").parquet(f"{folder}/topic_records.parquet")
    report = J.report_scored_topic(spark, folder, model, log).collect()
    assert len(report) == 52 and all(row.correct <= min(row.support, row.predicted) for row in report)
    os.symlink(f"{log}/log", f"{folder}/prediction_log.parquet")
    assert reports.read_prediction_log(spark, folder).count() == 2 * decoded
    assert sum(row.articles for row in reports.section_report(spark, folder).collect()) == sum(row.predicted for row in report)
    assert 0 < reports.prediction_quality_summary(spark, folder).first().accuracy <= 1


def test_rescoring_a_feed_adds_nothing(spark, feed, sf_dir, tmp_path):
    model, work = training.model_of_corpus(spark, sf_dir), str(tmp_path / "work")
    counts = [J.score_feed_pages(spark, feed, work=work, model_path=model).count() for _ in range(2)]
    assert counts == [3, 3]


def test_reloaded_naive_bayes_predicts_codes(spark, sf_dir, tmp_path):
    found = training.train_naive_bayes_classifier(spark, sf_dir, f"{tmp_path}/model")
    model, dictionary = C.load_model(spark, f"{tmp_path}/model")
    again = C.score(model, found)
    assert dictionary.size == 52 and sorted(spark_rows(again), key=str) == sorted(spark_rows(found), key=str)


def test_a_changed_dictionary_gives_a_new_model(spark, sf_dir, tmp_path):
    folder = as_folder(spark, sf_dir, tmp_path)
    training.train_section_classifier(spark, folder)
    trained = training.corpus_model_path(spark, folder, C.ClassifierSettings())
    assert training.is_complete(spark, trained) and training.model_of_corpus(spark, folder) == trained
    renamed = spark.read.parquet(f"{folder}/section_codes.parquet").withColumn("section", F.concat(F.lit("New "), "section")).toPandas()
    os.unlink(f"{folder}/section_codes.parquet")  # a link to the shared table
    spark.createDataFrame(renamed, "section string, code int").write.parquet(f"{folder}/section_codes.parquet")
    assert all(row.section.startswith("New ") for row in training.heldout_section_counts(spark, folder).collect())


def test_rejects_are_stored_with_a_reason(spark, sf_dir, tmp_path):
    corpus.encode_corpus_messages(spark, sf_dir, f"{tmp_path}/messages")
    assert spark.read.parquet(f"{tmp_path}/messages").where("reason IS NULL").count() == 0 < spark.read.parquet(f"{tmp_path}/messages").count()
    scored = training.score_corpus_table(spark, sf_dir, quarantine=f"{tmp_path}/scored").count()
    rejected = spark.read.parquet(f"{tmp_path}/scored")
    assert {row.reason for row in rejected.collect()} <= {"null_text"}
    assert scored + rejected.count() == corpus.read_training_corpus(spark, sf_dir).count()


def test_late_records_by_partition(spark, tmp_path):
    start = dt.datetime(2026, 1, 1)
    rows = [(0, offset, start + dt.timedelta(hours=hours)) for offset, hours in enumerate((0, 60, 10, 100))]
    rows += [(1, 5_000_000 * n, start + dt.timedelta(hours=hours)) for n, hours in enumerate((48, 0, 96, 47))]
    spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp").write.parquet(f"{tmp_path}/topic_records.parquet")
    found = {row.partition: (row.records, row.behind_newest, row.delivered_late) for row in messages.score_topic_by_partition_lag(spark, str(tmp_path)).collect()}
    assert found == {0: (4, 2, 1), 1: (4, 2, 1)}


def test_classifier_over_time(spark, sf_dir):
    shares = drift.section_share_by_day(spark, sf_dir).groupBy("day").agg(F.sum("share").alias("all"), F.sum("articles").alias("n"), F.first("day_articles").alias("of"))
    assert all(abs(row["all"] - 1) < 1e-9 and row.n == row.of for row in shares.collect())
    ageing = drift.model_ageing_by_week(spark, sf_dir).collect()
    assert ageing and all((row.period_start - drift.DEFAULT_CUTOFF).days % 7 == 0 and row.correct <= row.articles for row in ageing)
    terms = drift.telling_terms_per_section(spark, sf_dir, k=3).collect()
    assert max(row["rank"] for row in terms) == 3 and len({(row.section, row.term) for row in terms}) == len(terms)
