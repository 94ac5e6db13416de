"""Jobs on landed search pages: parsing, filtering, numbering and publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.functions.messages import encode_key, encode_message
from newsroute.functions.text import clean_text, compose_text
from newsroute.operators import articles as A
from newsroute.operators.positions import dense_positions
from newsroute.sources.dictionary import SectionDictionary, load_section_codes
from newsroute.sources.outbox import Outbox
from newsroute.sources.pages import once, parse_pages, usable
from newsroute.streaming.sources import TopicSource, publish, topic_from_conf
from newsroute.workspace import job_folder

# Publication window used by publishing jobs unless told otherwise.
DEFAULT_START = dt.date(2026, 2, 1)
DEFAULT_END = dt.date(2026, 3, 15)
MESSAGES = "page_id bigint, pos int, id bigint, code int, key binary, value binary"
NEW_MESSAGES = "page_id bigint, pos int, article_id string, id bigint, code int, key binary, value binary, version string"


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.SEARCH_PAGES)


def _dictionary(spark: SparkSession, folder: str) -> SectionDictionary:
    return load_section_codes(spark, tables.table_path(folder, tables.SECTION_CODES))


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return A.flatten_articles(_pages(spark, folder))


def _heads(spark: SparkSession, folder: str) -> DataFrame:
    return A.article_heads(_pages(spark, folder))


def parse_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch: did the payload parse, its status and how many results it holds."""
    return parse_pages(_pages(spark, folder)).select("page_id", "parsed", "status", "results")


def flatten_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per search result of usable pages, strings as stored."""
    return _articles(spark, folder).select(
        "page_id", "pos", "article_id", "section_name", "published_at", "headline", "body_text", "trail_text"
    )


def articles_between_dates(
    spark: SparkSession, folder: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Results published on a UTC date within ``start``..``end``."""
    return A.between_dates(_heads(spark, folder), start, end).select("page_id", "pos", "published_at")


def newest_articles(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    """The k newest results across all landed pages, before any section check."""
    return A.newest(_heads(spark, folder), k).select("rank", "page_id", "pos", "published_at", "section_name")


def newest_known_articles(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    """The k newest results, then only those of dictionary sections (so at most k)."""
    top = A.newest(_heads(spark, folder), k)
    return A.encode_sections(top, _dictionary(spark, folder)).select("rank", "page_id", "pos", "code")


def known_section_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Results whose section name is exactly a dictionary section."""
    return A.known_sections(_heads(spark, folder), _dictionary(spark, folder)).select(
        "page_id", "pos", "section_name"
    )


def unknown_section_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Results that section filtering drops, with the name that failed."""
    return A.unknown_sections(_heads(spark, folder), _dictionary(spark, folder)).select(
        "page_id", "pos", "section_name"
    )


def encode_section_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Known results with their dictionary code."""
    return A.encode_sections(_heads(spark, folder), _dictionary(spark, folder)).select("page_id", "pos", "code")


def clean_article_text(spark: SparkSession, folder: str) -> DataFrame:
    """Headline, body and trail text cleaned to ASCII letters, digits and spaces."""
    return A.cleaned_fields(_articles(spark, folder))


def compose_article_text(spark: SparkSession, folder: str) -> DataFrame:
    """The single cleaned text a message carries, or the reason there is none."""
    arts = _articles(spark, folder)
    text = compose_text(F.col("headline"), F.col("body_text"), F.col("trail_text"))
    return arts.select(
        "page_id",
        "pos",
        text.alias("text"),
        F.when(text.isNull(), F.lit(A.REJECT_MISSING_FIELD)).alias("reason"),
    )


def assign_article_ids(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Dense ids from 0 over known results ordered by page_id, then pos.

    The global order is computed by a distributed sort written to shared
    storage (see ``operators.positions``), not by a one-task window.
    """
    known = A.known_sections(_heads(spark, folder), _dictionary(spark, folder)).select("page_id", "pos")
    work = work or job_folder(spark, "article_ids")
    out = dense_positions(known, ["page_id", "pos"], work, position="id")
    return out.select("page_id", "pos", F.col("id").cast("bigint").alias("id"))


def section_counts_between_dates(
    spark: SparkSession, folder: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Known results published in the window, counted per dictionary section (zeros kept)."""
    dictionary = _dictionary(spark, folder)
    inside = A.between_dates(_heads(spark, folder), start, end)
    counts = inside.groupBy(F.col("section_name").alias("section")).agg(F.count(F.lit(1)).alias("articles"))
    return (
        dictionary.frame.join(counts, "section", "left")
        .select("section", "code", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"))
    )


def rejected_page_results(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable pages (pos null) and results lacking a needed field, each with a reason."""
    pages = _pages(spark, folder)
    return A.page_rejects(pages).unionByName(A.result_rejects(A.flatten_articles(pages)))


def _in_window(start: dt.date, end: dt.date):
    return lambda e: A.in_date_range(e["published_at"], start, end)


def publishable_messages(
    pages: DataFrame, dictionary: SectionDictionary, start: dt.date, end: dt.date
) -> DataFrame:
    """Messages for the results of ``pages`` published in the window.

    Map-only: works on batch and streaming page sources alike.
    """
    return A.to_messages(A.select_and_number(pages, dictionary, _in_window(start, end)))


def publish_feed_messages(
    spark: SparkSession,
    folder: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    sink: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Turn landed pages into topic messages ``id|text|code`` for a date window.

    Rejected results and unusable pages are written to ``quarantine``.  The
    messages of each window go to a folder of their own below the file sink
    ``sink``, so windows add up there.  Running a window again publishes what has
    landed since, and nothing twice.  With Kafka, messages that the topic has not
    taken are sent again by the next run.
    """
    work = job_folder(spark, "publish")
    outbox = Outbox(spark, f"{sink or f'{work}/messages'}/window={start:%Y%m%d}-{end:%Y%m%d}")
    pages = outbox.new_pages(_pages(spark, folder))
    if not outbox.runs or not pages.isEmpty():
        _quarantine(pages, f"{quarantine or f'{work}/quarantine'}/run={outbox.runs}")
        outbox.add(publishable_messages(pages, _dictionary(spark, folder), start, end), pages)
    _send(spark, outbox, MESSAGES)
    return outbox.messages(MESSAGES).drop("run")


def _quarantine(pages: DataFrame, path: str) -> None:
    A.page_rejects(pages).unionByName(A.result_rejects(A.flatten_articles(pages))).write.mode("overwrite").parquet(path)


def _send(spark: SparkSession, outbox: Outbox, schema: str) -> None:
    topic = topic_from_conf(spark, TopicSource(kind="parquet", path=outbox.path))
    if topic.kind == "kafka":
        for messages in outbox.unsent(schema):
            publish(messages, topic)


def publish_new_articles(pages: DataFrame, dictionary: SectionDictionary, sink: str, quarantine: str | None = None) -> DataFrame:
    """Publish the articles and revisions in ``pages`` that no earlier run published to ``sink``.

    A revision is an article id with another text or section.  Of equal results the
    one fetched first is published.  Ids count from 0 on each page.  Only pages that
    are new to ``sink`` are parsed, however late they land.  Returns all messages of
    the sink with the run that published each.
    """
    spark = pages.sparkSession
    outbox = Outbox(spark, sink)
    pages = outbox.new_pages(pages)
    if not pages.isEmpty():
        _quarantine(pages, f"{quarantine or f'{sink.rstrip("/")}/_quarantine'}/run={outbox.runs}")
        found = A.encode_sections(A.flatten_articles(pages), dictionary)
        text = compose_text(F.col("headline"), F.col("body_text"), F.col("trail_text"))
        found = found.where(F.col("article_id").isNotNull() & F.col("published_at").isNotNull()).withColumn("text", text).where("text IS NOT NULL")
        version = F.sha2(F.to_json(F.struct("article_id", "text", "code")), 256)
        found = found.select("fetched_at", "page_id", "pos", "article_id", "text", "code", version.alias("version"))
        known = outbox.messages(NEW_MESSAGES).select("version")
        first = F.min(F.struct("fetched_at", "page_id", "pos", "article_id", "text", "code")).alias("first")
        fresh = found.join(known, "version", "left_anti").groupBy("version").agg(first).select("first.*", "version")
        numbered = fresh.withColumn("id", F.row_number().over(Window.partitionBy("page_id").orderBy("pos")).cast("bigint") - 1)  # a page holds some hundred results
        value = encode_message(F.col("id"), F.col("text"), F.col("code")).alias("value")
        outbox.add(numbered.select("page_id", "pos", "article_id", "id", "code", encode_key(F.col("id")).alias("key"), value, "version"), pages)
    _send(spark, outbox, NEW_MESSAGES)
    return outbox.messages(NEW_MESSAGES).drop("version")


def publish_periods_to_topic(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2025, 12, 1),
    step_days: int = 30,
    iterations: int = 5,
    work: str | None = None,
) -> DataFrame:
    """Publish consecutive periods to one topic, a run per period; return what the topic holds."""
    work = work or job_folder(spark, "publish_periods")
    for period in range(iterations):
        first = start + dt.timedelta(days=period * step_days)
        last = first + dt.timedelta(days=step_days - 1)
        publish_feed_messages(spark, folder, first, last, f"{work}/topic", f"{work}/quarantine/period={period}")
    held = spark.read.schema(f"{MESSAGES}, window string, run int").parquet(f"{work}/topic")
    days = F.datediff(F.to_date(F.substring("window", 1, 8), "yyyyMMdd"), F.lit(start))
    return held.select((days / step_days).cast("int").alias("period"), "page_id", "pos", "id", "code", "key", "value")


def ingest_summary_per_page(
    spark: SparkSession, folder: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Per fetch: results held, rejected, unknown section, out of range, published.

    Computed on each page's results array, so it needs no shuffle.
    """
    dictionary = _dictionary(spark, folder)
    if not dictionary.can_inline():
        return _ingest_summary_by_join(spark, folder, dictionary, start, end)
    pages = parse_pages(_pages(spark, folder))
    ok_pages = usable(pages)

    def outcome(e: F.Column) -> F.Column:
        inside = F.coalesce(A.in_date_range(e["published_at"], start, end), F.lit(False))
        return (
            F.when(e["reason"].isNotNull(), "rejected")
            .when(e["code"].isNull(), "unknown_section")
            .otherwise(F.when(inside, "published").otherwise("out_of_range"))
        )

    outcomes = F.transform(A.indexed_results(F.col("response.results"), dictionary.name_to_code()), outcome)
    pages = pages.select("page_id", once(F.when(ok_pages, outcomes).otherwise(F.array().cast("array<string>"))).alias("outcomes"))

    def count(name: str) -> F.Column:
        return F.size(F.filter("outcomes", lambda o: o == name)).alias(name)

    held = F.size("outcomes").alias("results")
    return pages.select("page_id", held, *map(count, ("rejected", "unknown_section", "out_of_range", "published")))


def _ingest_summary_by_join(
    spark: SparkSession, folder: str, dictionary: SectionDictionary, start: dt.date, end: dt.date
) -> DataFrame:
    """The per-page summary for a dictionary too large to inline: flatten,
    join the dictionary, and count outcomes per page (a partial aggregate)."""
    pages = _pages(spark, folder)
    arts = A.flatten_articles(pages)
    side = dictionary.join_side().select(F.col("section").alias("section_name"), F.col("code"))
    judged = arts.join(side, "section_name", "left").select(
        "page_id",
        A.reject_reason(F.col("section_name"), F.col("headline"), F.col("body_text"), F.col("trail_text"), F.col("published_at")).alias("reason"),
        "code",
        F.coalesce(A.in_date_range(F.col("published_at"), start, end), F.lit(False)).alias("inside"),
    )
    ok = F.col("reason").isNull()
    per_page = judged.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok & F.col("code").isNull()).alias("unknown_section"),
        F.count_if(ok & F.col("code").isNotNull() & ~F.col("inside")).alias("out_of_range"),
        F.count_if(ok & F.col("code").isNotNull() & F.col("inside")).alias("published"),
    )
    counts = ["results", "rejected", "unknown_section", "out_of_range", "published"]
    return pages.select("page_id").join(per_page, "page_id", "left").select(
        "page_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in counts]
    )
