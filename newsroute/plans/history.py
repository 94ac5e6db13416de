"""Jobs on the feed over time: article history, bursts of coverage and distinct articles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.operators import versions as V
from newsroute.operators.articles import flatten_articles, known_sections
from newsroute.sources.dictionary import SectionDictionary, load_section_codes
from newsroute.sources.outbox import Outbox
from newsroute.workspace import job_folder

SIGHTINGS = (
    "article_id string, page_id bigint, fetched_at timestamp, pos int, section_name string, "
    "published_at timestamp, headline string, body_text string, trail_text string"
)
SUMMARIES = "day bigint, section string, ids binary"
LONGEST_PAUSE = dt.timedelta(hours=6)
RANGES = [
    (dt.date(2026, 1, 5), dt.date(2026, 1, 31)),
    (dt.date(2026, 2, 15), dt.date(2026, 3, 31)),
    (dt.date(2025, 12, 1), dt.date(2026, 4, 30)),
]


def _dictionary(spark: SparkSession, folder: str) -> SectionDictionary:
    return load_section_codes(spark, tables.table_path(folder, tables.SECTION_CODES))


def keep_history(pages: DataFrame, store: str) -> DataFrame:
    """Adds the results of new pages to the history at ``store``; returns all versions.

    Every page is parsed once.  What it held is kept with the time of its fetch, so
    that a page which lands late takes its place among the versions.
    """
    kept = Outbox(pages.sparkSession, store)
    pages = kept.new_pages(pages)
    if not pages.isEmpty():
        names = [field.split()[0] for field in SIGHTINGS.split(", ")]
        kept.add(flatten_articles(pages).where("article_id IS NOT NULL").select(*names), pages)
    return V.article_versions(kept.messages(SIGHTINGS))


def article_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every version of every article with the span in which it was current, stored as a table."""
    work = job_folder(spark, "article_history")
    keep_history(tables.load(spark, folder, tables.SEARCH_PAGES), store or f"{work}/sightings").write.parquet(f"{work}/versions")
    return spark.read.parquet(f"{work}/versions")


def coverage_bursts(spark: SparkSession, folder: str, pause: dt.timedelta = LONGEST_PAUSE) -> DataFrame:
    """Stretches in which articles of a section follow each other without a longer pause."""
    found = flatten_articles(tables.load(spark, folder, tables.SEARCH_PAGES)).where("article_id IS NOT NULL")
    newest = F.max_by(F.struct("section_name", "published_at"), F.struct("fetched_at", "page_id", "pos")).alias("newest")
    latest = found.groupBy("article_id").agg(newest).select("newest.*")
    return V.bursts(known_sections(latest, _dictionary(spark, folder)).withColumnRenamed("section_name", "section"), pause)


def summarise_days(pages: DataFrame, dictionary: SectionDictionary, store: str) -> DataFrame:
    """Adds the summaries of new pages to those at ``store``, without reading old pages again; returns all."""
    kept = Outbox(pages.sparkSession, store)
    pages = kept.new_pages(pages)
    if not pages.isEmpty():
        kept.add(V.daily_summaries(known_sections(flatten_articles(pages), dictionary)), pages)
    return kept.messages(SUMMARIES)


def distinct_articles_by_range(
    spark: SparkSession, folder: str, ranges: list[tuple[dt.date, dt.date]] = RANGES, store: str | None = None
) -> DataFrame:
    """How many different articles each section published in each range, from daily summaries."""
    store = store or job_folder(spark, "daily_articles")
    summaries = summarise_days(tables.load(spark, folder, tables.SEARCH_PAGES), _dictionary(spark, folder), store)
    return V.distinct_in_ranges(summaries, ranges)
