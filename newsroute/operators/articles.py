"""Search results: flattening pages, quarantine rules, section lookup, message ids.

A page row carries an array of up to a page size of results.  Jobs that need
per-page numbering (message ids restart on every page) work on that array
with higher-order functions instead of exploding and re-grouping, so the
whole publishing path is a single map-only stage: no shuffle, no
page-sized window, and it runs unchanged on a stream of pages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsroute.functions.messages import encode_key, encode_message
from newsroute.functions.text import clean_text, compose_text
from newsroute.functions.time import day_number, parse_instant, utc_day_number, utc_midnight
from newsroute.sources.dictionary import SectionDictionary
from newsroute.sources.pages import HEAD_SCHEMA, once, parse_pages, result_of, usable

# Reasons a result can not be published, in the order they are checked.
REJECT_NO_SECTION = "no_section"
REJECT_MISSING_FIELD = "missing_field"
REJECT_BAD_DATE = "bad_date"
# Reasons a whole page gives nothing.
PAGE_UNPARSABLE = "unparsable"
PAGE_NOT_OK = "not_ok"


def results_of(pages: DataFrame) -> DataFrame:
    """Usable parsed pages with their results array (``page_id``, ``fetched_at``, ``results``)."""
    parsed = parse_pages(pages) if "response" not in pages.columns else pages
    return parsed.where(usable(parsed)).select("page_id", "fetched_at", F.col("response.results").alias("results"))


def _article_columns(r: Column) -> list[Column]:
    return [
        r["id"].alias("article_id"),
        r["sectionName"].alias("section_name"),
        parse_instant(r["webPublicationDate"]).alias("published_at"),
        r["fields"]["headline"].alias("headline"),
        r["fields"]["bodyText"].alias("body_text"),
        r["fields"]["trailText"].alias("trail_text"),
    ]


def flatten_articles(pages: DataFrame) -> DataFrame:
    """One row per result of a usable page, in array order.

    Columns: page_id, fetched_at, pos, article_id, section_name, published_at,
    headline, body_text, trail_text.  Strings are returned as stored.
    """
    texts = results_of(pages).select("page_id", "fetched_at", F.posexplode("results").alias("pos", "text"))
    exploded = texts.select("page_id", "fetched_at", "pos", once(result_of(F.col("text"))).alias("r"))
    return exploded.select("page_id", "fetched_at", F.col("pos").cast("int").alias("pos"), *_article_columns(F.col("r")))


def reject_reason(section_name: Column, headline: Column, body: Column, trail: Column, published_at: Column) -> Column:
    """The first reason a result can not be published, or null."""
    return (
        F.when(section_name.isNull(), F.lit(REJECT_NO_SECTION))
        .when(headline.isNull() | body.isNull() | trail.isNull(), F.lit(REJECT_MISSING_FIELD))
        .when(published_at.isNull(), F.lit(REJECT_BAD_DATE))
    )


def article_heads(pages: DataFrame) -> DataFrame:
    """page_id, fetched_at, pos, section_name and published_at of every result; texts are not parsed."""
    texts = results_of(pages).select("page_id", "fetched_at", F.posexplode("results").alias("pos", "text"))
    heads = texts.select("page_id", "fetched_at", F.col("pos").cast("int").alias("pos"), once(result_of(F.col("text"), HEAD_SCHEMA)).alias("r"))
    published = parse_instant(F.col("r.webPublicationDate")).alias("published_at")
    return heads.select("page_id", "fetched_at", "pos", F.col("r.sectionName").alias("section_name"), published)


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages that give no results at all: ``page_id, pos (null), reason``."""
    parsed = parse_pages(pages)
    return parsed.where(~usable(parsed)).select(
        "page_id",
        F.lit(None).cast("int").alias("pos"),
        F.when(~F.col("parsed"), F.lit(PAGE_UNPARSABLE)).otherwise(F.lit(PAGE_NOT_OK)).alias("reason"),
    )


def result_rejects(articles: DataFrame) -> DataFrame:
    """Results that lack a needed field: ``page_id, pos, reason``."""
    reason = reject_reason(
        F.col("section_name"), F.col("headline"), F.col("body_text"), F.col("trail_text"), F.col("published_at")
    )
    return articles.select("page_id", "pos", reason.alias("reason")).where(F.col("reason").isNotNull())


def in_date_range(published_at: Column, start: dt.date, end: dt.date) -> Column:
    """Published on a UTC date from ``start`` to ``end``, both inclusive."""
    return (published_at >= utc_midnight(start)) & (published_at < utc_midnight(end + dt.timedelta(days=1)))


def between_dates(articles: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return articles.where(in_date_range(F.col("published_at"), start, end))


def period_of(published_at: Column, start: dt.date, step_days: int) -> Column:
    """Collection period: whole steps of ``step_days`` from ``start`` (UTC dates)."""
    return F.floor((utc_day_number(published_at) - F.lit(day_number(start))) / F.lit(step_days)).cast("int")


def known_sections(articles: DataFrame, dictionary: SectionDictionary) -> DataFrame:
    """Results whose section name equals a dictionary name exactly."""
    names = dictionary.join_side().select(F.col("section").alias("section_name"))
    return articles.join(names, "section_name", "left_semi")


def unknown_sections(articles: DataFrame, dictionary: SectionDictionary) -> DataFrame:
    """Results whose section name is missing or not in the dictionary."""
    names = dictionary.join_side().select(F.col("section").alias("section_name"))
    return articles.join(names, "section_name", "left_anti")


def encode_sections(articles: DataFrame, dictionary: SectionDictionary) -> DataFrame:
    """Known results with their dictionary ``code``."""
    side = dictionary.join_side().select(F.col("section").alias("section_name"), "code")
    return articles.join(side, "section_name", "inner")


def newest(articles: DataFrame, k: int) -> DataFrame:
    """The ``k`` newest results with a publication time, ranked from 1.

    Ties are broken by page_id and pos.  The sort is a top-k (each task keeps
    k rows), and only the k survivors are ranked.
    """
    top = articles.where(F.col("published_at").isNotNull()).orderBy(
        F.col("published_at").desc(), "page_id", "pos"
    ).limit(k)
    w = Window.orderBy(F.col("published_at").desc(), "page_id", "pos")
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


# --- Per-page selection and numbering on the results array ---------------------------------

KeepRule = Callable[[Column], Column]


def indexed_results(results: Column, codes: Column) -> Column:
    """Each result as a struct with its array position, the fields used for
    publishing, its reject reason and its dictionary code."""

    def one(text: Column, i: Column) -> Column:
        r = result_of(text)
        published = parse_instant(r["webPublicationDate"])
        section = r["sectionName"]
        headline, body, trail = r["fields"]["headline"], r["fields"]["bodyText"], r["fields"]["trailText"]
        return F.struct(
            i.cast("int").alias("pos"),
            section.alias("section_name"),
            published.alias("published_at"),
            headline.alias("headline"),
            body.alias("body_text"),
            trail.alias("trail_text"),
            reject_reason(section, headline, body, trail, published).alias("reason"),
            F.when(section.isNotNull(), F.try_element_at(codes, section)).alias("code"),
        )

    return F.transform(results, one)


def select_and_number(pages: DataFrame, dictionary: SectionDictionary, keep: KeepRule) -> DataFrame:
    """Kept results of every page with ``id`` = rank from 0 among the page's kept results.

    A result is kept when it is not rejected, its section is in the
    dictionary and ``keep`` (a rule on the result struct, e.g. a date range)
    holds.  Columns: page_id, pos, id, code, section_name, published_at,
    headline, body_text, trail_text.
    """
    base = results_of(pages)
    if dictionary.can_inline():
        indexed = once(indexed_results(F.col("results"), dictionary.name_to_code())).alias("indexed")
        kept = base.select("page_id", indexed).select(
            "page_id",
            F.filter(
                F.col("indexed"),
                lambda e: e["reason"].isNull() & e["code"].isNotNull() & F.coalesce(keep(e), F.lit(False)),
            ).alias("kept"),
        )
        out = kept.select("page_id", F.posexplode("kept").alias("id", "e"))
        return out.select(
            "page_id",
            F.col("e.pos").alias("pos"),
            F.col("id").cast("bigint").alias("id"),
            F.col("e.code").alias("code"),
            F.col("e.section_name").alias("section_name"),
            F.col("e.published_at").alias("published_at"),
            F.col("e.headline").alias("headline"),
            F.col("e.body_text").alias("body_text"),
            F.col("e.trail_text").alias("trail_text"),
        )
    # A dictionary too large to inline: join, then number within each page.
    exploded = base.select("page_id", F.posexplode(indexed_results(F.col("results"), F.create_map().cast("map<string,int>"))).alias("p", "e"))
    flat = exploded.select("page_id", "e.*").drop("code")
    coded = encode_sections(flat, dictionary).where(F.col("reason").isNull() & F.coalesce(keep(F.struct(*[F.col(c) for c in flat.columns])), F.lit(False)))
    w = Window.partitionBy("page_id").orderBy("pos")
    return coded.select(
        "page_id",
        "pos",
        (F.row_number().over(w) - 1).cast("bigint").alias("id"),
        "code",
        "section_name",
        "published_at",
        "headline",
        "body_text",
        "trail_text",
    )


def to_messages(numbered: DataFrame) -> DataFrame:
    """Messages for numbered results: ``page_id, pos, id, code, key, value``."""
    text = compose_text(F.col("headline"), F.col("body_text"), F.col("trail_text"))
    return numbered.select(
        "page_id",
        "pos",
        "id",
        "code",
        encode_key(F.col("id")).alias("key"),
        encode_message(F.col("id"), text, F.col("code")).alias("value"),
    )


def cleaned_fields(articles: DataFrame) -> DataFrame:
    return articles.select(
        "page_id",
        "pos",
        clean_text("headline").alias("headline"),
        clean_text("body_text").alias("body_text"),
        clean_text("trail_text").alias("trail_text"),
    )
