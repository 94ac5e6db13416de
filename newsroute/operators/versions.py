"""Articles over time: their versions, bursts of coverage, and distinct counts for any days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsroute.functions.time import day_number, utc_day_number

CONTENT = ["section_name", "published_at", "headline", "body_text", "trail_text"]
#: Size of a distinct-count summary as a power of two; a count is off by about 0.7 percent.
SKETCH_POWER = 14


def article_versions(sightings: DataFrame) -> DataFrame:
    """One row per version of each article with the time span in which it was current.

    ``sightings`` are search results with the time of their fetch, in any order and with
    repeats.  Of an article's results of one fetch time, that of the greatest page and
    position counts.  A result that equals the one before it continues its version, so
    contents that come back form a version of their own.
    """
    same_time = Window.partitionBy("article_id", "fetched_at").orderBy(F.desc("page_id"), F.desc("pos"))
    seen = sightings.where("article_id IS NOT NULL").withColumn("content", F.sha2(F.to_json(F.struct(*CONTENT)), 256))
    seen = seen.withColumn("place", F.row_number().over(same_time)).where("place = 1")
    over_time = Window.partitionBy("article_id").orderBy("fetched_at")
    starts = seen.withColumn("before", F.lag("content").over(over_time)).where("NOT content <=> before")
    version, end = F.row_number().over(over_time).alias("version"), F.lead("fetched_at").over(over_time).alias("valid_to")
    return starts.select("article_id", version, F.col("fetched_at").alias("valid_from"), end, *CONTENT)


def current_at(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """The version of each article that was current at ``time``."""
    return versions.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))


def bursts(articles: DataFrame, pause: dt.timedelta) -> DataFrame:
    """Stretches of each section in which an article follows another after at most ``pause``.

    ``articles`` has columns section and published_at.  Bursts are found within each day
    first and then joined over days, so that no task has to sort a whole section.
    """
    longest = int(pause / dt.timedelta(microseconds=1))

    def joined(parts: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy("section", *group).orderBy("started_at", "ended_at")
        before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.unix_micros("started_at") - F.unix_micros(before) > longest
        numbered = parts.withColumn("begins", begins).withColumn("burst", F.count_if("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        ends = F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        return numbered.groupBy("section", *group, "burst").agg(*ends, F.sum("articles").alias("articles")).drop("burst")

    at = F.col("published_at")
    moments = articles.where(at.isNotNull()).groupBy("section", at.alias("started_at")).agg(F.count("*").alias("articles"))
    moments = moments.withColumn("ended_at", F.col("started_at")).withColumn("day", utc_day_number("started_at"))
    return joined(joined(moments, "day").drop("day")).select("section", "started_at", "ended_at", "articles")


def daily_summaries(articles: DataFrame) -> DataFrame:
    """A mergeable summary of the article ids of each UTC day and section."""
    day = utc_day_number("published_at").alias("day")
    return articles.where("article_id IS NOT NULL").groupBy(day, F.col("section_name").alias("section")).agg(
        F.hll_sketch_agg("article_id", F.lit(SKETCH_POWER)).alias("ids")
    )


def distinct_in_ranges(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct articles per range of days and section, and of all sections (null) together."""
    spans = F.array(*(F.struct(F.lit(start).alias("from_date"), F.lit(end).alias("to_date"), F.lit(day_number(start)).alias("a"), F.lit(day_number(end)).alias("b")) for start, end in ranges))
    held = summaries.withColumn("span", F.explode(F.filter(spans, lambda s: F.col("day").between(s.a, s.b)))).select("span.from_date", "span.to_date", "section", "ids")
    articles = F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("articles")
    sections = held.groupBy("from_date", "to_date", "section").agg(articles)
    asked = summaries.sparkSession.createDataFrame(ranges, "from_date date, to_date date")
    every = asked.join(held.groupBy("from_date", "to_date").agg(articles), ["from_date", "to_date"], "left")
    return sections.union(every.select("from_date", "to_date", F.lit(None).cast("string"), F.coalesce("articles", F.lit(0.0))))
