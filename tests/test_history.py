"""The feed over time: late pages, any moment, long bursts, and distinct counts within their bound."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.operators import versions
from newsroute.operators.articles import flatten_articles, known_sections
from newsroute.plans import history
from newsroute.sources.dictionary import load_section_codes


def test_late_pages_take_their_place_in_the_history(spark, small_dir, tmp_path):
    pages = tables.load(spark, small_dir, tables.SEARCH_PAGES)
    at_once = sorted(map(tuple, history.keep_history(pages, f"{tmp_path}/a").collect()), key=str)
    for part in ("page_id % 2 = 1", "page_id % 2 = 1", "true"):
        found = history.keep_history(pages.where(part), f"{tmp_path}/b")
    assert sorted(map(tuple, found.collect()), key=str) == at_once


def test_version_at_any_time_is_the_last_fetch_before_it(spark):
    rng, start = random.Random(6), dt.datetime(2026, 1, 1)
    rows = [(f"a{rng.randrange(6)}", start + dt.timedelta(hours=rng.randrange(90)), page, 0, rng.choice("xyz")) for page in range(200)]
    seen = spark.createDataFrame(rows, "article_id string, fetched_at timestamp, page_id bigint, pos int, headline string")
    for name in ("section_name", "body_text", "trail_text"):
        seen = seen.withColumn(name, F.lit(None).cast("string"))
    found = versions.article_versions(seen.withColumn("published_at", F.lit(None).cast("timestamp"))).cache()
    for hours in (-1, 0, 17, 44, 89, 200):
        time = start + dt.timedelta(hours=hours)
        last: dict = {}
        for article, fetched, page, _, headline in sorted(rows, key=lambda row: row[1:3]):
            if fetched <= time:
                last[article] = headline
        assert {row.article_id: row.headline for row in versions.current_at(found, time).collect()} == last
    found.unpersist()


@pytest.mark.parametrize("pause", [dt.timedelta(minutes=7), dt.timedelta(hours=30), dt.timedelta(days=3)])
def test_bursts_equal_a_plain_loop(spark, pause):
    rng, start = random.Random(1), dt.datetime(2026, 1, 1)
    times = {"hot": [start + dt.timedelta(minutes=rng.randrange(40_000)) for _ in range(4000)]}
    times["rare"] = [start + dt.timedelta(hours=30 * i) for i in range(9)] + [start]
    rows = [(section, time) for section, own in times.items() for time in own] + [("rare", None)]
    expected = []
    for section, own in times.items():
        open_burst: list = []
        for time in sorted(own):
            if open_burst and time - open_burst[-1] > pause:
                expected.append((section, open_burst[0], open_burst[-1], len(open_burst)))
                open_burst = []
            open_burst.append(time)
        expected.append((section, open_burst[0], open_burst[-1], len(open_burst)))
    found = versions.bursts(spark.createDataFrame(rows, "section string, published_at timestamp"), pause)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_distinct_articles_stay_within_five_percent(spark, sf_dir, tmp_path):
    pages = tables.load(spark, sf_dir, tables.SEARCH_PAGES)
    dictionary = load_section_codes(spark, tables.table_path(sf_dir, tables.SECTION_CODES))
    for part in ("page_id % 2 = 1", "true"):  # the second run reads only the pages that are new
        history.summarise_days(pages.where(part), dictionary, str(tmp_path))
    empty = (dt.date(2020, 1, 1), dt.date(2020, 1, 2))
    found = history.distinct_articles_by_range(spark, sf_dir, [*history.RANGES, empty], str(tmp_path)).collect()
    known = known_sections(flatten_articles(pages), dictionary).where("article_id IS NOT NULL")
    known = known.select("article_id", "section_name", F.to_date("published_at").alias("day")).distinct().collect()
    exact: dict = {(*span, None): set() for span in [*history.RANGES, empty]}
    for row in known:
        for start, end in history.RANGES:
            if row.day and start <= row.day <= end:
                for section in (row.section_name, None):
                    exact.setdefault((start, end, section), set()).add(row.article_id)
    assert {tuple(row[:3]) for row in found} == exact.keys()
    assert all(abs(row.articles - len(exact[tuple(row[:3])])) <= 0.05 * len(exact[tuple(row[:3])]) for row in found)
