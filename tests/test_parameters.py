"""Jobs with parameters other than their defaults, checked against SQL."""

from __future__ import annotations

import math

import pytest

from newsroute.plans import corpus, pages, reports
from newsroute.plans import sql as reference_sql
from tests.frames import assert_same_rows


@pytest.mark.parametrize("section", ["Regional affairs", "Café society", "No such section"])
def test_article_count_for_a_section(spark, sf_dir, duck, section):
    sql = reference_sql.statement("article_count")
    head, _ = sql.rsplit("SELECT CAST(NULL AS VARCHAR)", 1)
    quoted = section.replace("'", "''")
    sql = head + f"SELECT CAST('{quoted}' AS VARCHAR) AS section, CAST(count(*) AS BIGINT) AS articles FROM named WHERE section = '{quoted}'"
    assert_same_rows(reports.article_count(spark, sf_dir, section), duck, sql)


def test_in_section_is_case_sensitive(spark, sf_dir):
    assert reports.in_section(spark, sf_dir, "regional affairs").count() == 0
    assert reports.in_section(spark, sf_dir, "Regional affairs").count() > 0


@pytest.mark.parametrize("index", [9, 1_000_000_000, -5])
def test_browse_clamps_the_index(spark, sf_dir, duck, index):
    sql = reference_sql.statement("browse_section").replace("greatest(0, 0)", f"greatest({index}, 0)")
    assert_same_rows(reports.browse_section(spark, sf_dir, index=index), duck, sql)


def test_browse_unknown_section_is_empty(spark, sf_dir):
    assert reports.browse_section(spark, sf_dir, section="No such section").count() == 0


def test_random_split_is_complete_disjoint_and_near_80_20(spark, sf_dir):
    split = corpus.split_corpus_random(spark, sf_dir).collect()
    trainable = corpus.split_corpus_hash(spark, sf_dir).count()
    assert len(split) == trainable
    assert {r.side for r in split} <= {"train", "test"}
    n = len(split)
    share = sum(r.side == "test" for r in split) / n
    assert abs(share - 0.2) <= 0.005 + 4 * math.sqrt(0.16 / n)


def test_ingest_summary_without_inlining_the_dictionary(spark, sf_dir, duck, monkeypatch):
    import newsroute.sources.dictionary as D

    monkeypatch.setattr(D, "INLINE_LIMIT", 0)
    assert_same_rows(pages.ingest_summary_per_page(spark, sf_dir), duck, reference_sql.statement("ingest_summary_per_page"))
