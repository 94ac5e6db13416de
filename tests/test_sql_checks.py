"""Each job that has a DuckDB statement returns exactly its rows."""

from __future__ import annotations

import os

import pytest

from newsroute.plans import sql as reference_sql
from tests.frames import assert_same_rows
from tests.jobs import job

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_at_sf001(spark, sf_dir, duck, name):
    assert_same_rows(job(name)(spark, sf_dir), duck, reference_sql.statement(name))


ODD_NAMES = [
    "article_history",
    "coverage_bursts",
    "hourly_topic_counts",
    "topic_without_redeliveries",
    "flatten_articles",
    "rejected_page_results",
    "ingest_summary_per_page",
    "publish_feed_messages",
    "read_training_corpus",
    "rejected_training_rows",
    "write_training_corpus",
    "read_prediction_log",
    "unmatched_prediction_codes",
    "article_neighbours",
    "prediction_quality_summary",
    "decode_messages",
    "message_reject_counts",
    "refresh_section_dictionary",
]
