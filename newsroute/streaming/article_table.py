"""A table with the latest version of every article, kept from page files as they land.

Each run reads only files that no earlier run has read.  What a batch brings is
reduced to one version per article and added as files of its own, so taking in a
few pages never rewrites a large table; readers pick the latest version.  An
order of versions that depends on the pages alone makes the result the same
however the files arrive, and if one arrives twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute.operators.articles import flatten_articles, page_rejects
from newsroute.sources.pages import read_page_files
from newsroute.streaming.jobs import per_batch_folders, read_batches, run_to_end

VERSION_SCHEMA = (
    "article_id string, page_id bigint, fetched_at timestamp, pos int, section_name string, "
    "published_at timestamp, headline string, body_text string, trail_text string"
)
REJECT_SCHEMA = "page_id bigint, pos int, reason string"


def latest_versions(articles: DataFrame) -> DataFrame:
    """One row per article: that of its latest fetch, then greatest page and position."""
    newest = F.max_by(F.struct(*articles.columns), F.struct("fetched_at", "page_id", "pos"))
    return articles.groupBy("article_id").agg(newest.alias("newest")).select("newest.*")


def take_in_pages(spark: SparkSession, pages_path: str, target: str, max_files: int = 10_000) -> list[dict]:
    """Add the articles of new page files to the table at ``target``; returns the batches' progress.

    Pages that can not be used go to ``<target>/quarantine`` with a reason.
    """

    def outputs(pages: DataFrame) -> dict[str, DataFrame]:
        articles = flatten_articles(pages).where("article_id IS NOT NULL")
        return {"versions": latest_versions(articles), "quarantine": page_rejects(pages)}

    pages = read_page_files(spark, pages_path, streaming=True, max_files=max_files)
    writer = pages.writeStream.foreachBatch(per_batch_folders(target, outputs))
    return run_to_end(writer.option("checkpointLocation", f"{target}/checkpoint"))


def article_table(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every article taken in so far."""
    return latest_versions(read_batches(spark, f"{target}/versions", VERSION_SCHEMA)).select(
        "article_id", "page_id", "pos", "section_name", "published_at", "headline", "body_text", "trail_text"
    )


def unusable_pages(spark: SparkSession, target: str) -> DataFrame:
    """Pages that gave no articles, each with its reason."""
    return read_batches(spark, f"{target}/quarantine", REJECT_SCHEMA)
