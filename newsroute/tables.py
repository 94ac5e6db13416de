"""Loading the named input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEARCH_PAGES = "search_pages"
TOPIC_RECORDS = "topic_records"
TRAINING_ROWS = "training_rows"
PREDICTION_LOG = "prediction_log"
SECTION_CODES = "section_codes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
