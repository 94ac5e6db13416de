"""Hourly counts of a stream: late records, restarts and any division into batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from newsroute import tables
from newsroute.sources.dictionary import load_section_codes
from newsroute.streaming import hourly


def test_an_hour_closes_after_the_allowed_delay(spark, sf_dir, tmp_path):
    start, dictionary = dt.datetime(2026, 1, 1), load_section_codes(spark, tables.table_path(sf_dir, tables.SECTION_CODES))
    batches = [[0], [25 * 60, 5], [25 * 60 + 1, 6], [7, 25 * 60 + 2]]  # minutes; the last 7 comes too late
    for number, minutes in enumerate(batches):
        rows = spark.createDataFrame([(None, start + dt.timedelta(minutes=m)) for m in minutes], "value binary, timestamp timestamp")
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/topic")
        hourly.count_hours(stream, dictionary, f"{tmp_path}/counts")
        assert hourly.late_records(spark, f"{tmp_path}/counts").count() == (number == 3)
    first = hourly.closed_hours(spark, f"{tmp_path}/counts").where(F.col("hour") == start).first()
    assert first.records == 3 and hourly.all_hours(spark, f"{tmp_path}/counts").agg(F.sum("records")).first()[0] == 7
