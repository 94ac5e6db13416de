"""Redeliveries in a stream: any division into batches, restarts, and what is remembered."""

from __future__ import annotations

import datetime as dt
import os
import random

from newsroute.streaming import redelivery
from newsroute.streaming.jobs import read_batches

START, HOUR = dt.datetime(2026, 1, 1), dt.timedelta(hours=1)


def made_up_records() -> list[tuple]:
    """Few contents at times up to 48 hours out of order, so that most spans hold several copies."""
    rng, found = random.Random(7), []
    for partition in (0, 1):
        for offset in range(400):
            late = rng.choice([0, 0, 1, 24, 47, 48])
            key, value = rng.choice([(b"a", b"1"), (b"a1", b""), (b"a", None), (None, None), (None, b"a"), *[(b"k", b"%d" % i) for i in range(9)]])
            found.append((partition, offset, key, value, START + (offset - late) * HOUR))
    return found


def plain_result(records: list[tuple]) -> set[tuple]:
    def again(record: tuple) -> bool:
        return any(
            e[0] == record[0] and e[1] < record[1] and e[2:4] == record[2:4] and abs(e[4] - record[4]) <= 48 * HOUR for e in records
        )

    return {record[:2] for record in records if not again(record)}


def test_batches_and_restarts_do_not_change_the_result(spark, tmp_path):
    records = made_up_records()
    due = plain_result(records)
    assert 20 < len(due) < len(records) / 2
    for name, bounds in {"one": [0, 400], "many": [0, 3, 4, 90, 250, 251, 400]}.items():
        topic, target = f"{tmp_path}/{name}/topic", f"{tmp_path}/{name}/out"
        for first, last in zip(bounds, bounds[1:]):
            part = [record for record in records if first <= record[1] < last]
            spark.createDataFrame(part, redelivery.RECORDS).write.mode("append").parquet(topic)
            stream = spark.readStream.schema(redelivery.RECORDS).parquet(topic)
            redelivery.pass_new_records(stream, target)
        found = read_batches(spark, f"{target}/records", redelivery.RECORDS).collect()
        assert sorted(row[:2] for row in found) == sorted(due)
        last = len(bounds) - 2
        kept = read_batches(spark, f"{target}/remembered/batch={last}", redelivery.REMEMBERED)
        assert 0 < kept.count() <= 2 * 14 * 4  # partitions, contents and spans within reach


def test_memory_of_earlier_batches_is_dropped_within_a_run(spark, tmp_path):
    rows = spark.createDataFrame(made_up_records(), redelivery.RECORDS)
    for number in range(4):
        rows.where(f"floor(offset / 100) = {number}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
    stream = spark.readStream.schema(redelivery.RECORDS).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic")
    redelivery.pass_new_records(stream, f"{tmp_path}/out")
    assert sorted(os.listdir(f"{tmp_path}/out/remembered")) == ["batch=2", "batch=3"]
    found = read_batches(spark, f"{tmp_path}/out/records", redelivery.RECORDS).collect()
    assert {row[:2] for row in found} == plain_result(made_up_records())
