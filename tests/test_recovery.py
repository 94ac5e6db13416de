"""Messages that a log lacks, matched by content."""

from __future__ import annotations

from collections import Counter

from newsroute.streaming.recovery import missed_messages

SCHEMA = "id bigint, text string, label double"


def test_messages_are_missed_as_often_as_the_log_lacks_them(spark):
    # Made-up messages with nulls and values that only differ in where their parts end.
    a, b, c, d, e = (1, "a", 2.0), (None, "a", 2.0), (1, "a", None), (1, "", 2.0), (1, "a,2", None)
    came, logged = [a, a, a, b, b, c, d, e], [a, a, b, b, b, d, (9, "z", 1.0)]
    found = missed_messages(spark.createDataFrame(came, SCHEMA), spark.createDataFrame(logged, SCHEMA)).collect()
    assert {tuple(row)[:3]: row.times for row in found} == dict(Counter(came) - Counter(logged)) == {a: 1, c: 1, e: 1}
    assert missed_messages(spark.createDataFrame([], SCHEMA), spark.createDataFrame(logged, SCHEMA)).isEmpty()
