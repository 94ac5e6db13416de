"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in shuffled order, up to three times over.  A
document's virtual finish time is its source's running token count divided by
the source's target; sorted by that time, all sources advance in proportion, and
the mix ends when the total budget is used up.

Running totals are taken in two steps, within small slices of the order and over
the slices' sums, so no source needs a task of its own however large it is.

Null texts and texts without words have size 0 and are never taken.  Null is a
source of its own and sorts last.  Repeated rows are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newsroute.llm.storage import row_key, stored

MAX_PASSES = 3
SLICES = 1024
WEIGHTS = (1, 2, 3)


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds a weight and a target to each row of (source, source_size).

    The weights repeat in order of the sources' names.  Targets share the total
    size by weight; none exceeds MAX_PASSES times its source, and what that cuts
    off goes to the others.  The common level per unit of weight that solves this
    is the largest one found when the sources that are full first are set aside.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*map(F.lit, WEIGHTS))
    sizes = sizes.withColumn("weight", F.element_at(weights, (place - 1) % len(WEIGHTS) + 1))
    most = MAX_PASSES * F.col("source_size")
    by_fill = W.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(most).over(by_fill.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, W.unboundedFollowing))
    total = F.sum("source_size").over(W.partitionBy())
    sizes = sizes.withColumn("level", (total - full) / open_weight)
    level = F.max("level").over(W.partitionBy())
    return sizes.withColumn("target", F.least(most.cast("double"), level * F.col("weight"))).drop("level")


def running_total(rows: DataFrame, value: str, order: list[str], part: Column, within: list[str]) -> DataFrame:
    """Adds ``total``: the sum of ``value`` up to and including each row, by ``within``.

    ``part`` numbers slices of the order and must never fall as ``order`` rises.
    """
    rows = rows.withColumn("slice", part)
    sums = rows.groupBy(*within, "slice").agg(F.sum(value).alias("sum"))
    earlier = W.partitionBy(*within).orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(earlier), F.lit(0))).drop("sum")
    inside = W.partitionBy(*within, "slice").orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    rows = rows.withColumn("inside", F.sum(value).over(inside)).join(sums, [*within, "slice"])
    return rows.withColumn("total", F.col("before") + F.col("inside")).drop("slice", "before", "inside")


def sized_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7) -> DataFrame:
    """Stores what mixing needs of each document, with its source's target and its shuffled place."""
    rows = docs.select(
        F.col(key).alias("id"),
        F.col(source).cast("string").alias("source"),
        word_count(text).alias("size"),
        row_key(key, text, source).alias("row_key"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows.withColumn("spot", F.xxhash64("row_key", F.lit(seed))), "document-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = stored(targets.withColumn("queue", F.xxhash64(F.struct("source", F.col("source").isNull()))), "source-targets")
    return rows.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")


def schedule(sized: DataFrame) -> DataFrame:
    """The mix in order: a row for each time that a document is taken.

    ``finish`` is the virtual time at which the document has been sent, in units
    of the whole mix, and ``pass`` counts how often it was sent before.
    """
    spot_slice = F.shiftrightunsigned("spot", 54)
    queued = running_total(sized.where("size > 0 and target > 0"), "size", ["spot", "row"], spot_slice, ["queue"])
    sent = queued.withColumnRenamed("total", "place").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
    sent = sent.withColumn("finish", (F.col("pass") * F.col("source_size") + F.col("place")) / F.col("target"))
    budget = sized.groupBy().agg(F.sum("size").alias("budget")).first().budget or 0
    time_slice = F.floor(F.col("finish") / (1 + F.col("finish")) * 4 * SLICES)  # finer up to time 1, where the mix ends
    timed = running_total(sent, "size", ["finish", "queue", "row"], time_slice, [])
    return timed.where(F.col("total") <= budget).drop("total", "place").orderBy("finish", "queue", "row")
