"""Dense positions in a sorted order, computed without a one-task window.

A ``row_number()`` over a global order, or over a hot group, runs in one
task.  Instead the rows are range-sorted across the cluster and written once
to shared storage; part files come out in sort order, and Parquet's
``_metadata.row_index`` gives each row's place in its file.  A tiny table of
per-file row counts turns that into a global position.  Group positions
subtract the group's first global position.  Equal sort keys may be spread
over several tasks by a random tie-break, so even one key holding a third of
all rows is split.

The written copy also cuts lineage: a lost executor re-reads it instead of
recomputing the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_TIE = "__tie"
#: Rows that one task may sort to find the one at a position, and rows drawn to split larger ranges.
SORTED_ROWS = 10_000
PIVOTS = 31


def sorted_copy(df: DataFrame, order: list[Column | str], folder: str) -> DataFrame:
    """Write ``df`` sorted by ``order`` to ``folder`` and read it back with
    ``__file`` and ``__row`` (row index within the file)."""
    spark: SparkSession = df.sparkSession
    (
        df.withColumn(_TIE, F.rand(7))
        .orderBy(*order, F.col(_TIE))
        .drop(_TIE)
        .write.mode("overwrite")
        .parquet(folder)
    )
    return spark.read.parquet(folder).select(
        "*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )


def with_global_position(copy: DataFrame) -> DataFrame:
    """Add ``__pos``: 0-based position in the written order (file name, then row)."""
    per_file = copy.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    # One row per written file: bounded by the number of sort partitions.
    starts = per_file.select(
        "__file",
        (F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n")).alias(
            "__start"
        ),
    )
    return copy.join(F.broadcast(starts), "__file").withColumn("__pos", F.col("__start") + F.col("__row")).drop("__start")


def dense_positions(
    df: DataFrame,
    order: list[Column | str],
    folder: str,
    group: list[str] | None = None,
    position: str = "position",
    size: str | None = None,
    group_limit: int | None = None,
) -> DataFrame:
    """``df`` with a 0-based ``position`` in ``order`` (within ``group`` if given).

    ``size`` adds the group's row count.  ``group_limit`` is a known bound on
    the number of groups; the per-group table is broadcast only under it.
    """
    group = group or []
    copy = with_global_position(sorted_copy(df, [*group, *order], folder))
    if group:
        stats = copy.groupBy(*group).agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__size"))
        if group_limit is not None and group_limit <= 100_000:
            stats = F.broadcast(stats)
        copy = copy.join(stats, group)
        pos = F.col("__pos") - F.col("__first")
    else:
        copy = copy.withColumn("__size", F.lit(None))
        pos = F.col("__pos")
    out = copy.withColumn(position, pos)
    if size:
        out = out.withColumn(size, F.col("__size"))
    return out.drop("__first", "__size")


def with_neighbours(positioned: DataFrame, value: str, prev_name: str, next_name: str) -> DataFrame:
    """Add the previous and next row's ``value`` in the global written order.

    Rows are compared within their file, to which the last row of the file before
    and the first row of the file after it are added; so all rows move once.
    """
    borders = positioned.groupBy("__file").agg(F.min_by(value, "__row").alias("__first"), F.max_by(value, "__row").alias("__last"))
    files = Window.orderBy("__file")  # one row per written file
    borders = borders.select(F.lag("__file").over(files).alias("__before"), F.lead("__file").over(files).alias("__after"), "__first", "__last")
    added = borders.select(F.col("__after").alias("__file"), F.lit(-1).cast("bigint").alias("__row"), F.col("__last").alias(value))
    added = added.union(borders.select("__before", F.lit((1 << 63) - 1), "__first")).where("__file IS NOT NULL")
    rows = positioned.withColumn("__own", F.lit(True)).unionByName(added, allowMissingColumns=True)
    w = Window.partitionBy("__file").orderBy("__row")
    return rows.withColumn(prev_name, F.lag(value).over(w)).withColumn(next_name, F.lead(value).over(w)).where("__own").drop("__own")


def row_at(rows: DataFrame, order: list[str], at: int) -> DataFrame:
    """The row of ``rows`` at the 0-based position ``at`` in ascending order, nulls first.

    Far from both ends, the range that holds the position is narrowed down first: rows
    are counted between some of them drawn at random, in passes without a shuffle.  No
    task ever sorts more than ``SORTED_ROWS`` rows, however often a value repeats.
    """
    key, size = F.struct(*order), rows.count()
    while min(at, size - 1 - at) > SORTED_ROWS:
        drawn = rows.select(key.alias("key")).orderBy(F.rand(at)).limit(PIVOTS).distinct().orderBy("key")
        keys = F.array(*(F.struct(*(F.lit(value).cast(rows.schema[name].dataType).alias(name) for name, value in zip(order, row.key))) for row in drawn.collect()))
        # Rows equal to a drawn one count apart from those between it and its neighbours.
        place = F.size(F.filter(keys, lambda k: k < key)) + F.size(F.filter(keys, lambda k: k <= key))
        for row in rows.groupBy(place.alias("place")).count().orderBy("place").collect():
            if at < row["count"]:
                break
            at -= row["count"]
        rows, size = rows.where(place == row.place), row["count"]
        if row.place % 2:
            return rows.limit(1)
    ascending = at <= size // 2
    sides = [F.col(name).asc_nulls_first() if ascending else F.col(name).desc_nulls_last() for name in order]
    return rows.orderBy(*sides).offset(at if ascending else size - 1 - at).limit(1)
