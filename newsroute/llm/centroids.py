"""Centroid clustering of vectors on an integer lattice, with exact arithmetic.

Every component is scaled and rounded down to an integer, so that distances, sums
and centroids are exact and a rerun on any cluster gives the same clusters.  The
dot products of a vector with the centroids come from ``zip_with`` and
``aggregate`` over literal arrays.  Several centroids share one such array, each in
its own bits of the 64, as many as the length of the longest vector leaves room for.

Only vectors with the expected number of components, none of them null, infinite or
NaN, take part; the others have no row in any result.  Components whose scaled value
lies beyond ``REACH`` count as that bound, which keeps every distance within 64 bits.
Rows that repeat take part as often as they occur.  A null id is never a first
centroid while there are others.  With fewer vectors than clusters, each is a centroid.
"""

from __future__ import annotations

from functools import partial
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsroute.llm.storage import stored

#: Largest scaled component.
REACH = 1 << 26
SCHEMA = "cluster int, centroid array<bigint>"


class Clusters(NamedTuple):
    """``members``: id, cluster and squared distance; ``centroids``: cluster, centroid, inertia, size (0 if empty)."""

    members: DataFrame
    centroids: DataFrame


def lattice_points(vectors: DataFrame, key: str, vector: str, components: int, scale: int) -> DataFrame:
    """Rows of id, point (integers) and norm (its squared length) for all usable vectors."""
    infinite = F.lit(float("inf"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(REACH))), F.lit(-float(REACH)))))
    points = vectors.where((F.size(vector) == components) & usable).select(F.col(key).alias("id"), scaled.alias("point"))
    return points.withColumn("norm", F.aggregate("point", F.lit(0).cast("bigint"), lambda total, x: total + x * x))


def nearest(centroids: list[list[int]], longest: int) -> Column:
    """The nearest centroid to ``point`` as a struct of distance and cluster; ties go to the smaller number.

    ``longest`` is the largest ``norm`` of any point.  It bounds every dot product, and
    so the bits that one takes; ``half`` is added to each to keep it from going negative.
    """
    norms = [sum(x * x for x in centroid) for centroid in centroids]
    bits = isqrt(longest * max(norms)).bit_length() + 2
    lanes, half = max(1, 63 // bits), 1 << (bits - 1)

    def distances(numbers: range, dots: Column) -> Column:
        dot = [F.shiftright(dots, bits * lane).bitwiseAND(F.lit((1 << bits) - 1)) - F.lit(half) for lane in range(len(numbers))]
        return F.array(*(F.struct((F.col("norm") + norms[n] - 2 * d).alias("distance"), F.lit(n).alias("cluster")) for n, d in zip(numbers, dot)))

    found = []
    for first in range(0, len(centroids), lanes):
        numbers = range(first, min(first + lanes, len(centroids)))
        packed = [sum(x << (bits * lane) for lane, x in enumerate(column)) for column in zip(*(centroids[n] for n in numbers))]
        start = sum(half << (bits * lane) for lane in range(len(numbers)))
        products = F.zip_with("point", F.array(*(F.lit(x).cast("bigint") for x in packed)), lambda x, c: x * c)
        dots = F.aggregate(products, F.lit(start).cast("bigint"), lambda total, x: total + x)
        # An array of one, so that the dot products are computed once for all these centroids.
        found.append(F.transform(F.array(dots), partial(distances, numbers))[0])
    return F.array_min(F.concat(*found))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The points whose seeded ids have the smallest digests."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    return [row.point for row in points.orderBy(place.asc_nulls_last(), "point").limit(clusters).select("point").collect()]


def cluster(
    vectors: DataFrame,
    key: str,
    vector: str,
    components: int,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> Clusters:
    """Moves centroids to the mean of their vectors, rounded down, for some rounds, and assigns every vector.

    A round is one pass without a sort: sums are taken per task, and only those of
    each cluster are shuffled.  A centroid without vectors stays where it is.
    """
    spark = vectors.sparkSession
    points = stored(lattice_points(vectors, key, vector, components, scale), "lattice-points")
    centroids = first_centroids(points, clusters, seed)
    if not centroids:
        none = spark.createDataFrame([], f"{SCHEMA}, inertia bigint, size bigint")
        return Clusters(points.select("id", F.lit(0).alias("cluster"), F.col("norm").alias("distance")), none)
    longest = points.agg(F.max("norm")).first()[0]
    sums = [F.sum(F.get("point", F.lit(i))).alias(f"sum_{i}") for i in range(components)]
    for _ in range(rounds):
        assigned = points.withColumn("cluster", nearest(centroids, longest).cluster)
        for row in assigned.groupBy("cluster").agg(F.count("*").alias("size"), *sums).collect():
            centroids[row.cluster] = [row[f"sum_{i}"] // row["size"] for i in range(components)]
    members = points.select("id", nearest(centroids, longest).alias("nearest"))
    members = stored(members.select("id", "nearest.cluster", "nearest.distance"), "cluster-members")
    totals = members.groupBy("cluster").agg(F.sum("distance").alias("inertia"), F.count("*").alias("size"))
    table = spark.createDataFrame(list(enumerate(centroids)), SCHEMA).join(F.broadcast(totals), "cluster", "left")
    return Clusters(members, table.fillna(0, ["inertia", "size"]))
