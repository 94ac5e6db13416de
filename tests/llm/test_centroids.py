"""Centroid clustering against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from newsroute.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, point string, norm string, cluster string"


def plain(rows: list[tuple], size: int, clusters: int, rounds: int, scale: int) -> tuple[list, list]:
    """Members as (id, cluster, distance), and the centroids."""
    usable = [(i, v) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    points = [(i, [math.floor(max(-centroids.REACH, min(centroids.REACH, x * scale))) for x in v]) for i, v in usable]
    place = lambda p: (p[0] is None, hashlib.sha256(f"1:{p[0]}".encode()).hexdigest() if p[0] is not None else "", p[1])
    found = [point for _, point in sorted(points, key=place)[:clusters]]

    def assign() -> list:
        return [(i, *min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(found))) for i, p in points]

    for _ in range(rounds):
        now = assign()
        for n in range(len(found)):
            own = [p for (_, p), (_, _, c) in zip(points, now) if c == n]
            if own:
                found[n] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, n, d) for i, d, n in assign()], found


def rows(spread: float) -> list[tuple]:
    rng = random.Random(7)
    made = [(i, [rng.gauss(i % 5, 0.3) * spread for _ in range(4)]) for i in range(200)]
    odd = [None, [], [1.0] * 3, [1.0] * 5, [None, 1.0, 1.0, 1.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0], [0.0] * 4]
    return [*made, made[3], made[3], (None, [spread] * 4), *((300 + i, v) for i, v in enumerate(odd))]


@pytest.mark.parametrize(("spread", "clusters", "most"), [(1.0, 7, 300), (1e4, 1, 300), (1e30, 5, 300), (1.0, 16, 9)])
def test_clusters_equal_a_plain_version(spark, spread, clusters, most):
    table = spark.createDataFrame([(*row, "a", "b", "c") for row in rows(spread)[:most]], SCHEMA)
    found = centroids.cluster(table, "vec_id", "embedding", 4, clusters, 2)
    exact = [(row.vec_id, row.embedding) for row in table.select("vec_id", "embedding").collect()]
    members, expected = plain(exact, 4, clusters, 2, 64)
    by_text = lambda row: str(tuple(row))
    assert sorted(map(tuple, found.members.collect()), key=by_text) == sorted(members, key=by_text)
    table = {row.cluster: row for row in found.centroids.collect()}
    assert [table[n].centroid for n in range(len(table))] == expected
    for n, row in table.items():
        own = [d for _, c, d in members if c == n]
        assert (row["size"], row.inertia) == (len(own), sum(own))


def test_no_usable_vector_gives_no_rows(spark):
    for made in ([], [(1, None, "a", "b", "c")]):
        found = centroids.cluster(spark.createDataFrame(made, SCHEMA), "vec_id", "embedding", 4)
        assert found.members.count() == found.centroids.count() == 0
