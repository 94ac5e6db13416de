"""Shards of nearly equal size from a consistent-hash ring with bounded loads.

Every shard owns many small arcs of a ring, its virtual nodes, and a document
belongs to the arc that its id hashes to.  A shard takes its own documents until
it is full; the rest go on clockwise to the next shard with room.  So no shard
exceeds the mean by more than ``SLACK`` and a document, and when shards are added
or removed, most documents stay where they are.

The ring is divided into a fixed number of cells, and only the cells' sizes are
brought together to plan where each shard fills up.  Null texts have no bytes.
Rows with equal ids share a place on the ring and are told apart by their order.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newsroute.llm.storage import stored

SLACK = 0.0002
NODES = 64
#: Cells of the ring.  Fixed, so that documents keep their places when shards are added.
CELLS = 1 << 15
ROW_BYTES = 16


def plan_ring(sizes: dict[int, int], shards: int, slack: float = SLACK) -> list[tuple[int, int, int, int]]:
    """Stretches of the ring as (cell, first byte, end byte, shard), given the bytes in each cell.

    A cell stays whole where any shard has room for it; otherwise the shards with
    the most room share it.
    """
    nodes = sorted((zlib.crc32(f"shard {s}, node {n}".encode()) % CELLS, s) for s in range(shards) for n in range(NODES))
    room = [int(sum(sizes.values()) / shards * (1 + slack)) + 1] * shards
    plan, left_over, node = [], [], 0
    for cell in sorted(sizes):
        while node < len(nodes) and nodes[node][0] < cell:
            node += 1
        owner = nodes[node % len(nodes)][1]
        if sizes[cell] <= room[owner]:
            room[owner] -= sizes[cell]
            plan.append((cell, 0, sizes[cell], owner))
        else:
            left_over.append((-sizes[cell], cell, node))
    for _, cell, node in sorted(left_over):
        size, reached = sizes[cell], 0
        if size <= max(room):
            clockwise = (nodes[(node + step) % len(nodes)][1] for step in range(1, len(nodes)))
            order = [next(shard for shard in clockwise if room[shard] >= size)]
        else:
            order = sorted(range(shards), key=lambda shard: -room[shard])
        for shard in order:
            taken = min(size - reached, max(room[shard], 1))
            room[shard] -= taken
            plan.append((cell, reached, reached + taken, shard))
            reached += taken
            if reached == size:
                break
    return plan


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slack: float = SLACK) -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot (gapless from 0 in each shard)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS))
    rows = docs.select(
        F.col(key).alias("id"),
        (F.octet_length(whole) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        cell.alias("cell"),
    )
    rows = stored(rows, "document-sizes")
    sizes = {r.cell: r.bytes for r in rows.groupBy("cell").agg(F.sum("size").alias("bytes")).collect()}
    # One stretch for each cell and a few for each full shard, whatever the number of documents.
    plan = docs.sparkSession.createDataFrame(plan_ring(sizes, shards, slack), "cell bigint, begin bigint, end bigint, shard int")
    in_cell = W.partitionBy("cell").orderBy(F.xxhash64("id", F.lit(1)), "id", "text_crc32").rowsBetween(W.unboundedPreceding, 0)
    at = F.col("at") - F.col("size")
    placed = rows.withColumn("at", F.sum("size").over(in_cell)).join(F.broadcast(plan), "cell").where((at >= F.col("begin")) & (at < F.col("end")))
    counts = placed.groupBy("cell", "begin", "shard").agg(F.count("*").alias("rows"))
    earlier = W.partitionBy("shard").orderBy("cell", "begin").rowsBetween(W.unboundedPreceding, -1)
    counts = counts.select("cell", "begin", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("earlier"))
    place = F.row_number().over(W.partitionBy("cell", "begin").orderBy("at")) - 1
    placed = placed.withColumn("place", place).join(counts, ["cell", "begin"])
    return placed.select("id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("place")).alias("slot"))
