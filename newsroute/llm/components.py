"""Connected components of a link table that no machine has to hold whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsroute.llm.storage import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours, and then its smaller ones, to the smallest of them."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Maps every linked node to the smallest node of its component: rows of node, root.

    ``links`` holds pairs a, b in either order.  Each pass writes its table to
    shared storage, and paths of any shape shrink by a constant factor.  Nodes
    that are the smallest of their component have no row.
    """
    state = F.count("*").alias("links"), F.bit_xor(F.xxhash64("a", "b")).alias("hash")
    links, before = stored(links.where("a != b").distinct(), "links"), None
    while True:
        now = links.agg(*state).first()
        if now == before or not now.links:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links, before = stored(_towards_smallest(links), "links"), now
