"""A bounded set of labelled documents to learn from, each text once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def examples(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of id and label, about ``most`` of each label at most.

    ``labels`` has columns id and label (0 or 1); null labels are left out.  Larger
    sets are thinned by a hash of the id, so a rerun learns from the same ones.
    Copies of a text would count it many times over; only one of them is used.
    """
    labels = labels.where("label IS NOT NULL AND id IS NOT NULL")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    shares = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, most / n)))) if counts else None
    place = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1_000_000)) / 1_000_000
    chosen = labels.where(place < shares[F.col("label")]) if counts else labels
    texts = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text"))
    found = texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.min(F.struct("id", "label")).alias("first"))
    return found.select("first.*")
