"""Near-duplicate groups from SimHash fingerprints within a few bits of each other.

Two fingerprints at most 3 bits apart are found by meeting in the middle: each
sends out all variants within half that distance, and neighbours send a common
one.  As 3 is odd, one bit is left over; it lies in one of three segments of the
64 bits, so every fingerprint sends its variants once without each segment.  That
makes 131 short rows instead of the 2,081 that balls of radius 2 would need.
Fingerprints that collide are then compared in full.

Equal fingerprints are reduced to one before anything is sent.  Where very many
fingerprints share a variant, they are not compared pair by pair: they send full
balls, within which all are linked by construction.

Null and empty texts have fingerprint 0, which links like any other.  Rows with
equal ids are grouped by their own texts; a null id is never a group's smallest
unless all are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from newsroute.llm.components import components
from newsroute.llm.storage import row_key, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints with a common variant that one task compares with each other.
CROWD = 5_000
LINK = "a bigint, b bigint"


def fingerprint_of(text: str, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles, A to Z in lower case."""
    import xxhash

    found = text.encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]).tolist()
    starts = [0, *ends[:-1]]
    last = ends[min(words, len(found)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_of(text.as_py() or "") for text in texts], pa.int64())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: list[int], most: int) -> list[int]:
    """All masks of at most ``most`` of these bits."""
    return [sum(1 << bit for bit in chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def _variants(column: str, masks: list[tuple[int, int]]) -> Column:
    """The column's values, for each mask with only some bits kept and then some flipped."""
    pairs = F.array(*(F.struct(F.lit(_signed(keep)).alias("keep"), F.lit(_signed(flip)).alias("flip")) for keep, flip in masks))
    return F.explode(F.transform(pairs, lambda m: F.col(column).bitwiseAND(m.keep).bitwiseXOR(m.flip)))


def meeting_masks(most: int) -> list[tuple[int, int]]:
    """Masks under which any two fingerprints at most ``most`` bits apart share a variant."""
    if most % 2 == 0:
        return [((1 << 64) - 1, flip) for flip in _flips(list(range(64)), most // 2)]
    masks = []
    for number, segment in enumerate((range(22), range(22, 43), range(43, 64)), 1):
        rest = [bit for bit in range(64) if bit not in segment]
        mark = number << segment[0]  # keeps apart the variants that lack different segments
        masks += [(sum(1 << bit for bit in rest), flip ^ mark) for flip in _flips(rest, most // 2)]
    return masks


def _spanning_links(members: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links within ``most`` bits that connect all members which any such links connect."""
    links, left = [], members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count(left ^ here) <= most
            reached += (found := left[near].tolist())
            links += [(here, other) for other in found]
            left = left[~near]
    return links


def _compared(most: int, crowd: int):
    """Compares the fingerprints of each variant; rows come sorted by variant.

    A link is a pair; a member of a crowd comes back beside a null.
    """

    def batch(links: list[tuple[int, int | None]]) -> pa.RecordBatch:
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(map(int, a), pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variants, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        held: list[np.ndarray] = []

        def runs(variants: np.ndarray, prints: np.ndarray) -> list[tuple[int, int | None]]:
            bounds = np.flatnonzero(np.diff(variants, prepend=variants[:1] - 1, append=variants[-1:] + 1))
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            a, b = prints[pairs], prints[pairs + 1]
            near = np.bitwise_count(a ^ b) <= most
            links = list(zip(a[near].tolist(), b[near].tolist()))
            for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                members = prints[start : start + size]
                links += _spanning_links(members, most) if size <= crowd else [(x, None) for x in members.tolist()]
            return links

        for part in batches:
            variants = np.concatenate([variants, part.column("variant").to_numpy()])
            prints = np.concatenate([prints, part.column("print").to_numpy()])
            if not len(variants):
                continue
            open_run = int(np.searchsorted(variants, variants[-1]))
            if open_run:
                yield batch(runs(variants[:open_run], prints[:open_run]))
                variants, prints = variants[open_run:], prints[open_run:]
        if len(variants):
            yield batch(runs(variants, prints))

    return compare


def _crowd_links(crowd: DataFrame, most: int) -> DataFrame:
    """Links a crowd through points that lie within half the distance of one member.

    Every member within the other half of such a point is linked to it; the two
    halves add up to ``most``, so each link is right, and no pair is missed.
    """
    whole, bits = (1 << 64) - 1, list(range(64))
    near = crowd.select(F.col("a").alias("b"), _variants("a", [(whole, m) for m in _flips(bits, most // 2)]).alias("point"))
    hubs = near.groupBy("point").agg(F.min("b").alias("b"))
    far = crowd.select("a", _variants("a", [(whole, m) for m in _flips(bits, most - most // 2)]).alias("point"))
    return far.join(hubs, "point").where("a != b").select("a", "b")


def near_links(prints: DataFrame, most: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links a, b that connect all fingerprints (column ``print``, distinct) within ``most`` bits."""
    sent = prints.select("print", _variants("print", meeting_masks(most)).alias("variant"))
    sent = sent.repartition("variant").sortWithinPartitions("variant", "print")
    found = stored(sent.mapInArrow(_compared(most, crowd), LINK).distinct(), "fingerprint-links")
    links, crowded = found.where("b IS NOT NULL"), found.where("b IS NULL").select("a")
    return links.union(_crowd_links(crowded, most)) if crowded.take(1) else links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Rows of id, row_key, fingerprint, group (its smallest fingerprint) and component_id (its smallest id)."""
    rows = docs.select(F.col(key).alias("id"), row_key(key, text).alias("row_key"), fingerprint(text).alias("print"))
    rows = stored(rows, "fingerprints")
    prints = rows.groupBy("print").agg(F.min("id").alias("least"))
    roots = components(near_links(prints.select("print"), most, crowd))
    grouped = prints.join(roots, F.col("print") == F.col("node"), "left")
    grouped = grouped.select("print", "least", F.coalesce("root", "print").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    groups = grouped.join(smallest, "group").select(F.col("print").alias("fingerprint"), "group", "component_id")
    return rows.withColumnRenamed("print", "fingerprint").join(groups, "fingerprint")
