"""Removes passages that an earlier document has, whatever surrounds them.

A byte goes if it lies in a string of ``LEAST`` bytes that also begins somewhere in a
document with a smaller id.  Strings are judged on the texts as they came.

Equal strings of that length have their least 16-byte part at the same place.  So every
text is cut into stretches of neighbouring strings that agree in this part, and only
stretches whose part another document has too are sent on, dealt out by it.  A task then
sorts the suffixes of its stretches one bucket after another, up to ``LEAST`` bytes deep, and
equal strings come to lie side by side, the smallest id first.  Memory is bounded by
the bucket, not by the texts.

Null texts are empty.  A null id counts as larger than all others.  Documents with equal
ids take nothing from each other, so rows that repeat stay or go alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from newsroute.llm.key_table import holds, key_table
from newsroute.llm.storage import stored
from newsroute.llm.words import BASE, mixed, slices

LEAST = 50
PART = 16
#: Bytes of stretches that are sorted together.
BUCKET_BYTES = 1 << 20
NO_ID = (1 << 63) - 1


def _least_parts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``LEAST`` bytes the hash and the place of its least part, the first of equal ones."""
    hashes, size, factor = data.astype(np.uint64) + np.uint64(1), 1, BASE
    while size < PART:
        hashes = hashes[:-size] * factor + hashes[size:]
        size, factor = 2 * size, factor * factor
    hashes = mixed(hashes)
    places, size, most = np.arange(len(hashes), dtype=np.int32), 1, LEAST - PART + 1
    while size < most:
        step = min(size, most - size)
        later = hashes[step:] < hashes[:-step]
        hashes, places = np.where(later, hashes[step:], hashes[:-step]), np.where(later, places[step:], places[:-step])
        size += step
    return hashes, places


def _stretches(texts: pa.Array) -> Iterator[tuple]:
    """For some texts at a time: bytes, bounds, and the text, hash, first and last string of each stretch."""
    for data, bounds in slices(texts):
        if len(data) < LEAST:
            yield data, bounds, np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            continue
        hashes, places = _least_parts(data)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        whole = text[: len(hashes)] == text[LEAST - 1 :]
        new = np.append(True, (places[1:] != places[:-1]) | (text[1 : len(hashes)] != text[: len(hashes) - 1])) & whole
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(hashes)) - 1
        last = np.minimum(last, bounds[1:][text[first]] - LEAST)
        yield data, bounds, text[first], hashes[first], first, last


def _part_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least parts of each text, once for a text, with the number of texts in a batch that have it."""
    for batch in batches:
        for _, _, text, hashes, _, _ in _stretches(batch.column("text")):
            _, once = np.unique(hashes ^ mixed(text.astype(np.uint64)), return_index=True)
            keys, texts = np.unique(hashes[once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.minimum(texts, 2).astype(np.int8))], names=["key", "texts"])


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pieces of ``data`` as a binary column."""
    ends = np.append(0, np.cumsum(sizes))
    found = data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found)])


def _repeated(id: np.ndarray, version: np.ndarray, start: np.ndarray, bytes_: pa.Array) -> pa.RecordBatch:
    """Sorts all strings of these stretches; returns the spans of those that a smaller id has."""
    _, ends, data = bytes_.buffers()
    ends = np.frombuffer(ends, np.int32)[bytes_.offset :][: len(bytes_) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)
    counts = np.diff(ends) - LEAST + 1
    own = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(own)) - np.repeat(np.append(0, np.cumsum(counts))[:-1], counts)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(">u8")[:, 0].astype(np.uint64)
    depths = [*range(0, LEAST - 8, 8), LEAST - 8]
    words = [eight[ends[own] + place + depth] for depth in depths]
    order = np.lexsort(words[::-1])
    new = np.append(True, np.logical_or.reduce([word[order][1:] != word[order][:-1] for word in words]))
    ids = id[own[order]]
    gone = np.zeros(len(own), bool)
    gone[order] = ids > np.minimum.reduceat(ids, np.flatnonzero(new))[np.cumsum(new) - 1]
    at = np.flatnonzero(gone)
    begins = np.append(True, (np.diff(at) > 1) | (np.diff(own[at]) > 0)) if len(at) else np.zeros(0, bool)
    firsts, lasts = at[begins], at[np.append(begins[1:], True)] if len(at) else at
    text, start = own[firsts], start[own[firsts]]
    columns = id[text], version[text], start + place[firsts], start + place[lasts] + LEAST
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "version", "start", "end"])


def _sorted_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes stretches in the order of their keys, and sorts those of whole keys together."""
    held: list[pa.RecordBatch] = []

    def spans(table: pa.Table) -> pa.RecordBatch:
        return _repeated(*(table.column(name).to_numpy() for name in ("id", "version", "start")), table.column("bytes").combine_chunks())

    for batch in batches:
        held.append(batch)
        if sum(part.nbytes for part in held) >= BUCKET_BYTES:
            table = pa.Table.from_batches(held)
            keys = table.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield spans(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield spans(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Rows of id, version, start and end in bytes, which may overlap; ``docs`` has columns id, version (int) and text."""
    counted = docs.select("text").mapInArrow(_part_keys, "key bigint, texts tinyint").groupBy("key").agg(F.sum("texts").alias("texts"))
    shared = docs.sparkSession.sparkContext.broadcast(key_table(counted.where("texts > 1")))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, ids, versions = 0, batch.column("id").to_numpy(), batch.column("version").to_numpy()
            for data, bounds, text, hashes, first, last in _stretches(batch.column("text")):
                passed = holds(shared.value, hashes)
                text, hashes, first, last = (x[passed] for x in (text, hashes, first, last))
                # Half a hash is enough to deal them out: strings are compared in full.
                columns = [pa.array(x) for x in (hashes.astype(np.uint32).view(np.int32), ids[base + text], versions[base + text], first - bounds[text])]
                base += len(bounds) - 1
                yield pa.RecordBatch.from_arrays([*columns, _gather(data, first, last - first + LEAST)], names=["key", "id", "version", "start", "bytes"])

    stretches = docs.mapInArrow(sent, "key int, id bigint, version int, start bigint, bytes binary")
    return stretches.repartition("key").sortWithinPartitions("key").mapInArrow(_sorted_buckets, "id bigint, version int, start bigint, end bigint")


KEPT = StructType().add("removed", LongType()).add("spans", LongType()).add("kept", BinaryType())


@F.arrow_udf(KEPT)
def _without(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """What is left of texts without some spans, and the number of bytes and of runs that go."""
    rows = []
    for text, start, end in zip(texts, starts, ends):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, np.array(start.as_py() or [], np.int64), 1)
        np.add.at(change, np.array(end.as_py() or [], np.int64), -1)
        gone = np.cumsum(change)[:-1] > 0
        rows.append({"removed": int(gone.sum()), "spans": int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), "kept": data[~gone].tobytes()})
    return pa.array(rows, pa.struct([("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of id, size (in bytes), removed (bytes), spans (runs removed) and kept (the bytes left)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    ids = F.col(key).alias("own_id"), F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id")
    rows = docs.select(*ids, F.hash(text).alias("version"), whole.alias("text"))  # a version tells apart texts with equal ids
    spans = stored(repeated_spans(rows.drop("own_id")), "repeated-spans")
    spans = spans.groupBy("id", "version").agg(F.collect_set("start").alias("starts"), F.collect_set("end").alias("ends"))
    found = rows.join(spans, ["id", "version"], "left")
    cut: Column = F.when(F.col("starts").isNotNull(), F.col("text"))
    found = found.withColumn("cut", _without(cut, "starts", "ends"))
    plain = F.col("starts").isNull()
    return found.select(
        F.col("own_id").alias("id"),
        F.octet_length("text").cast("long").alias("size"),
        "cut.removed",
        "cut.spans",
        F.when(plain, F.col("text").cast("binary")).otherwise(F.col("cut.kept")).alias("kept"),
    )
