"""Packing documents into training sequences by best-fit decreasing.

Every document becomes its token ids and a separator.  Only documents longer
than a sequence are cut: into full pieces, with what is left over as the first.
The pieces are spread over groups at random and sorted by length, longest first;
each goes into the open sequence with the least room that still holds it.  A
segment tree over the possible amounts of room finds that sequence, so a piece
costs logarithmic time and a task keeps no texts in memory.

Null and empty texts are packed as their separator alone.  Rows that repeat are
packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsroute.llm.tokens import byte_bpe

SEQUENCE_TOKENS = 1024
SEPARATOR = 2
#: Documents packed together, and the bytes of their texts.  A group wastes at most about one sequence.
GROUP_DOCUMENTS = 30_000
GROUP_BYTES = 256 << 20
#: Token ids that a task gathers before it passes them on.
BATCH_BYTES = 4 << 20


class OpenSequences:
    """Open sequences by the room left in them, under a tree of how many there are."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the tightest sequence with ``length`` tokens of room, and its room."""
        node = length + self._leaves
        while not self._count[node]:
            while node & 1:  # a right child: everything further right lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            node += not self._count[node]
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room


def fit(lengths: list[int], opened: OpenSequences, first: int, most: int) -> tuple[list[int], list[int], int]:
    """Sequence and offset of each piece, and the number of sequences so far."""
    sequences, offsets = [], []
    for length in lengths:
        found = opened.take(length)
        sequence, room = found or (first, most)
        first += found is None
        sequences.append(sequence)
        offsets.append(most - room)
        if room > length:
            opened.add(sequence, room - length)
    return sequences, offsets, first


def token_pieces(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows of id, piece, start, length and ids (little-endian 32-bit) for each document."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = byte_bpe(ranks_file), np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            rows, piece, start, ids, held = [], [], [], [], 0
            for row, whole in enumerate(batch.column(1)):
                tokens = bpe.ids(whole.as_py() or "") + end
                total = len(tokens) // 4
                cuts = [0, *range(total % most or most, total, most), total]
                rows += [row] * (len(cuts) - 1)
                piece += range(len(cuts) - 1)
                start += cuts[:-1]
                ids += [tokens[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
                held += len(tokens)
                if held >= BATCH_BYTES or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(rows, pa.int64())),
                            pa.array(piece, pa.int32()),
                            pa.array(start, pa.int64()),
                            pa.array([len(x) // 4 for x in ids], pa.int64()),
                            pa.array(ids, pa.binary()),
                        ],
                        names=["id", "piece", "start", "length", "ids"],
                    )
                    rows, piece, start, ids, held = [], [], [], [], 0

    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(pieces, f"id {kind}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, groups: int, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to pieces; a group's rows come out longest piece first."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, first = OpenSequences(most), TaskContext.get().partitionId() << 32
        for batch in batches:
            sequences, offsets, first = fit(batch.column("length").to_pylist(), opened, first, most)
            columns = [*batch.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "sequence_id", "offset"])

    spread = F.xxhash64("id", "piece", F.crc32("ids"))
    dealt = pieces.repartition(groups, spread).sortWithinPartitions(F.desc("length"), "id", "piece")
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema]
    return dealt.mapInArrow(placed, ", ".join([*fields, "sequence_id bigint", "offset bigint"]))


def packed_documents(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its ids, its sequence and its offset there."""
    size = docs.agg(F.count("*").alias("documents"), F.coalesce(F.sum(F.octet_length(text).cast("long")), F.lit(0)).alias("bytes")).first()
    groups = max(1, -(-size.documents // GROUP_DOCUMENTS), -(-size.bytes // GROUP_BYTES))
    return pack(token_pieces(docs, ranks_file, key, text), groups)
