"""Operators that compare, order or group documents, against plain versions."""

from __future__ import annotations

import string
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newsroute.llm import exact_dedup, mixing, packing, sharding, simhash
from newsroute.llm.components import components
from newsroute.llm.tokens import tokenizer_file

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normal(text: str | None) -> str:
    return (text or "").translate(LOWER)


def test_exact_copies_keep_the_largest_id(spark, docs):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[normal(row.text)].append(-1 if row.doc_id is None else row.doc_id)
    found = exact_dedup.find_copies(docs, exact_dedup.DigestIndex(spark)).collect()
    assert len(found) == docs.count() and sum(row.kept for row in found) == len(groups)
    largest = {max(ids): len(ids) for ids in groups.values()}
    assert {row.keep_id: row.group_size for row in found} == largest


def test_index_turns_away_what_it_has(spark, docs):
    index = exact_dedup.DigestIndex(spark, buckets=4)
    kept = exact_dedup.deduplicate(docs.where("doc_id < 20"), index)
    assert kept.columns == docs.columns and kept.count() == 20
    reopened = exact_dedup.DigestIndex(spark, index.path, buckets=4)
    later = exact_dedup.deduplicate(docs, reopened)
    texts = {normal(row.text) for row in docs.collect()} - {normal(row.text) for row in docs.where("doc_id < 20").collect()}
    assert sorted(normal(row.text) for row in later.collect()) == sorted(texts)


def test_a_delivery_run_again_finds_the_same_documents_new(spark, docs):
    index = exact_dedup.DigestIndex(spark, buckets=4)
    exact_dedup.deduplicate(docs, index, delivery="monday")  # lost before its result was stored
    texts = {normal(row.text) for row in docs.collect()}
    again = exact_dedup.deduplicate(docs, index, delivery="monday")
    assert sorted(normal(row.text) for row in again.collect()) == sorted(texts)
    assert sum(row.kept for row in exact_dedup.find_copies(docs, index, delivery="monday").collect()) == len(texts)
    assert exact_dedup.deduplicate(docs, index, delivery="tuesday").count() == 0


def test_long_documents_are_packed_in_several_groups(docs, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 20_000)
    found = packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select("sequence_id").distinct().collect()
    assert len({row.sequence_id >> 32 for row in found}) > 2


@pytest.mark.parametrize("crowd", [simhash.CROWD, 2])
def test_near_duplicates_equal_all_pairs(spark, docs, crowd):
    found = simhash.near_duplicates(docs, crowd=crowd).collect()
    prints = np.array(sorted({row.fingerprint for row in found}))
    root = list(range(len(prints)))
    for _ in prints:
        for i, own in enumerate(prints):
            near = np.flatnonzero(np.bitwise_count(prints ^ own) <= simhash.MAX_BITS)
            root[i] = min(root[j] for j in near)
    group = dict(zip(prints.tolist(), root))
    least = defaultdict(lambda: None)
    for row in found:
        if row.id is not None:
            known = least[group[row.fingerprint]]
            least[group[row.fingerprint]] = row.id if known is None else min(known, row.id)
    assert len(found) == docs.count()
    assert all(row.component_id == least[group[row.fingerprint]] for row in found)


def test_planted_fingerprints_link_at_three_bits_only(spark):
    base = 0x0123456789ABCDEF
    flips = [0, 0b111, 1 | 1 << 30 | 1 << 62, 0b1111 << 40]
    prints = spark.createDataFrame([(base ^ flip,) for flip in flips], "print bigint")
    for crowd in (100, 1):
        links = {frozenset(row) for row in simhash.near_links(prints, crowd=crowd).collect()}
        assert links == {frozenset((base, base ^ flip)) for flip in flips[1:3]}


def test_fingerprint_uses_the_same_hash_as_spark(spark):
    row = spark.sql("SELECT xxhash64('one two three') AS h").first()
    assert simhash.fingerprint_of("One  two\nTHREE") == row.h


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {row.node: row.root for row in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_shards_are_even_and_stay_when_one_is_added(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"))
    before, after = (sharding.assign_shards(docs, n).toPandas() for n in (8, 9))
    sizes = before.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * 113
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in before.groupby("shard").slot)
    assert (before.merge(after, on="id").eval("shard_x != shard_y")).mean() < 0.35


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (F.col("id") % 13).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
    )
    sized = mixing.sized_documents(docs)
    taken = mixing.schedule(sized).groupBy("source").agg(F.sum("size").alias("taken"), F.first("target").alias("target")).collect()
    assert len(taken) == 7 and all(abs(row.taken - row.target) <= 40 for row in taken)
    again = mixing.schedule(mixing.sized_documents(docs)).select("id", "pass").collect()
    assert again == mixing.schedule(sized).select("id", "pass").collect()


def test_targets_stop_at_three_passes(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 5), (None, 0)], "source string, source_size bigint")
    found = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    assert found == {"a": 70.0, "b": 30.0, "c": 15.0, None: 0.0}


def test_pieces_fit_and_join_to_whole_documents(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = packing.packed_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer_file("byte_bpe_50k.tiktoken"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in found.collect():
        documents[row.id].append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        sequences[row.sequence_id].append((row.offset, row.length))
    texts = {row.doc_id: row.text or "" for row in docs.collect() if row.doc_id is not None}
    for key, pieces in documents.items():
        ids = [token for _, piece in sorted(pieces) for token in piece]
        assert ids == [*library.encode(texts[key], add_special_tokens=False).ids, packing.SEPARATOR]
    assert documents.keys() == texts.keys()
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS


def test_fit_takes_the_tightest_sequence():
    lengths = sorted((int(x) for x in np.random.default_rng(5).integers(1, 1025, 800)), reverse=True)
    rooms: list[int] = []
    for length in lengths:
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(1024 - length)
    assert packing.fit(lengths, packing.OpenSequences(1024), 0, 1024)[2] == len(rooms)


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, no_docs):
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, "")
        assert found.count() > 0 and stage(spark, no_docs, "").count() == 0, name
        if name != "packing":
            assert found.columns == docs.columns, name
    for operator in (exact_dedup.find_copies(no_docs, exact_dedup.DigestIndex(spark)), sharding.assign_shards(no_docs, 3)):
        assert operator.count() == 0
    assert sharding.assign_shards(docs, 3).count() == docs.count()


def test_near_dedup_keeps_one_document_of_each_group(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.count() == simhash.near_duplicates(docs).select("group").distinct().count()
