"""Phrases whose words stand together more often than their parts would suggest.

A phrase can be frequent only if its parts are.  So words are counted first, and then
phrases of two, three and four words at places where both phrases without the last and
without the first word are frequent.  These counts go by 64-bit keys, which keeps the
shuffled rows short; the keys that pass are held in a bit table of fixed size.  Both can
only let too many phrases pass.  The phrases found are put into double-array tries, each
with a bounded number of them, and these give their exact counts: all places of the
texts move from state to state at once, and the states that they reach are counted.

Words are taken without the case of A to Z.  Phrases do not cross punctuation or line
ends, and each language has its own counts.  Null texts hold no words, and a null
language counts as ``und``.  Rows that repeat count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsroute.llm.double_array import DEAD, ROOT, DoubleArray
from newsroute.llm.key_table import holds, key_table
from newsroute.llm.storage import stored
from newsroute.llm.words import BASE, mixed, phrase_words, slices

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase is dropped if a longer one takes up this many hundredths of its occurrences.
COVERED = 80
SCORE_SCALE = 2_000_000
#: Words that a task takes at a time.
CHUNK_WORDS = 1_500_000
#: Phrases in one trie.
TRIE_PHRASES = 1_000_000
#: Counts that a task sends in one row.
BLOCK = 64
PLACES = [f"w{n}" for n in range(1, MAX_WORDS + 1)]


def _chunks(batches: Iterator[pa.RecordBatch], spelled: bool = False) -> Iterator[list[np.ndarray]]:
    """Keys of over a million words in whole texts, the numbers of the phrases that hold them, and their homes.

    With ``spelled`` also their languages, the places and sizes of their bytes, and all bytes.
    """
    held, size, begun, letters = [], 0, 0, 0
    for batch in batches:
        languages, homes, first = batch.column("language").to_numpy(), batch.column("home").to_numpy(), 0
        for part in slices(batch.column("text")):
            found, sizes, phrases = phrase_words(part)
            language, home = languages[first + found.text], homes[first + found.text]
            first += len(part.bounds) - 1
            if len(language):
                columns = [mixed(found.hashes ^ language.view(np.uint64)), phrases + begun, home]
                if spelled:
                    columns += [language, found.starts + letters, sizes, part.data]
                held.append(columns)
                begun += int(phrases[-1]) + 1
                letters += len(part.data)
                size += len(language)
            if size >= CHUNK_WORDS:
                yield _joined(held)
                size = letters = 0
    if held:
        yield _joined(held)


def _joined(held: list[list[np.ndarray]]) -> list[np.ndarray]:
    """One array for each column; ``held`` is emptied."""
    columns = [np.concatenate(parts) for parts in zip(*held)]
    held.clear()
    return columns


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of language, key, word and count."""
    for keys, _, _, languages, starts, sizes, data in _chunks(batches, spelled=True):
        keys, one, counts = np.unique(keys, return_index=True, return_counts=True)
        ends = np.append(0, np.cumsum(sizes[one]))
        letters = data[np.repeat(starts[one] - ends[:-1], sizes[one]) + np.arange(ends[-1])]
        letters = np.where((letters > 0x40) & (letters < 0x5B), letters + 32, letters).astype(np.uint8)
        words = pa.LargeStringArray.from_buffers(len(one), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
        columns = [pa.array(languages[one]), pa.array(keys.view(np.int64)), words.cast(pa.string()), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["language", "key", "word", "count"])


def _phrase_keys(words: np.ndarray, length: int) -> np.ndarray:
    """The key of the phrase of ``length`` words that begins at each word."""
    keys = words
    for n in range(1, length):
        keys = mixed(keys[:-1] * BASE + words[n:])
    return keys


def _candidates(words: np.ndarray, phrases: np.ndarray, length: int, frequent: np.ndarray) -> np.ndarray:
    """Places of phrases whose parts without the first and without the last word are frequent."""
    if len(words) < length:
        return np.zeros(0, np.int64)
    passed = holds(frequent, _phrase_keys(words, length - 1))
    return np.flatnonzero(passed[:-1] & passed[1:] & (phrases[: 1 - length] == phrases[length - 1 :]))


def _frequent_keys(texts: DataFrame, length: int, table: np.ndarray) -> DataFrame:
    """Keys of all phrases of ``length`` words that occur often enough, each with the home of a text that has it.

    ``table`` holds the keys of phrases one word shorter.
    """
    shorter = texts.sparkSession.sparkContext.broadcast(table)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, phrases, homes in _chunks(batches):
            at = _candidates(words, phrases, length, shorter.value)
            keys, one, counts = np.unique(_phrase_keys(words, length)[at], return_index=True, return_counts=True)
            columns = keys.view(np.int64), counts.astype(np.int32), homes[at[one]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "count", "home"])

    rows = texts.mapInArrow(counted, "key bigint, count int, home int")
    sums = rows.groupBy("key").agg(F.sum("count").alias("count"), F.min("home").alias("home"))
    return stored(sums.where(F.col("count") >= MIN_COUNT).select("key", "home"), "phrase-keys")


def _phrases_of(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The words, as keys, of all phrases whose own keys are in ``keys``; each comes from its home only."""
    homes = keys.select(F.col("key").bitwiseXOR(F.col("home").cast("bigint")).alias("key"))
    shared = texts.sparkSession.sparkContext.broadcast((key_table(keys), key_table(homes)))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, phrases, homes in _chunks(batches):
            for length in range(2, min(MAX_WORDS, len(words)) + 1):
                own, last = _phrase_keys(words, length), len(words) - length + 1
                at = np.flatnonzero(holds(shared.value[0], own) & (phrases[:last] == phrases[length - 1 :]))
                at = at[holds(shared.value[1], own[at] ^ homes[at].astype(np.int64).view(np.uint64))]
                own, one = np.unique(own[at], return_index=True)
                columns = [words[at[one] + n].view(np.int64) if n < length else np.zeros(len(one), np.int64) for n in range(MAX_WORDS)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own.view(np.int64), *columns)], names=["key", *PLACES])

    schema = ", ".join(f"{name} bigint" for name in ("key", *PLACES))
    return texts.mapInArrow(found, schema).distinct().join(keys, "key", "left_semi").select(*PLACES)


class _Trie:
    """Phrases as a double-array trie over the numbers of their words."""

    def __init__(self, phrases: pa.Table):
        sequences = np.stack([phrases.column(name).to_numpy().view(np.uint64) for name in PLACES], 1)
        self.words = np.unique(sequences[sequences > 0])
        self.states = DoubleArray(np.where(sequences > 0, np.searchsorted(self.words, sequences) + 1, 0), len(self.words))
        self.size = len(sequences)
        self.phrase = np.full(len(self.states.base), self.size, np.int32)  # of each state
        self.phrase[self.states.ends] = phrases.column("number").to_numpy()

    def counts(self, chunks: Iterator[list[np.ndarray]]) -> np.ndarray:
        """How often each phrase occurs."""
        counts = np.zeros(self.size + 1, np.int64)
        for words, phrases, _ in chunks:
            numbers = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            numbers = np.where(self.words[numbers] == words, numbers + 1, 0)
            at, states = np.arange(len(words)), np.full(len(words), ROOT, np.int32)
            for length in range(1, MAX_WORDS + 1):
                inside = np.flatnonzero(at + length <= len(words))
                inside = inside[phrases[at[inside]] == phrases[at[inside] + length - 1]]
                at, states = at[inside], states[inside]
                states = self.states.step(states, numbers[at + length - 1])
                at, states = at[states != DEAD], states[states != DEAD]
                if length > 1:
                    counts += np.bincount(self.phrase[states], minlength=len(counts))
        return counts[:-1]


def _exact_counts(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Adds the count to the phrases of one trie, which are numbered from 0."""
    shared = texts.sparkSession.sparkContext.broadcast(_Trie(phrases.toArrow()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value.counts(_chunks(batches))
        blocks = np.append(counts, np.zeros(-len(counts) % BLOCK, np.int64)).reshape(-1, BLOCK)
        reached = np.flatnonzero(blocks.any(1))
        rows = pa.ListArray.from_arrays(pa.array(np.arange(len(reached) + 1, dtype=np.int32) * BLOCK), pa.array(blocks[reached].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(reached), rows], names=["block", "counts"])

    sums = [F.sum(F.get("counts", F.lit(place))) for place in range(BLOCK)]
    blocks = texts.mapInArrow(counted, "block bigint, counts array<bigint>").groupBy("block").agg(F.array(*sums).alias("counts"))
    counts = blocks.select("block", F.posexplode("counts").alias("place", "count")).select((F.col("block") * BLOCK + F.col("place")).alias("number"), "count")
    return phrases.join(counts, "number")


def count_phrases(docs: DataFrame, text: str = "text", language: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Frequent words and phrases as lang, words (array) and count; and the number of all words of each lang, n."""
    lang = F.coalesce(F.col(language), F.lit("und"))
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(lang).alias("language"), F.hash(text).alias("home"))
    names = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language")).distinct()
    rows = texts.mapInArrow(_counted_words, "language bigint, key bigint, word string, count bigint")
    counts = stored(rows.groupBy("language", "key", "word").agg(F.sum("count").alias("count")), "word-counts")
    totals = counts.groupBy("language").agg(F.sum("count").alias("n")).join(names, "language").select("lang", "n")
    words = counts.where(F.col("count") >= MIN_COUNT).join(names, "language").select("lang", "key", "word", "count")

    frequent, every = words.select("key"), None
    for length in range(2, MAX_WORDS + 1):
        frequent = _frequent_keys(texts, length, key_table(frequent))
        every = frequent if every is None else every.union(frequent)
    tries = -(-every.count() // TRIE_PHRASES)
    phrases = _phrases_of(texts, every).withColumn("trie", F.pmod(F.xxhash64("w1", "w2"), F.lit(max(tries, 1))))
    phrases = stored(phrases.withColumn("number", F.row_number().over(Window.partitionBy("trie").orderBy(*PLACES)) - 1), "phrases")
    single = words.select("lang", F.array("word").alias("words"), "count")
    if not tries:
        return single, totals
    counted = None
    for trie in range(tries):
        part = _exact_counts(texts, phrases.where(F.col("trie") == trie).select("number", *PLACES))
        counted = part if counted is None else counted.union(part)
    counted = counted.where(F.col("count") >= MIN_COUNT)
    parts = counted.select("count", F.array(*PLACES).alias("phrase"), F.posexplode(F.filter(F.array(*PLACES), lambda key: key != 0)).alias("place", "key"))
    spelled = parts.join(words.drop("count"), "key").groupBy("lang", "phrase", "count").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    return single.union(stored(spelled.select("lang", "spelled.word", "count"), "phrase-counts")), totals


def collocations(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Rows of lang, phrase, a (its count), l and r (those of its parts), n (words of the lang) and score.

    The parts are those of the cut with the lowest score, a * SCORE_SCALE / (l + r), rounded down.
    """
    counts, totals = count_phrases(docs, text, language)
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("count", "a")

    def parts(frame: DataFrame, shortest: int, whole: bool) -> DataFrame:
        """Each phrase with all its parts of neighbouring words."""
        size = F.size("words")
        lengths = F.sequence(F.lit(shortest), size - (0 if whole else 1))
        spans = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
        return frame.withColumn("part", F.explode(spans))

    longest = parts(phrases.where(F.size("words") > 2), 2, False).groupBy("lang", F.col("part").alias("words")).agg(F.max("a").alias("longer"))
    kept = phrases.join(longest, ["lang", "words"], "left").where("longer IS NULL OR 100 * CAST(longer AS DECIMAL(20,0)) < %d * CAST(a AS DECIMAL(20,0))" % COVERED)
    size = F.size("words")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("words").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("words").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    score = F.expr(f"CAST({SCORE_SCALE} AS DECIMAL(10,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    found = cuts.groupBy("lang", "words", "a").agg(lowest).join(totals, "lang")
    return found.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(docs: DataFrame, most: int, text: str = "text", language: str = "lang") -> DataFrame:
    """The ``most`` collocations of each language with the highest scores, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = collocations(docs, text, language).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= most)
