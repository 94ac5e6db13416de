"""Toxicity from two Kneser-Ney language models, one of toxic and one of ordinary text.

Words count by continuation: after how many different words they occur, so that a
passage copied many times counts about once.  Each model trusts what its class has
seen often and fills up the rest from backoff counts that both share: the number of
texts that hold a word, taken over all documents, labelled or not.
Both keep the same share for that, so a word that neither has seen well enough
favours neither.  Pairs of words count likewise, after how many different words they
occur, and what a model does not trust of them backs off to the single words; so an
expression can be toxic whose words are not.  A text is scored by the passage whose log-likelihood per word
favours the toxic model most: a few insults make a long text toxic.

Words are taken without ASCII punctuation or case.  Null and empty texts have no
evidence either way and get the score of a text on which both models agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from newsroute.llm.examples import examples
from newsroute.llm.words import Runs, mixed, slices, terms

PASSAGE_WORDS = 4
#: Standard errors of a count that a model does not trust, for words and for pairs.
DISCOUNT = 1.5
PAIR_DISCOUNT = 3.0
#: Labelled documents of each class to learn from.
MAX_EXAMPLES = 50_000
#: Words among which a task looks for repeated sequences before it sends them.
DISTINCT_WORDS = 2_000_000


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts that hold each word."""
    for batch in batches:
        for part in slices(batch.column("text")):
            found = terms(part)
            _, once = np.unique(found.hashes ^ mixed(found.text.astype(np.uint64) + np.uint64(1)), return_index=True)
            word, texts = np.unique(found.hashes[once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(texts)], names=["word", "texts"])


def _before(found: Runs, values: np.ndarray) -> np.ndarray:
    """The value of the word before each word, 0 for the first of a text."""
    shifted = np.append(np.uint64(0), values)[:-1]
    shifted[found.bounds[:-1][found.bounds[:-1] < len(values)]] = 0
    return shifted


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of word pairs; word 0 stands for whatever follows the word before."""
    return mixed(mixed(before + np.uint64(1)) + word)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the two words before it (0 before the start of a text) and its text's label."""
    held: list[list[np.ndarray]] = []

    def distinct() -> pa.RecordBatch:
        columns = [np.concatenate(parts) for parts in zip(*held)]
        held.clear()
        order = np.lexsort(columns)
        columns = [column[order] for column in columns]
        new = np.append(True, np.any([column[1:] != column[:-1] for column in columns], axis=0))
        return pa.RecordBatch.from_arrays([pa.array(column[new]) for column in columns], names=["earlier", "before", "word", "label"])

    for batch in batches:
        first, label = 0, batch.column("label").to_numpy()
        for part in slices(batch.column("text")):
            found = terms(part)
            own = label[first + found.text]
            first += len(part.bounds) - 1
            if len(own):
                before = _before(found, found.hashes)
                earlier = _before(found, before).astype(np.uint32).view(np.int32)  # only told apart, so half a hash will do
                held.append([earlier, before.view(np.int64), found.hashes.view(np.int64), own.astype(np.int32)])
            if sum(len(columns[0]) for columns in held) >= DISTINCT_WORDS:
                yield distinct()
    if held:
        yield distinct()


def _trusted(name: str, discount: float) -> Column:
    return F.greatest(F.col(name) - discount * F.sqrt(name), F.lit(0.0))


def log_ratios(docs: DataFrame, labelled: DataFrame) -> pa.Table:
    """Rows of before, word and ratio, whose sum says how much likelier a word is in toxic text.

    Each word adds up to three logs: its own (before is null), that of the word before
    it (word is 0), which tells how far the models back off there, and that of the pair.
    ``docs`` has columns id and text, and ``labelled`` is a bounded table of id and label.
    """
    classes = {"toxic": 1, "ordinary": 0}
    learnt = docs.join(F.broadcast(labelled), "id").select("text", "label")
    # Dealt out by the word before, so that no count of pairs or of what follows a word needs another exchange.
    rows = learnt.mapInArrow(_sequences, "earlier int, before bigint, word bigint, label int").repartition("before")
    pairs = rows.distinct().groupBy("before", "word").agg(*(F.count_if(F.col("label") == label).alias(name) for name, label in classes.items())).cache()

    texts = docs.select("text").mapInArrow(_text_counts, "word bigint, texts bigint")
    counts = texts.select("word", "texts", *(F.lit(0).alias(name) for name in classes))
    counts = counts.union(pairs.select("word", F.lit(0), *((F.col(name) > 0).cast("long") for name in classes)))
    counts = counts.groupBy("word").agg(*(F.sum(name).alias(name) for name in ("texts", *classes))).cache()
    sums = [F.sum(x).alias(x) for x in ("texts", *classes)]
    total = counts.agg(*sums, *(F.sum(_trusted(name, DISCOUNT)).alias(f"own_{name}") for name in classes)).first()
    own = {name: (total[f"own_{name}"] or 0) / (total[name] or 1) for name in classes}
    backoff = max(1 - share for share in own.values())

    def likelihood(name: str) -> Column:
        scale = (1 - backoff) / own[name] / total[name] if own[name] else 0.0
        return scale * _trusted(name, DISCOUNT) + backoff * F.col("texts") / (total.texts or 1)

    words = counts.select("word", *(likelihood(name).alias(f"word_{name}") for name in classes))
    word_ratio = F.ln(F.col("word_toxic") / F.col("word_ordinary"))

    trusted = {name: _trusted(name, PAIR_DISCOUNT) for name in classes}
    after = pairs.groupBy("before").agg(
        *(F.greatest(F.sum(name), F.lit(1)).alias(f"after_{name}") for name in classes),
        *(F.sum(trusted[name]).alias(f"kept_{name}") for name in classes),
    )
    rest = {name: 1 - F.col(f"kept_{name}") / F.col(f"after_{name}") for name in classes}
    after = after.where("kept_toxic + kept_ordinary > 0")
    rest_ratio = F.ln(rest["toxic"] / rest["ordinary"])
    telling = pairs.where(trusted["toxic"] + trusted["ordinary"] > 0).join(after, "before")
    telling = words.join(F.broadcast(telling), "word")
    paired = {name: trusted[name] / F.col(f"after_{name}") + rest[name] * F.col(f"word_{name}") for name in classes}
    pair_ratio = F.ln(paired["toxic"] / paired["ordinary"]) - rest_ratio - word_ratio

    found = words.select(F.lit(None).cast("long").alias("before"), "word", word_ratio.alias("ratio"))
    found = found.union(after.select("before", F.lit(0), rest_ratio)).union(telling.select("before", "word", pair_ratio))
    ratios = found.where("ratio != 0").toArrow()
    pairs.unpersist()
    counts.unpersist()
    return ratios


class ToxicityModel:
    """Log ratios of the telling words and pairs, and the scale that turns a passage's into a score."""

    def __init__(self, ratios: pa.Table):
        """``ratios`` has the rows of ``log_ratios``."""
        alone = ratios.column("before").is_null().to_numpy()
        before, word = (ratios.column(name).fill_null(0).to_numpy().view(np.uint64) for name in ("before", "word"))
        ratio = ratios.column("ratio").to_numpy()
        self.words = self._table(word[alone], ratio[alone])
        self.pairs = self._table(_pair_keys(before, word)[~alone], ratio[~alone])
        self.slope, self.offset = 1.0, 0.0

    @staticmethod
    def _table(keys: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        return np.append(keys[order], np.uint64(2**64 - 1)), np.append(ratios[order], 0.0)

    @staticmethod
    def _ratios(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(table[0], keys)
        return np.where(table[0][at] == keys, table[1][at], 0.0)

    def contrast(self, texts: pa.Array) -> np.ndarray:
        """The highest log ratio per word of any passage of each text."""
        out = []
        for part in slices(texts):
            found = terms(part)
            word, bounds = found.hashes, found.bounds
            before = _before(found, word)
            ratios = self._ratios(self.words, word)
            for follower in (np.zeros_like(word), word):
                ratios += self._ratios(self.pairs, _pair_keys(before, follower))
            total = np.concatenate([[0.0], np.cumsum(ratios)])
            ends = np.minimum(np.arange(len(word)) + PASSAGE_WORDS, bounds[1:][found.text])
            passages = (total[ends] - total[:-1]) / PASSAGE_WORDS
            best, filled = np.zeros(len(bounds) - 1), np.flatnonzero(np.diff(bounds))
            if len(filled):
                best[filled] = np.maximum.reduceat(passages, bounds[filled])
            out.append(best)
        return np.concatenate(out) if out else np.zeros(0)

    def calibrate(self, contrast: np.ndarray, toxic: np.ndarray) -> None:
        """Fits the score's scale by logistic regression, both classes weighing the same."""
        weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
        features = np.stack([contrast, np.ones_like(contrast)], 1)
        at = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(features @ at, -30, 30)))
            slope = features.T @ (weight * (p - toxic)) + 1e-4 * at
            curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(2)
            at -= np.linalg.solve(curve, slope)
        self.slope, self.offset = max(float(at[0]), 0.0), float(at[1])

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.contrast(texts) + self.offset, -30, 30)))


def scorer(measure, model) -> Column:
    """A column function that applies ``measure(model, texts)`` with the model broadcast once."""

    @F.arrow_udf(DoubleType())
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(measure(model.value, texts), pa.float64())

    return column


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learns from ``labels`` (id, label), a fifth of which only set the score's scale."""
    labelled = examples(docs, labels, MAX_EXAMPLES, key, text).cache()
    aside = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(5)) == 0
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    model = ToxicityModel(log_ratios(docs, labelled.where(~aside)))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    held = docs.join(F.broadcast(labelled.where(aside)), "id")
    held = held.select("label", scorer(ToxicityModel.contrast, shared)("text").alias("contrast")).toArrow()
    model.calibrate(held.column("contrast").to_numpy(), held.column("label").to_numpy() == 1)
    labelled.unpersist()
    return model


def toxicity_score(model: ToxicityModel) -> Column:
    """A function of a text column: how likely a text is toxic, from 0 to 1."""
    return scorer(ToxicityModel.score, SparkSession.active().sparkContext.broadcast(model))
