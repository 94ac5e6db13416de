"""A quality classifier that learns from good texts and unlabelled ones only.

Positive-unlabelled learning: trusted good texts stand for their class, all other
texts are a mixture of good and bad.  The share of good ones in the mixture is
estimated first.  A logistic model then minimises the risk that follows from both,
with the part that stands for bad texts kept from falling below zero, where it
would only reward overfitting.

Texts are described by how they are written, not by what they say: shares of
neighbouring character classes, repetition, and lengths.  Null and empty texts have
no such shares and get a score like any other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from newsroute.llm.examples import examples
from newsroute.llm.quality_rules import SHARES, measure
from newsroute.llm.words import Texts, slices

#: Trusted good texts and unlabelled texts to learn from, at most about.
MAX_TRUSTED = 20_000
MAX_UNLABELLED = 40_000
STEPS = 400

_KINDS = np.full(256, 7, np.int64)  # marks and symbols
for _kind, _codes in enumerate([range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), b" \t", b"\r\n", b".,;:'\"()-", range(0x80, 0x100)]):
    _KINDS[list(_codes)] = _kind
KINDS = 8
WIDTH = KINDS**2 + len(SHARES) + 4


def describe(texts: Texts) -> np.ndarray:
    """A row of features for each text."""
    count, measures = len(texts.bounds) - 1, measure(texts)
    kinds, sizes = _KINDS[texts.data], np.diff(texts.bounds)
    text = np.repeat(np.arange(count), sizes)
    inside = text[1:] == text[:-1]
    pairs = ((text[1:] * KINDS + kinds[1:]) * KINDS + kinds[:-1])[inside]
    shares = np.bincount(pairs, minlength=count * KINDS**2).reshape(count, -1) / np.maximum(sizes, 1)[:, None]
    words = np.maximum(measures["n_words"], 1)
    extra = [measures[name] for name in SHARES]
    extra += [measures["n_repeat_words"] / words, measures["n_symbols"] / words, measures["word_chars"] / words / 10]
    return np.concatenate([np.sqrt(shares), np.sqrt(np.stack(extra, 1)), np.log1p(words)[:, None] / 10], 1).astype(np.float32)


def _described(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, WIDTH), np.float32), *map(describe, slices(texts))])


@F.arrow_udf(ArrayType(FloatType()))
def features(texts: pa.Array) -> pa.Array:
    found = _described(texts)
    offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the offset
    prior: float  # estimated share of good texts

    def score(self, found: np.ndarray) -> np.ndarray:
        values = (found - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(values.astype(np.float64), -30, 30)))


def _descend(slope, size: int, steps: int = STEPS, rate: float = 0.05) -> np.ndarray:
    """Minimises by Adam, from zero."""
    at, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        now = slope(at) + 1e-4 * at
        first, second = 0.9 * first + 0.1 * now, 0.99 * second + 0.01 * now**2
        at = at - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return at


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores that tell the two sets apart.

    No range of scores can hold fewer unlabelled texts than its good ones, so the
    range where they are scarcest beside the trusted texts bounds the share.
    """
    best = 1.0
    for least in np.quantile(trusted, np.linspace(0.0, 0.8, 17)):
        here, there = (trusted >= least).mean(), (unlabelled >= least).mean()
        doubt = np.sqrt(there * (1 - there) / len(unlabelled)) + np.sqrt(here * (1 - here) / len(trusted))
        best = min(best, (there + doubt) / here)
    return float(best)


def fit(trusted: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Learns from feature rows of good texts and of unlabelled ones."""
    both = np.concatenate([trusted, unlabelled])
    if not len(trusted) or not len(unlabelled):
        width = both.shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    mean, scale = both.mean(0), both.std(0) + 1e-3
    good, mixed = (np.append((x - mean) / scale, np.ones((len(x), 1)), 1) for x in (trusted, unlabelled))

    def apart(at: np.ndarray) -> np.ndarray:
        return mixed.T @ _sigmoid(mixed @ at) / len(mixed) - good.T @ _sigmoid(-good @ at) / len(good)

    at = _descend(apart, good.shape[1], STEPS // 4)
    prior = estimate_prior(good @ at, mixed @ at)

    def slope(at: np.ndarray) -> np.ndarray:
        on_good, on_mixed = good @ at, mixed @ at
        bad_risk = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_good).mean()
        bad = mixed.T @ _sigmoid(on_mixed) / len(mixed) - prior * (good.T @ _sigmoid(on_good)) / len(good)
        if bad_risk < 0:
            return -bad
        return bad - prior * (good.T @ _sigmoid(-on_good)) / len(good)

    return QualityModel(mean, scale, _descend(slope, good.shape[1]), prior)


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Learns from the documents that ``labels`` (id, label) call good, and a sample of all others."""
    trusted = examples(docs, labels.where("label = 1"), MAX_TRUSTED, key, text).select("id", F.lit(True).alias("good"))
    share = min(1.0, MAX_UNLABELLED / max(docs.count(), 1))
    sampled = F.pmod(F.xxhash64(key, F.lit(3)), F.lit(1_000_000)) < share * 1_000_000
    chosen = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), sampled.alias("sampled"))
    chosen = chosen.join(F.broadcast(trusted), "id", "left").where("good OR sampled")
    found = chosen.select("good", features("text").alias("features")).toArrow()
    rows = found.column("features").combine_chunks().flatten().to_numpy().reshape(-1, WIDTH)
    good = found.column("good").fill_null(False).to_numpy()
    return fit(rows[good], rows[~good])


def quality_score(model: QualityModel) -> Column:
    """A function of a text column: how likely a text is good, from 0 to 1."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_described(texts)), pa.float64())

    return score
