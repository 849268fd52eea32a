"""A quality classifier: logistic regression on hashed word n-grams.

The n-grams are words, pairs and triples of words, and pairs and triples of word forms. A form is the word
with letters, digits and repeats reduced to their kind ("Aa", "0", "a!"), or a mark if the word repeats the
one before; so a model learns how good text is set, not only which words it uses. Weights are trained by
follow-the-regularised-leader updates, which keep rare features at zero, and a text is scored as a
sparse dot product: the mean weight of its n-grams.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import bounded_sample

BITS = 18
SHARDS = 8
PASSES = 8
MAX_TRAINING_ROWS = 12_000
LEAST_ROWS = 3  # of a task that must hold an n-gram for it to count
CACHE_WORDS = 500_000
ALPHA, BETA, L1, L2 = 2.0, 1.0, 1e-4, 1e-3  # learning rate and its offset, and the two penalties
SCALE = 16.0  # the n-gram shares of a text add up to this

_FORM = [(re.compile(r"[^\W\d_]*[A-ZÀ-ÖØ-Þ]{2}[^\W\d_]*"), "W"), (re.compile(r"[A-ZÀ-ÖØ-Þ][^\W\d_]*"), "A"),
         (re.compile(r"[^\W\d_A]{2,}"), "a"), (re.compile(r"\d+"), "0"), (re.compile(r"(\W)\1+"), r"\1\1")]


def word_form(word: str) -> str:
    """The word with its letters, digits and repeated signs reduced to their kind."""
    for pattern, kind in _FORM:
        word = pattern.sub(kind, word)
    return word


class _Hashes(dict):
    """word -> hash of its form in the high half, hash of the word in the low half."""

    def __missing__(self, word: str) -> int:
        form, plain = zlib.crc32(word_form(word).encode()), zlib.crc32(word.lower().encode())
        value = (form >> 1) << 32 | plain
        if len(word) <= 64:
            self[word] = value
        return value


_known = _Hashes()
_REPEAT = np.int64(0x2545F491)


def features(text: str | None) -> np.ndarray:
    """Feature numbers below ``2 ** BITS``, one per n-gram of the whole text; none for an empty text."""
    words = (text or "").split()
    if len(_known) > CACHE_WORDS:
        _known.clear()
    both = np.fromiter(map(_known.__getitem__, words), np.int64, len(words))
    forms = both >> 32
    forms[1:][both[1:] == both[:-1]] = _REPEAT
    return np.concatenate([both & ((1 << BITS) - 1), *_pairs_and_triples(forms), *_pairs_and_triples(both & 0xFFFFFFFF)])


def _pairs_and_triples(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = (parts[:-1] * 0x9E3779B1 + parts[1:]) * 0x85EBCA6B
    triples = (pairs[:-1] + parts[2:]) * 0x27D4EB2F
    return pairs >> 20 & ((1 << BITS) - 1), triples >> 20 & ((1 << BITS) - 1)


class FollowTheLeader:
    """Logistic regression by per-coordinate FTRL-proximal updates on sparse rows."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        w = (np.sign(z) * L1 - z) / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)
        return np.where(np.abs(z) <= L1, 0.0, w)

    def update(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        step = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / ALPHA
        self.z[at] += gradient - step * w
        self.n[at] += gradient**2


def _row(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features and their shares; the last feature is the constant."""
    found, counts = np.unique(features(text), return_counts=True)
    shares = counts * (SCALE / max(counts.sum(), 1))
    return np.append(found, 1 << BITS), np.append(shares, 1.0)


def train(texts: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights from ``labels`` (``doc_id``, ``label`` 0 or 1) on ``texts`` (``doc_id``, ``text``).

    At most about ``max_rows`` labelled rows, chosen by a hash of their id, are used. They are dealt
    over ``SHARDS`` tasks, each of which trains a model; the model returned is their mean. Without
    labelled rows all weights are zero, and every score is one half.
    """
    chosen = bounded_sample(labels.where("label is not null").dropDuplicates(["doc_id"]), "doc_id", max_rows)
    rows = (texts.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
            .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS))))

    def fit(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "text"])
        data = [(*_row(text), label) for text, label in zip(shard["text"], shard["label"])]
        # What few rows hold tells these rows apart, not good text from bad.
        rows = np.bincount(np.concatenate([at for at, _, _ in data]), minlength=(1 << BITS) + 1)
        rows[1 << BITS] = LEAST_ROWS
        data = [(at[rows[at] >= LEAST_ROWS], values[rows[at] >= LEAST_ROWS], label) for at, values, label in data]
        model, order = FollowTheLeader((1 << BITS) + 1), np.random.default_rng(7)
        for _ in range(PASSES):
            for i in order.permutation(len(data)):
                model.update(*data[i])
        weights = model.weights()
        at = np.append(np.flatnonzero(weights[:-1]), 1 << BITS)
        return pd.DataFrame({"feature": at, "weight": weights[at]})

    fitted = rows.groupBy("shard").applyInPandas(fit, "feature bigint, weight double")
    # Bounded by the number of features; every model sends the constant, so that counts the models.
    found = fitted.groupBy("feature").agg(F.sum("weight").alias("weight"), F.count("*").alias("models")).toPandas()
    out = np.zeros((1 << BITS) + 1)
    out[found["feature"].to_numpy(np.int64)] = found["weight"].to_numpy(np.float64) / found["models"].max()
    return out


def score(df: DataFrame, weights: np.ndarray, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add the probability of label 1 of each whole text. NULL and empty texts get the constant's."""
    shared = df.sparkSession.sparkContext.broadcast(weights)  # 2 MB, whatever the data

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        w = shared.value
        sums = []
        for text in texts:
            at = features(text.as_py())
            sums.append(w[-1] + (SCALE * w[at].mean() if len(at) else 0.0))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return df.withColumn(out, scored(F.col(text_col)))
