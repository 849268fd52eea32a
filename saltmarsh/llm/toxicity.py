"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, invisible characters away, words spelt with dots between their
letters put together, look-alike letters of other scripts to Latin ones, digits and signs that stand in for
letters to those letters, punctuation to spaces. One Aho-Corasick automaton then finds
all lexicon entries and exception phrases in a single pass. An entry matches at the start of a word, so
it covers inflected forms; a match inside an exception phrase doesn't count. The weights found are set
against the length of the text, and a logistic curve turns that density into a score from 0 to 1.

The lexicon, its exceptions and the curve are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keys import pin
from .tables import bounded_sample

MAX_TRAINING_ROWS = 20_000
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 9, 10)  # of word beginnings that can become entries, beside whole words
LEAST_DOCUMENTS, LEAST_SHARE = 3, 0.02  # of the toxic documents, that an entry must occur in
LEAST_LOG_ODDS = 3.0

# Look-alike characters and the Latin letters they are read as. Since 1, i and l replace one another,
# all of them become i.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i",
}
_SPACES = "\t\n\r\v\f!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’…–—¡¿ "
_UNSEEN = "\u00ad\u200b\u200c\u200d\u2060\ufeff"  # soft hyphen and characters without width
_WIDE = {chr(0xFF41 + i): LOOKALIKES.get(chr(97 + i), chr(97 + i)) for i in range(26)}  # full-width letters
_FOLD = str.maketrans(LOOKALIKES | _WIDE | dict.fromkeys(_SPACES, " ") | dict.fromkeys(_UNSEEN))
_SPELT = re.compile(r"\b[^\W\d_](?:[.*-][^\W\d_]\b){2,}")  # at least three single letters


def fold(text: str) -> str:
    """The form in which texts and entries are compared. Accents stay: in many languages they tell words apart."""
    return _SPELT.sub(lambda found: re.sub("[.*-]", "", found[0]), text).lower().translate(_FOLD)


@dataclass(frozen=True)
class Lexicon:
    """What scores need: weighted entries, exception phrases (both folded) and the logistic curve."""

    entries: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 4.0
    middle: float = 1.0

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (np.log1p(1000 * density) - self.middle), -50, 50)))


class Matcher:
    """Finds the entries of a lexicon in whole texts."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.entries.items():
            self.automaton.add_word(" " + entry, (len(entry), weight))
        for phrase in lexicon.exceptions:  # a longer match with weight 0
            self.automaton.add_word(" " + phrase, (len(phrase), 0.0))
        if len(self.automaton):
            self.automaton.make_automaton()

    def density(self, text: str | None) -> float:
        """Weight found per word of the text; 0 for an empty one."""
        if not text or not len(self.automaton):
            return 0.0
        words = fold(text).split()
        folded = f" {' '.join(words)} "
        found: dict[int, tuple[int, float]] = {}
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length  # of several matches from one place the longest holds
            found[start] = max(found.get(start, (0, 0.0)), (length, weight))
        total, covered = 0.0, -1
        for start, (length, weight) in sorted(found.items()):
            if start >= covered:
                total += weight
                if not weight:
                    covered = start + length
        return total / len(words) if total else 0.0


def _add_density(df: DataFrame, lexicon: Lexicon, out: str) -> DataFrame:
    matcher: list[Matcher] = []

    @F.arrow_udf("double")
    def measured(texts: pa.Array) -> pa.Array:
        if not matcher:
            matcher.append(Matcher(lexicon))
        return pa.array([matcher[0].density(t.as_py()) for t in texts], pa.float64())

    return df.withColumn(out, measured(F.col("text")))


def add_score(df: DataFrame, lexicon: Lexicon, out: str = "score") -> DataFrame:
    """Add the toxicity of every whole ``text``, from 0 to 1. NULL and empty texts score as clean ones."""

    @F.arrow_udf("double")
    def scored(densities: pa.Array) -> pa.Array:
        return pa.array(lexicon.score(densities.to_numpy(zero_copy_only=False)))

    return _add_density(df, lexicon, out).withColumn(out, scored(F.col(out)))


def _word_counts(rows: DataFrame) -> DataFrame:
    """For each folded word, in how many toxic and in how many clean documents it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(set(fold(text or "").split()))
            words = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([counts[k][w] for w in words], pa.int64()) for k in (1, 0))],
                ["word", "toxic", "clean"])

    counted = rows.select("text", "label").mapInArrow(count, "word string, toxic bigint, clean bigint")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _clean_phrases(rows: DataFrame, insults: set[str], rarer: Column) -> list[str]:
    """Phrases of two or three words around one of the ``insults`` that are mostly found in clean documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases, labels = [], []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = fold(text or "").split()
                found = set()
                if not insults.isdisjoint(words):
                    for n in (n for n, word in enumerate(words) if word in insults):
                        spans = ((n - 1, n + 1), (n, n + 2), (n - 1, n + 2))
                        found |= {" ".join(words[a:b]) for a, b in spans if a >= 0 and b <= len(words)}
                phrases += found
                labels += [label] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(labels, pa.int64())], ["phrase", "label"])

    counted = rows.select("text", F.col("label").cast("bigint")).mapInArrow(find, "phrase string, label bigint").groupBy("phrase").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    return [r["phrase"] for r in counted.where(rarer & (F.col("clean") >= LEAST_DOCUMENTS)).select("phrase").collect()]


def _curve(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and middle of the logistic curve through ``(density, label, rows)``, by Newton's method."""
    x = np.log1p(1000 * np.array([p[0] for p in points]))
    y, n = np.array([p[1] for p in points], float), np.array([p[2] for p in points], float)
    design, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    penalty = np.diag([0.02, 0.002])  # keeps separable classes from an endless slope
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + penalty,
                               design.T @ (n * (y - p)) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    slope = max(float(w[0]), 0.1)
    return slope, -float(w[1]) / slope


def learn(texts: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Lexicon:
    """Learn a lexicon from ``labels`` (``doc_id``, ``label``: 1 for toxic) on ``texts``.

    At most about ``max_rows`` labelled rows, chosen by a hash of their id, are used. Entries are the
    word beginnings that are far more frequent in toxic documents; of those that cover one another the
    one with most evidence stays, weighted by its log-odds. Words that begin like an entry but are
    mostly found in clean documents become exceptions, and so do phrases around an entry, such as "trash can".
    Without toxic labels the lexicon is empty.
    """
    chosen = bounded_sample(labels.where("label is not null").dropDuplicates(["doc_id"]), "doc_id", max_rows)
    rows = texts.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
    totals = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return Lexicon({})
    words = pin(_word_counts(rows))
    stems = F.array_distinct(F.transform(F.array(*map(F.lit, STEM_LENGTHS), F.length("word")), lambda n: F.substring("word", F.lit(1), n)))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    # Each is in a fixed share of the toxic documents, so their number doesn't grow with the table.
    ranked = (words.where(F.length("word") >= STEM_LENGTHS[0]).select(F.explode(stems).alias("stem"), "toxic", "clean")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * toxic))
              .withColumn("odds", odds).where(F.col("odds") > LEAST_LOG_ODDS)
              .orderBy(F.desc(F.round(F.col("toxic") * F.col("odds") * (1 + F.length("stem") * 0.01), 6)), "stem").collect())
    entries: dict[str, float] = {}
    beginnings: set[str] = set()
    for row in ranked:
        begun = [row["stem"][:n] for n in range(1, len(row["stem"]) + 1)]
        if row["stem"] not in beginnings and entries.keys().isdisjoint(begun):
            entries[row["stem"]] = row["odds"]
            beginnings.update(begun)
    top = max(entries.values(), default=1.0)
    entries = {e: w / top for e, w in entries.items()}
    exceptions: tuple[str, ...] = ()
    if entries:
        mostly_clean = F.col("clean") * toxic > F.col("toxic") * clean
        like_entries = words.where(F.arrays_overlap(stems, F.lit(list(entries)))).select("word", mostly_clean.alias("clean")).collect()
        harmless = {r["word"] for r in like_entries if r["clean"]}
        harmless.update(_clean_phrases(rows, {r["word"] for r in like_entries if not r["clean"]}, mostly_clean))
        exceptions = tuple(f"{phrase} " for phrase in sorted(harmless))
    found = Lexicon(entries, exceptions)
    points = (_add_density(rows, found, "density").groupBy(F.round("density", 4).alias("density"), "label").count())
    slope, middle = _curve([tuple(r) for r in points.collect()])  # one row per training row at most
    return Lexicon(entries, exceptions, slope, middle) if math.isfinite(middle) else found
