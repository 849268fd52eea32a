"""Term ranking for word clouds: content terms, frequencies, collocations and the weighted top list.

* **Content terms.** Cleaned text is split on white space; each token gets its part of speech from a
  word-to-tag table (unknown words count as nouns) and adjectives, nouns and proper nouns are kept.
* **Frequencies.** All-digit terms and stop words are dropped and the rest counted. A term ending in
  ``s`` but not ``ss`` whose form without that ``s`` also occurs is folded into it.
* **Collocations.** Adjacent remaining terms of one document form a pair unless either is a stop
  word. A pair is promoted to a term when Dunning's log-likelihood ratio (1993) exceeds a threshold.
* **Top terms.** Promoted pairs take their count away from both their words; the rest is ranked by
  count and weighted by the largest count.

Everything is exact counting with Spark aggregates. Per-document work (pairing adjacent terms) uses
arrays inside one row, so only counts cross the network.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import SPACE
from .keys import lookup_join, pin

CONTENT_TAGS = ("ADJ", "NOUN", "PROPN")
DEFAULT_TAG = "NOUN"
COLLOCATION_THRESHOLD = 30.0
LOG_FLOOR = 1e-10


def content_terms(docs: DataFrame, pos_lexicon: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per content token: ``doc_id``, ``position`` (counting every token from 0), ``term``.

    Also returns the internal ``_doc`` key (unique per input row, so repeated rows stay separate
    documents) when called through :func:`_content_rows`.
    """
    return _content_rows(docs, pos_lexicon, doc_col, text_col).select(
        F.col(doc_col).alias("doc_id"), "position", "term"
    )


def _content_rows(docs: DataFrame, pos_lexicon: DataFrame, doc_col: str, text_col: str) -> DataFrame:
    # array_remove rather than a lambda filter: a higher-order function has no generated code, so the
    # whole text-cleaning chain beneath it would be evaluated row by row in interpreted mode.
    split = F.array_remove(F.split(F.col(text_col), f"[{SPACE}]+"), "")
    # Any filter on the text or its tokens would be pushed below the projection and run the whole cleaning
    # chain a second time. Spark adds one itself to a plain posexplode, so rows without tokens go afterwards.
    staged = docs.select(F.monotonically_increasing_id().alias("_doc"), F.col(doc_col), split.alias("_tokens"))
    exploded = staged.select("_doc", doc_col, F.posexplode_outer("_tokens").alias("position", "term")).where("position is not null")
    tags = pos_lexicon.select(F.col("word").alias("_w"), F.col("pos").alias("_tag"))
    tagged = lookup_join(exploded, tags, F.col("term") == F.col("_w"), "left")
    tag = F.coalesce(F.col("_tag"), F.lit(DEFAULT_TAG))
    return tagged.where(tag.isin(*CONTENT_TAGS)).select("_doc", doc_col, F.col("position").cast("int"), "term")


def _is_number(c):
    return c.rlike(r"^[0-9]+$")


def fold_plurals(counts: DataFrame, key: str = "term", n: str = "n") -> DataFrame:
    """Fold ``xs`` into ``x`` when both are counted and ``xs`` does not end in ``ss``.

    A plural's singular cannot itself be a foldable plural (it would end in ``ss``), so one pass is
    exact. Returns ``(key, n)`` plus ``_form``, the folded form, for every original key.
    """
    k = F.col(key)
    singular = F.when(k.endswith("s") & ~k.endswith("ss"), F.expr(f"substring({key}, 1, length({key}) - 1)"))
    cand = counts.select(key, n, singular.alias("_sing"))
    present = counts.select(F.col(key).alias("_present"))
    joined = cand.join(present, cand["_sing"] == present["_present"], "left")
    return joined.select(key, n, F.coalesce(F.col("_present"), F.col(key)).alias("_form"))


def term_frequencies(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Counts of content terms without numbers and stop words, plurals folded: ``term``, ``n``."""
    return _folded_counts(_kept_terms(terms, stop_words), "n")


def _folded_counts(terms: DataFrame, n: str) -> DataFrame:
    """Each ``term``, plurals folded, and how often it occurs.

    A plural and its singular are counted under one key, with a mark for whether the singular occurs, so the
    terms are read once.
    """
    key = _fold_group(F.col("term"))
    keyed = terms.select(key.alias("key"), (key == F.col("term")).alias("single"))
    counted = keyed.groupBy("key").agg(F.max("single").alias("single"), F.count(F.lit(1)).alias(n))
    return counted.select(_folded_term().alias("term"), n)


def _kept_terms(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    stops = stop_words.select(F.col("word").alias("_stop"))
    words = terms.where(~_is_number(F.col("term")))
    return lookup_join(words, stops, words["term"] == stops["_stop"], "left_anti")


def _frequencies(terms: DataFrame, stop_words: DataFrame) -> tuple[DataFrame, DataFrame]:
    raw_counts = _kept_terms(terms, stop_words).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    folded = fold_plurals(raw_counts)
    freqs = folded.groupBy(F.col("_form").alias("term")).agg(F.sum("n").cast("bigint").alias("n"))
    forms = folded.select(F.col("term").alias("_raw"), "_form")
    return freqs, forms


def _llr_term(k, m, x):
    """k ln(x) + (m - k) ln(1 - x) with x and 1 - x floored at 1e-10."""
    return k * F.log(F.greatest(x, F.lit(LOG_FLOOR))) + (m - k) * F.log(F.greatest(1 - x, F.lit(LOG_FLOOR)))


def collocation_score(c12, c1, c2, n):
    """Dunning's log-likelihood ratio of a pair seen ``c12`` times, its words ``c1`` and ``c2`` times."""
    c12, c1, c2, n = (x.cast("double") for x in (c12, c1, c2, n))
    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / (n - c1)
    score = (
        _llr_term(c12, c1, p)
        + _llr_term(c2 - c12, n - c1, p)
        - _llr_term(c12, c1, p1)
        - _llr_term(c2 - c12, n - c1, p2)
    )
    return F.when((c1 >= n) | (c2 >= n), F.lit(0.0)).otherwise(-2 * score)


def collocations(terms_with_docs: DataFrame, stop_words: DataFrame, threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """Adjacent term pairs whose association score exceeds ``threshold``: ``pair``, ``n``, ``score``.

    ``terms_with_docs`` are content terms with the internal document key ``_doc``.
    """
    return _collocations(terms_with_docs, stop_words, threshold)[0]


def _collocations(terms: DataFrame, stop_words: DataFrame, threshold: float):
    # Counts, pairs and the corpus total all read the content terms; pinning them once keeps the
    # text cleaning and tagging from running once per branch.
    terms = pin(terms)
    freqs, forms = _frequencies(terms, stop_words)
    stops = stop_words.select(F.col("word").alias("_stop"), F.lit(True).alias("_is_stop"))
    words = terms.where(~_is_number(F.col("term")))
    flagged = lookup_join(words, stops, words["term"] == stops["_stop"], "left")
    # Terms of one document are in one partition, so this aggregate collapses them map-side.
    seqs = flagged.groupBy("_doc").agg(
        F.array_sort(F.collect_list(F.struct("position", "term", F.coalesce("_is_stop", F.lit(False)).alias("stop")))).alias("_seq")
    )
    pairs = seqs.select(
        F.explode(
            F.arrays_zip(
                F.slice("_seq", 1, F.greatest(F.size("_seq") - 1, F.lit(0))).alias("a"),
                F.slice("_seq", 2, F.greatest(F.size("_seq") - 1, F.lit(0))).alias("b"),
            )
        ).alias("p")
    ).where(~F.col("p.a.stop") & ~F.col("p.b.stop"))
    pair_counts = pairs.groupBy(F.concat_ws(" ", "p.a.term", "p.b.term").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    folded_pairs = fold_plurals(pair_counts).groupBy(F.col("_form").alias("pair")).agg(F.sum("n").cast("bigint").alias("n"))

    # N, the number of kept terms, is one scalar; it is fetched once and used as a literal.
    n_terms = int(freqs.agg(F.sum("n")).first()[0] or 0)
    words_of = folded_pairs.select(
        "pair", "n", F.split_part("pair", F.lit(" "), F.lit(1)).alias("_a"), F.split_part("pair", F.lit(" "), F.lit(2)).alias("_b")
    )
    # Each word of a pair is mapped to its folded form, then to that form's count.
    fa = forms.select(F.col("_raw").alias("_a"), F.col("_form").alias("_fa"))
    fb = forms.select(F.col("_raw").alias("_b"), F.col("_form").alias("_fb"))
    ca = freqs.select(F.col("term").alias("_fa"), F.col("n").alias("_c1"))
    cb = freqs.select(F.col("term").alias("_fb"), F.col("n").alias("_c2"))
    scored = (
        words_of.join(fa, "_a", "left")
        .join(fb, "_b", "left")
        .join(ca, "_fa", "left")
        .join(cb, "_fb", "left")
    )
    score = collocation_score(F.col("n"), F.col("_c1"), F.col("_c2"), F.lit(n_terms))
    out = scored.select("pair", "n", score.alias("score"), "_fa", "_fb").where(F.col("score") > F.lit(threshold))
    return out.select("pair", "n", "score"), out, freqs


def top_terms(terms_with_docs: DataFrame, stop_words: DataFrame, k: int = 100,
              threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """The ``k`` most frequent terms, promoted pairs included: ``term``, ``n``, ``weight``, ``rank``.

    Ranked by count, then term in binary order. Spark keeps the best ``k`` rows per partition before
    merging, so no full sort happens; the weight divides by the first row's count.
    """
    _, colls, freqs = _collocations(terms_with_docs, stop_words, threshold)
    taken = colls.select(F.explode(F.array(F.col("_fa"), F.col("_fb"))).alias("term"), "n").groupBy("term").agg(
        F.sum("n").alias("_minus")
    )
    words = freqs.join(taken, "term", "left").select(
        "term", (F.col("n") - F.coalesce(F.col("_minus"), F.lit(0))).cast("bigint").alias("n")
    )
    everything = words.unionByName(colls.select(F.col("pair").alias("term"), F.col("n").cast("bigint")))
    best = everything.where(F.col("n") > 0).orderBy(F.desc("n"), F.asc("term")).limit(k)
    # The k kept rows are ranked in one small window; k bounds its size.
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("n"), F.asc("term"))
    return best.select(
        "term",
        "n",
        (F.col("n") / F.max("n").over(Window.partitionBy(F.lit(1)))).cast("double").alias("weight"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def terms_by_label(terms: DataFrame, stop_words: DataFrame, totals: dict[str, int], first: str, second: str) -> DataFrame:
    """The terms that set documents of two labels apart: ``term``, ``n_<first>``, ``n_<second>``, ``leans``, ``score``.

    ``terms`` are content terms whose ``doc`` holds the document's ``id`` and ``label``; ``totals`` says how many
    documents each label has. Terms are excluded and folded as in :func:`term_frequencies`, and a document counts once
    for each term. ``leans`` is the label of which a larger share holds the term. ``score`` is the log-likelihood ratio
    (G) of label against presence.

    A plural and its singular are counted under one key, with a mark for each, so whether the singular occurs at all
    is known without looking every term up.
    """
    key = _fold_group(F.col("term"))
    held = _kept_terms(terms, stop_words).select("doc", key.alias("key"), (key == F.col("term")).alias("single"))
    per_doc = held.groupBy("doc", "key").agg(F.max("single").alias("single"))
    n = {label: F.count_if(F.col("doc.label") == label).alias(f"n_{label}") for label in (first, second)}
    counted = per_doc.groupBy("key").agg(F.max("single").alias("single"), *n.values())

    a, b = F.col(f"n_{first}"), F.col(f"n_{second}")
    n_a, n_b = totals.get(first, 0), totals.get(second, 0)
    score = F.lit(0.0)
    for cell, row, column in ((a, a + b, n_a), (b, a + b, n_b), (n_a - a, n_a + n_b - a - b, n_a), (n_b - b, n_a + n_b - a - b, n_b)):
        observed = cell.cast("double")
        score = score + F.when(cell > 0, observed * F.log(observed * (n_a + n_b) / (row.cast("double") * column))).otherwise(0.0)
    more = a * F.lit(n_b) - b * F.lit(n_a)  # compares the shares without dividing
    leans = F.when((more == 0) | F.lit(not n_a or not n_b), "none").when(more > 0, first).otherwise(second)
    return counted.select(_folded_term().alias("term"), a, b, leans.alias("leans"), F.round(F.greatest(2 * score, F.lit(0.0)), 3).alias("score"))


# ---------------------------------------------------------------------------------------------
# Frequent terms of corpora too large to count every term exactly.

HEAVY_HITTER_COUNTERS = 4000


def _fold_group(c):
    """The form a term would fold into: without its final ``s`` unless it ends in ``ss``."""
    return F.when(c.endswith("s") & ~c.endswith("ss"), F.expr("substring(term, 1, length(term) - 1)")).otherwise(c)


def _folded_term():
    """The term that a fold group ``key`` stands for: its plural if the singular doesn't occur."""
    return F.when(F.col("single"), F.col("key")).otherwise(F.concat("key", F.lit("s")))


def _partition_summary(k: int):
    """Per partition: exact counts of fold groups, cut to the k largest minus the (k+1)-th count."""
    import pandas as pd

    def summarize(batches):
        total = Counter()
        for pdf in batches:
            total.update(pdf["g"])
        ordered = total.most_common(k + 1)
        cut = ordered[k][1] if len(ordered) > k else 0
        kept = [(g, c - cut) for g, c in ordered if c > cut]
        if kept:
            yield pd.DataFrame(kept, columns=["g", "c"])

    return summarize


def approx_term_counts(terms: DataFrame, stop_words: DataFrame, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Frequent terms of ``term_frequencies`` with their counts: ``term``, ``est``.

    Mergeable Misra-Gries summaries (Agarwal et al., 2012): each partition counts its terms' fold
    groups (a term and its plural) and keeps only the ``k`` largest counts minus the ``(k+1)``-th, so
    at most ``k`` rows per partition are shuffled. Summed and cut again the same way, at most ``k``
    candidate groups remain, each undercounted by at most ``2T / (k + 1)`` for ``T`` kept terms. Every
    term holding a share of at least ``2 / (k + 1)`` of the corpus therefore survives. A second pass
    counts exactly the terms of the surviving groups (the candidate set, bounded by ``k``, is
    broadcast), so every returned count is exact.
    """
    kept = _kept_terms(terms, stop_words).select("term", _fold_group(F.col("term")).alias("g"))
    partial = kept.select("g").mapInPandas(_partition_summary(k), schema="g string, c long")
    summed = pin(partial.groupBy("g").agg(F.sum("c").alias("s")))  # read twice below
    # The (k+1)-th largest summed count, read from the k+1 best rows only.
    best = summed.orderBy(F.desc("s"), F.asc("g")).limit(k + 1)
    floor_row = best.agg(F.count(F.lit(1)).alias("n"), F.min("s").alias("m")).first()
    cut = int(floor_row["m"]) if floor_row["n"] > k else 0
    candidates = summed.where(F.col("s") > F.lit(cut)).select("g")
    return _folded_counts(kept.join(F.broadcast(candidates), "g", "left_semi"), "est")
