"""Term counting, collocations and the top list against brute-force Python on made-up documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import terms

POS = [("is", "AUX"), ("the", "DET"), ("quickly", "ADV"), ("run", "VERB"), ("runs", "VERB"), ("big", "ADJ"),
       ("water", "NOUN"), ("paris", "PROPN")]
STOP = ["the", "is", "of", "and"]
VOCAB = ["water", "waters", "plastic", "plastics", "glass", "glasses", "bus", "ocean", "big", "the", "is", "of",
         "and", "run", "2019", "x1", "paris", "sea", "seas", "bottle", "bottles", "microplastic"]


def _docs(seed=3, n=120):
    rng = random.Random(seed)
    docs = []
    for i in range(n):
        words = [rng.choice(VOCAB) for _ in range(rng.randint(0, 25))]
        if rng.random() < 0.5:
            words += ["plastic", "bottle"] * rng.randint(1, 4)
        docs.append((f"d{i % 90}", " ".join(words) + ("  " if i % 7 == 0 else "")))
    return docs


def _content(docs):
    tags = dict(POS)
    out = []
    for k, (doc, text) in enumerate(docs):
        toks = [t for t in text.split() if t]
        out.append([(p, t) for p, t in enumerate(toks) if tags.get(t, "NOUN") in ("ADJ", "NOUN", "PROPN")])
    return out


def _fold(counts):
    out = Counter()
    form = {}
    for t, n in counts.items():
        f = t[:-1] if t.endswith("s") and not t.endswith("ss") and t[:-1] in counts else t
        out[f] += n
        form[t] = f
    return out, form


def brute_force(docs, k=100, threshold=30.0):
    per_doc = [[t for _, t in d if not t.isdigit()] for d in _content(docs)]
    unigrams = Counter(t for d in per_doc for t in d if t not in STOP)
    freqs, form = _fold(unigrams)
    n = sum(freqs.values())
    pairs = Counter(f"{a} {b}" for d in per_doc for a, b in zip(d, d[1:]) if a not in STOP and b not in STOP)
    pair_freqs, _ = _fold(pairs)

    def ll(kk, m, x):
        return kk * math.log(max(x, 1e-10)) + (m - kk) * math.log(max(1 - x, 1e-10))

    colls = {}
    for p, c12 in pair_freqs.items():
        a, b = p.split(" ")
        c1, c2 = freqs[form[a]], freqs[form[b]]
        if c1 >= n or c2 >= n:
            score = 0.0
        else:
            pp, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
            score = -2 * (ll(c12, c1, pp) + ll(c2 - c12, n - c1, pp) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))
        if score > threshold:
            colls[p] = (c12, score, form[a], form[b])
    counts = Counter(freqs)
    for p, (c12, _, fa, fb) in colls.items():
        counts[fa] -= c12
        counts[fb] -= c12
        counts[p] = c12
    ranked = sorted(((t, c) for t, c in counts.items() if c > 0), key=lambda x: (-x[1], x[0].encode()))[:k]
    top = [(t, c, c / ranked[0][1], i + 1) for i, (t, c) in enumerate(ranked)]
    return freqs, colls, top


@pytest.fixture(scope="module")
def frames(spark):
    docs = _docs()
    df = spark.createDataFrame(docs, "doc_id string, text string").repartition(5)
    pos = spark.createDataFrame(POS, "word string, pos string")
    stop = spark.createDataFrame([(w,) for w in STOP], "word string")
    content = terms._content_rows(df, pos, "doc_id", "text")
    return docs, content, stop


def test_frequencies(frames):
    docs, content, stop = frames
    freqs, _, _ = brute_force(docs)
    got = {r["term"]: r["n"] for r in terms.term_frequencies(content, stop).collect()}
    assert got == dict(freqs)


def test_collocations(frames):
    docs, content, stop = frames
    _, colls, _ = brute_force(docs)
    got = {r["pair"]: (r["n"], r["score"]) for r in terms.collocations(content, stop).collect()}
    assert set(got) == set(colls)
    for p, (n, score) in got.items():
        assert n == colls[p][0]
        assert score == pytest.approx(colls[p][1], rel=1e-9)


def test_top_terms_stable_under_repartitioning(frames, spark):
    docs, content, stop = frames
    _, _, top = brute_force(docs)
    got = [tuple(r) for r in terms.top_terms(content, stop).orderBy("rank").collect()]
    assert [(t, n, r) for t, n, _, r in got] == [(t, n, r) for t, n, _, r in top]
    assert [w for _, _, w, _ in got] == pytest.approx([w for _, _, w, _ in top])
    again = terms.top_terms(content.repartition(3, "term"), stop).orderBy("rank").collect()
    assert [tuple(r) for r in again] == got


def test_approx_counts_bound(frames):
    docs, content, stop = frames
    freqs, _, _ = brute_force(docs)
    total = sum(freqs.values())
    got = {r["term"]: r["est"] for r in terms.approx_term_counts(content, stop, k=3).collect()}
    for t, n in freqs.items():
        if n >= 2 * total / 4:
            assert t in got
    for t, est in got.items():
        assert abs(est - freqs.get(t, 0)) <= 2 * total / 4
    exact = {r["term"]: r["est"] for r in terms.approx_term_counts(content, stop).collect()}
    assert exact == dict(freqs)


def test_content_terms_positions_on_odd_texts(spark):
    """NULL, empty, blank-only and space-padded texts: positions count every non-empty token from 0."""
    import re

    texts = [("a", None), ("b", ""), ("c", "   "), ("d", "  lake water\tis  cold "), ("e", "cold\n\nlake"),
             ("e", "lake is cold")]
    lexicon = [("is", "VERB"), ("cold", "ADJ"), ("lake", "NOUN")]
    docs = spark.createDataFrame(texts, "doc_id string, text string")
    lex = spark.createDataFrame(lexicon, "word string, pos string")
    got = Counter(map(tuple, terms.content_terms(docs, lex).collect()))
    tags = dict(lexicon)
    want = Counter()
    for doc_id, text in texts:
        for i, tok in enumerate(t for t in re.split(r"\s+", text or "") if t):
            if tags.get(tok, "NOUN") in ("ADJ", "NOUN", "PROPN"):
                want[(doc_id, i, tok)] += 1
    assert got == want


def test_terms_by_label_against_brute_force(spark, frames):
    docs, _, stop = frames
    labels = ["bad" if i % 3 else "good" for i in range(len(docs))]
    rows = [((str(i), label), text) for i, (label, (_, text)) in enumerate(zip(labels, docs))]
    df = spark.createDataFrame(rows, "doc struct<id: string, label: string>, text string").repartition(4)
    pos = spark.createDataFrame(POS, "word string, pos string")
    totals = Counter(labels)
    content = terms._content_rows(df, pos, "doc", "text")
    got = {r["term"]: tuple(r)[1:] for r in terms.terms_by_label(content, stop, totals, "bad", "good").collect()}

    held = [{t for _, t in d if not t.isdigit() and t not in STOP} for d in _content(docs)]
    _, form = _fold(Counter(t for d in held for t in d))
    want = {}
    for term in set(form.values()):
        n = Counter(label for label, d in zip(labels, held) if term in {form[t] for t in d})
        cells = [(n[x], sum(n.values()), totals[x]) for x in totals] + [
            (totals[x] - n[x], len(docs) - sum(n.values()), totals[x]) for x in totals]
        score = 2 * sum(o * math.log(o * len(docs) / (row * column)) for o, row, column in cells if o)
        shares = n["bad"] / totals["bad"], n["good"] / totals["good"]
        want[term] = (n["bad"], n["good"], "none" if shares[0] == shares[1] else "bad" if shares[0] > shares[1] else "good", score)
    assert {t: r[:3] for t, r in got.items()} == {t: r[:3] for t, r in want.items()}
    assert all(abs(got[t][3] - want[t][3]) < 0.00051 for t in want)
    alone = terms.terms_by_label(content.where("doc.label = 'bad'"), stop, {"bad": totals["bad"]}, "bad", "good").collect()
    assert {(r["leans"], r["score"], r["n_good"]) for r in alone} == {("none", 0.0, 0)}


def test_counting_terms_cleans_each_text_once(frames, spark):
    """Cleaning costs most of the time, so no count may read the texts again, and no filter may repeat it."""
    _, _, stop = frames
    docs = spark.createDataFrame([("a", "Lakes lake"), ("b", None)], "doc_id string, raw string")
    docs = docs.select("doc_id", F.regexp_replace("raw", "L", "l").alias("text"))
    content = terms._content_rows(docs, spark.createDataFrame(POS, "word string, pos string"), "doc_id", "text")
    for counts in (terms.term_frequencies(content, stop), terms.approx_term_counts(content, stop)):
        plan = counts._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_replace(") == 1 and "MapInPandas" not in plan
        assert [tuple(r) for r in counts.collect()] == [("lake", 2)]
