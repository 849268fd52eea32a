"""Sentiment scoring against a plain-Python scorer written from the rules, on made-up sentences."""

from __future__ import annotations

import math
import random
import re
import string
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import sentiment

LEXICON = [
    ("good", 1.9, "valence"), ("bad", -2.5, "valence"), ("nice", 1.8, "valence"), ("terrible", -2.1, "valence"),
    ("great", 3.1, "valence"), ("harmful", -2.3, "valence"), ("meh", 0.0, "valence"),
    ("very", None, "booster"), ("extremely", None, "booster"), ("slightly", None, "dampener"),
    ("not", None, "negator"), ("never", None, "negator"),
]
WORDS = [w for w, _, _ in LEXICON] + ["but", "water", "lake", "is", "the", "a", "x", "it's", "plastic"]


def rule_scores(text: str):
    """Direct transcription of the scoring rules, used only to check the Spark job."""
    if text is None:
        text = ""
    val = {w: Decimal(str(v)) for w, v, k in LEXICON if k == "valence"}
    kind = {w: k for w, _, k in LEXICON}
    toks = [t.strip(string.punctuation) for t in re.split(r"\s+", text) if t]
    toks = [t.lower() for t in toks if len(t) >= 2]
    if not toks:
        return 0.0, 0.0, 0.0, 0.0
    but = toks.index("but") if "but" in toks else -1
    vs = []
    for i, t in enumerate(toks):
        if t not in val:
            vs.append(Decimal(0))
            continue
        v = val[t]
        sign = 1 if v >= 0 else -1
        shift = Decimal(0)
        negs = 0
        for d, scale in zip((1, 2, 3), (Decimal(1), Decimal("0.95"), Decimal("0.9"))):
            if i - d < 0:
                continue
            k = kind.get(toks[i - d])
            if k == "booster":
                shift += Decimal("0.293") * scale * sign
            elif k == "dampener":
                shift -= Decimal("0.293") * scale * sign
            elif k == "negator":
                negs += 1
        v = (v + shift) * (Decimal("-0.74") ** negs)
        if but >= 0 and i < but:
            v *= Decimal("0.5")
        elif but >= 0 and i > but:
            v *= Decimal("1.5")
        vs.append(v)
    s = sum(vs)
    q = text.count("?")
    emph = Decimal("0.292") * min(text.count("!"), 4) + (Decimal("0.96") if q > 3 else Decimal("0.18") * q if q > 1 else 0)
    total = s + emph if s > 0 else s - emph if s < 0 else Decimal(0)
    compound = round(float(total) / math.sqrt(float(total) ** 2 + 15), 4)
    pos = sum(float(v) + 1 for v in vs if v > 0)
    neg = sum(float(v) - 1 for v in vs if v < 0)
    neu = sum(1 for v in vs if v == 0)
    if pos > abs(neg):
        pos += float(emph)
    elif pos < abs(neg):
        neg -= float(emph)
    den = pos + abs(neg) + neu
    return round(abs(neg / den), 3), round(abs(neu / den), 3), round(abs(pos / den), 3), compound


def _texts():
    rng = random.Random(11)
    out = ["", "x", "good", "not good", "very bad!!", "slightly nice but terrible", "great??", "bad????",
           "never very harmful", "meh", "the water is not very good but it's great!", None]
    for _ in range(300):
        words = [rng.choice(WORDS) for _ in range(rng.randint(0, 14))]
        out.append(" ".join(words) + rng.choice(["", "!", "!!!!!", "?", "??", "???", "????", ".", " :)"]))
    return out


@pytest.fixture(scope="module")
def scored(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, text string")
    lex = spark.createDataFrame(LEXICON, "word string, valence double, kind string")
    rows = sentiment.score_sentiment(df, "text", lex, keep=["k"]).collect()
    return texts, {r["k"]: (r["neg"], r["neu"], r["pos"], r["compound"]) for r in rows}


def test_every_row_scored_once(scored):
    texts, got = scored
    assert sorted(got) == list(range(len(texts)))


def test_scores_match_rules(scored):
    texts, got = scored
    for k, text in enumerate(texts):
        want = rule_scores(text)
        neg, neu, pos, comp = got[k]
        assert comp == pytest.approx(want[3], abs=1e-9), text
        assert (neg, neu, pos) == pytest.approx(want[:3], abs=1.01e-3), text


def test_labels_and_summaries(spark):
    df = spark.createDataFrame([("a", -0.0001, "f"), ("b", 0.0, "f"), ("c", 0.0001, "g"), ("d", 0.5, "g")],
                               "id string, compound double, subreddit_name string")
    labelled = sentiment.label_sentiment(df)
    assert [r["type"] for r in labelled.orderBy("id").collect()] == ["negative", "neutral", "positive", "positive"]
    assert sentiment.mean_sentiment(df).first()[0] == 0.12
    groups = {r["subreddit_name"]: tuple(r)[1:] for r in sentiment.sentiment_by_group(labelled).collect()}
    assert groups == {"f": (2, -0.0, 1, 1, 0), "g": (2, 0.25, 0, 0, 2)}


def test_mean_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.125,)], "compound double")
    assert sentiment.mean_sentiment(df).first()[0] == 0.12
    empty = spark.createDataFrame([], "compound double")
    assert sentiment.mean_sentiment(empty).first()[0] is None


def test_scoring_has_no_python_evaluation(spark):
    df = spark.createDataFrame([(1, "good")], "k int, text string")
    lex = spark.createDataFrame(LEXICON, "word string, valence double, kind string")
    plan = sentiment.score_sentiment(df, "text", lex, keep=["k"])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_group_by_several_columns(spark):
    df = spark.createDataFrame([("a", -0.5, "f", 1), ("b", 0.25, "f", 1), ("c", 0.0, "f", 2), ("d", 0.5, "g", 1)],
                               "id string, compound double, subreddit_name string, m int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in
           sentiment.sentiment_by_group(sentiment.label_sentiment(df), group=["subreddit_name", "m"]).collect()}
    assert got == {("f", 1): (2, -0.125, 1, 0, 1), ("f", 2): (1, 0.0, 0, 1, 0), ("g", 1): (1, 0.5, 0, 0, 1)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sentiment_by_month_matches_scored_rows(spark, scale):
    """Brute force over the collected scored rows: group by forum and UTC month in plain Python."""
    from collections import defaultdict
    from datetime import datetime, timezone
    from decimal import ROUND_HALF_EVEN, Decimal

    from saltmarsh.plans import social

    from table_checks import folder

    rows = social.scored_comments(spark, folder(scale), extra=("created_utc",)).collect()
    groups = defaultdict(list)
    for r in rows:
        month = datetime.fromtimestamp(r["created_utc"], tz=timezone.utc).date().replace(day=1)
        groups[(r["subreddit_name"], month)].append(r["compound"])
    want = {}
    for key, values in groups.items():
        units = [int(Decimal(repr(v)).quantize(Decimal("0.0001")) * 10_000) for v in values if v is not None]
        mean = (Decimal(sum(units)) / len(units)).quantize(Decimal(1), ROUND_HALF_EVEN) / 10_000 if units else None
        want[key] = (len(values), None if mean is None else float(mean),
                     sum(v is not None and v < 0 for v in values), sum(v == 0 for v in values),
                     sum(v is not None and v > 0 for v in values))
    got = {(r["subreddit_name"], r["month"]): tuple(r)[2:] for r in social.sentiment_by_month(spark, folder(scale)).collect()}
    assert got == want
    assert len(got) > 0
