"""Lexicon-and-rules sentiment scoring, after Hutto and Gilbert's VADER (ICWSM 2014).

Every token of a text is looked up in a sentiment lexicon with four kinds of entries: ``valence``
words carry a score from -4 to 4, ``booster`` and ``dampener`` words push the score of a following
valence word away from or toward zero, and ``negator`` words flip and damp it. The rules, per text:

* tokens are the white-space separated pieces with ASCII punctuation stripped from both ends; tokens
  shorter than two characters are dropped;
* for d = 1, 2, 3, a booster (dampener) d tokens before a valence word moves its score 0.293 x 1,
  0.95, 0.9 away from (toward) zero; then each negator among those three tokens multiplies it by -0.74;
* if ``but`` occurs, scores before its first occurrence are halved and those after it count 1.5 times;
* S is the exact (decimal) sum. A non-zero S moves away from zero by 0.292 per ``!`` (at most four),
  plus 0.18 per ``?`` for two or three of them, or 0.96 for more;
* ``compound = S / sqrt(S^2 + 15)`` rounded to four places; ``pos``, ``neg``, ``neu`` are the shares of
  sum(v + 1) over positive tokens, sum(1 - v) over negative tokens and the count of zero tokens, the
  punctuation emphasis going to the larger side, rounded to three places. Empty text scores zero.

Tokens are looked up by a join, so the cost of a word doesn't depend on the size of the lexicon. Only the
words found there, with their places, come back together per text; the rules need no others.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio
from ..functions.text import SPACE

BOOST = Decimal("0.293")
# Scale of a booster or dampener one, two and three tokens before the scored word.
DISTANCE_SCALE = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))
NEGATION = Decimal("-0.74")
BEFORE_BUT = Decimal("0.5")
AFTER_BUT = Decimal("1.5")
EXCLAMATION = Decimal("0.292")
MAX_EXCLAMATIONS = 4
QUESTION = Decimal("0.18")
MANY_QUESTIONS = Decimal("0.96")
NORMALIZATION_ALPHA = 15

ASCII_PUNCT = r"!-/:-@\[-`{-~"
# Wide enough for every product of a valence, its shifts, three negations and the weight around "but".
_V = "decimal(12,6)"
_S = "decimal(24,13)"
_SUM = "decimal(34,13)"


def tokens(text) -> F.Column:
    """Scoring tokens of a text column: split on white space, edge punctuation stripped, 2+ characters, lower case."""
    start, end = f"(?<![^{SPACE}])", f"(?![^{SPACE}])"
    bare = F.regexp_replace(text, f"{start}[{ASCII_PUNCT}]+|(?<![{ASCII_PUNCT}])[{ASCII_PUNCT}]++{end}", "")
    long = F.regexp_replace(bare, f"{start}[^{SPACE}]{end}", "")
    return F.array_remove(F.split(F.lower(long), f"[{SPACE}]+"), "")


def _count_char(text, ch: str):
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _entries(lexicon: DataFrame) -> DataFrame:
    """One row per word of the lexicon, even if it lists the word twice: ``_tok``, ``value``, ``kind``."""
    kind = F.col("kind")
    entries = lexicon.where(F.col("word").isNotNull()).groupBy(F.col("word").alias("_tok")).agg(
        F.max(F.when(kind == "valence", F.col("valence"))).cast(_V).alias("value"),
        F.max(F.when(kind.isin("booster", "dampener", "negator"), kind)).alias("kind"),
    )
    return entries.where(F.col("value").isNotNull() | F.col("kind").isNotNull())


def _word_score(found: F.Column, word: F.Column, i: F.Column) -> F.Column:
    """Score of the ``i``-th word found in a text; NULL for words without valence.

    ``found`` is in the order of the text, so the modifiers among the three tokens before a word are
    among the three entries before it.
    """
    base = word["value"]
    sign = F.when(base >= 0, F.lit(1)).otherwise(F.lit(-1))
    shift, negations = F.lit(Decimal(0)).cast(_V), F.lit(0)
    for back in (1, 2, 3):
        other = F.get(found, i - back)
        distance = word["pos"] - other["pos"]
        step = F.lit(Decimal(0)).cast(_V)
        for d, scale in enumerate(DISTANCE_SCALE, 1):
            step = F.when(distance == d, F.lit(BOOST * scale).cast(_V)).otherwise(step)
        shift = shift + F.when(other["kind"] == "booster", step * sign).when(
            other["kind"] == "dampener", -step * sign).otherwise(F.lit(Decimal(0)))
        negations = negations + F.when((other["kind"] == "negator") & (distance <= 3), 1).otherwise(0)
    negated = (F.when(negations == 0, F.lit(Decimal(1))).when(negations == 1, F.lit(NEGATION))
               .when(negations == 2, F.lit(NEGATION**2)).otherwise(F.lit(NEGATION**3)))
    around_but = (F.when(word["pos"] < F.col("_but"), F.lit(BEFORE_BUT))
                  .when(word["pos"] > F.col("_but"), F.lit(AFTER_BUT)).otherwise(F.lit(Decimal(1))))
    return ((base + shift).cast(_V) * (negated * around_but).cast("decimal(9,7)")).cast(_S)


def score_sentiment(df: DataFrame, text_col: str, lexicon: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``neg``, ``neu``, ``pos`` and ``compound`` to every row of ``df`` (each row scored once).

    ``lexicon`` has columns ``word`` (lower case), ``valence`` and ``kind``, and may be of any size.
    ``keep`` lists the columns carried to the output (default: all of ``df``).
    """
    keep = keep or df.columns
    text = F.col(text_col)
    texts = df.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct(*keep, F.coalesce(_count_char(text, "!"), F.lit(0)).alias("_excl"),
                 F.coalesce(_count_char(text, "?"), F.lit(0)).alias("_qm")).alias("_kept"),
        F.coalesce(tokens(text), F.array().cast("array<string>")).alias("_toks"),
    )
    words = texts.select("_row", "_kept", F.size("_toks").alias("_ntok"), F.posexplode_outer("_toks").alias("_pos", "_tok"))
    # What belongs to the whole text travels with its first token only.
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    placed = words.select("_row", "_pos", "_tok", F.when(first, F.struct("_kept", "_ntok")).alias("_text"))
    looked_up = placed.join(_entries(lexicon), "_tok", "left")
    known = F.col("value").isNotNull() | F.col("kind").isNotNull()
    is_but = F.col("_tok") == "but"
    per_text = looked_up.where(known | is_but | F.col("_text").isNotNull()).groupBy("_row").agg(
        F.first("_text", ignorenulls=True).alias("_text"),
        F.min(F.when(is_but, F.col("_pos"))).alias("_but"),
        F.array_sort(F.collect_list(F.when(known, F.struct(F.col("_pos").alias("pos"), "value", "kind")))).alias("_found"),
    )
    found = F.col("_found")
    scored = per_text.select("_text._kept.*", "_text._ntok", F.transform(
        found, lambda word, i: _word_score(found, word, i)).alias("_v"))
    vs = F.col("_v")

    def total(arr):
        return F.aggregate(arr, F.lit(Decimal(0)).cast(_SUM), lambda acc, x: (acc + x).cast(_SUM))

    positive = F.filter(vs, lambda x: x > 0)
    negative = F.filter(vs, lambda x: x < 0)
    summed = scored.select(
        *keep,
        "_excl",
        "_qm",
        "_ntok",
        total(F.filter(vs, lambda x: x.isNotNull())).alias("_s"),
        total(F.transform(positive, lambda x: x + 1)).alias("_pos_sum"),
        total(F.transform(negative, lambda x: x - 1)).alias("_neg_sum"),
        F.size(positive).alias("_n_pos"),
        F.size(negative).alias("_n_neg"),
    )
    return summed.select(*keep, *_finish())


def _finish():
    s = F.coalesce(F.col("_s"), F.lit(Decimal(0)))
    excl = F.least(F.col("_excl"), F.lit(MAX_EXCLAMATIONS))
    qm = F.col("_qm")
    emphasis = F.lit(EXCLAMATION) * excl + F.when(qm > 3, F.lit(MANY_QUESTIONS)).when(qm > 1, F.lit(QUESTION) * qm).otherwise(
        F.lit(Decimal(0))
    )
    total = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(F.lit(Decimal(0))).cast("double")
    compound = F.round(total / F.sqrt(total * total + F.lit(NORMALIZATION_ALPHA)), 4)

    pos_sum = F.coalesce(F.col("_pos_sum"), F.lit(Decimal(0))).cast("double")
    neg_sum = F.coalesce(F.col("_neg_sum"), F.lit(Decimal(0))).cast("double")
    neu = (F.col("_ntok") - F.col("_n_pos") - F.col("_n_neg")).cast("double")
    emph = emphasis.cast("double")
    pos_adj = F.when(pos_sum > F.abs(neg_sum), pos_sum + emph).otherwise(pos_sum)
    neg_adj = F.when(pos_sum < F.abs(neg_sum), neg_sum - emph).otherwise(neg_sum)
    denom = pos_adj + F.abs(neg_adj) + neu
    has = F.col("_ntok") > 0

    def share(x):
        return F.when(has & (denom > 0), F.round(F.abs(x / denom), 3)).otherwise(F.lit(0.0))

    return [
        share(neg_adj).alias("neg"),
        share(neu).alias("neu"),
        share(pos_adj).alias("pos"),
        F.when(has, compound).otherwise(F.lit(0.0)).alias("compound"),
    ]


def label_sentiment(scored: DataFrame, col: str = "compound") -> DataFrame:
    """Add ``type``: negative below 0, positive above 0, neutral at exactly 0 (no band)."""
    c = F.col(col)
    return scored.withColumn(
        "type", F.when(c < 0, F.lit("negative")).when(c > 0, F.lit("positive")).when(c == 0, F.lit("neutral"))
    )


def _compound_units(col: str = "compound"):
    """Compound scores as exact integers in units of 0.0001."""
    return F.col(col).cast("decimal(10,4)") * F.lit(10_000)


def mean_sentiment(scored: DataFrame, col: str = "compound") -> DataFrame:
    """Exact mean compound score rounded half to even at two decimals; NULL without rows."""
    agg = scored.agg(F.sum(_compound_units(col).cast("decimal(38,0)")).alias("_s"), F.count(col).alias("_n"))
    q = round_ratio(F.col("_s"), F.col("_n") * F.lit(100), half_even=True)
    return agg.select((q.cast("double") / F.lit(100.0)).alias("mean_compound"))


def sentiment_by_group(labelled: DataFrame, group="subreddit_name", col: str = "compound") -> DataFrame:
    """Per group (a column or a list of columns): rows, exact mean compound (half to even, four places)
    and rows per label."""
    keys = [group] if isinstance(group, str) else list(group)
    agg = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_comments"),
        F.sum(_compound_units(col).cast("decimal(38,0)")).alias("_s"),
        F.count(col).alias("_n"),
        F.count(F.when(F.col("type") == "negative", 1)).cast("bigint").alias("n_negative"),
        F.count(F.when(F.col("type") == "neutral", 1)).cast("bigint").alias("n_neutral"),
        F.count(F.when(F.col("type") == "positive", 1)).cast("bigint").alias("n_positive"),
    )
    q = round_ratio(F.col("_s"), F.col("_n"), half_even=True)
    return agg.select(
        *keys, "n_comments", (q.cast("double") / F.lit(10_000.0)).alias("mean_compound"), "n_negative", "n_neutral", "n_positive"
    )
