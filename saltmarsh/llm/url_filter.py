"""A URL filter: a list of rules first, and for all other pages a classifier of host and path.

The classifier is a logistic regression on hashed character n-grams. Addresses give away much about their
pages (``cheap-pills``, ``casino``) in words that are run together or misspelled, which n-grams still catch.
It learns from a small labelled table, and everything runs in Spark's own expressions and learners.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (3, 4, 5)  # characters in an n-gram
FEATURES = 1 << 16
PENALTY = 1e-6
MAX_TRAINING_ROWS = 100_000

# Numbers are all alike, and signs of the path are marked, so that a word counts apart in host and path.
SIGNS_SQL = """
SELECT *, concat(split(regexp_replace(host, '[0-9]+', '0'), ''),
                 transform(split(regexp_replace(lower(path), '[0-9]+', '0'), ''), c -> concat('/', c))) AS signs
FROM __THIS__
"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty for NULL and text without ``://``.

    The host reaches from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, and the path from there to
    the next ``?``, ``#`` or the end. Ports and user names stay part of the host.
    """
    start = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written ``host/path``, that fits; NULL if none does.

    A rule fits its host and all subdomains, if the path begins with the rule's. The rules become one
    expression, which suits hand-kept lists of some hundred rules.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel | None:
    """Learn from ``labelled`` (``url``, ``unwanted`` 0 or 1) what unwanted addresses look like.

    Rows without a label are left out, and repeated ones count once. A table of more than ``max_rows`` rows is an
    error, since it is learned from in one partition. None if it doesn't hold both labels.
    """
    rows = labelled.where("unwanted is not null").select("url", F.col("unwanted").cast("double").alias("unwanted")).distinct()
    labels = {r["unwanted"]: r["count"] for r in rows.groupBy("unwanted").count().collect()}
    if sum(labels.values()) > max_rows:
        raise ValueError(f"{sum(labels.values())} labelled URLs are more than {max_rows}")
    if len(labels) < 2:
        return None
    host, path = host_and_path(F.col("url"))
    # One sorted partition, so that sums are added in the same order each time.
    rows = rows.select("url", "unwanted", host.alias("host"), path.alias("path")).coalesce(1).sortWithinPartitions("url", "unwanted")
    grams = [NGram(n=n, inputCol="signs", outputCol=f"grams{n}") for n in SIZES]
    return Pipeline(stages=[
        SQLTransformer(statement=SIGNS_SQL),
        *grams,
        SQLTransformer(statement=f"SELECT *, concat({', '.join(g.getOutputCol() for g in grams)}) AS grams FROM __THIS__"),
        HashingTF(inputCol="grams", outputCol="counts", numFeatures=FEATURES, binary=True),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(labelCol="unwanted", regParam=PENALTY, maxIter=50, standardization=False),
    ]).fit(rows)


def judge(pages: DataFrame, rules: dict[str, str], model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page.

    ``pages`` holds ``page_id`` and ``url``; other columns are not read, and repeated rows are judged each. ``rules``
    gives the verdict, ``allow`` or ``block``, of each rule. Where none fits, a page is blocked if the model's
    ``score``, the probability that it is unwanted, reaches ``threshold``. Without a model all scores are 0.
    An empty address, to which a missing one is equal, has nothing that speaks against it and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"))
    if model is None:
        scored = pages.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(pages).withColumn("score", vector_to_array("probability")[1])
    score = F.when((F.col("host") == "") & (F.col("path") == ""), 0.0).otherwise(F.col("score"))
    verdict = F.when(score >= threshold, "block").otherwise("allow")
    if rules:
        by_rule = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
        verdict = F.coalesce(by_rule[F.col("rule")], verdict)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), score.alias("score"))
