"""Mix the sources of a collection to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served in proportion to the source's
target. A document's virtual finish time is the number of words its source has served by its end,
divided by the source's target. Sorting all documents by it, over the whole cluster, interleaves the
sources at their target rates from the first document to the last. The total budget runs out at
virtual time 1; documents that are still in service then are cut there, so every source gives its
target to the word. A source whose target exceeds its size starts over: its documents repeat.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import pin
from .tables import WORD_PATTERN

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2
SHUFFLE_SEED = 11
_WORD = re.compile(WORD_PATTERN)
ROWS_PER_RUN = 1000  # running totals are made over runs of about this many documents


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    The sources, sorted by code point with NULL last, take ``weights`` in turn and share ``budget``
    times the total size. No target exceeds ``max_repeats`` times its source's size; what it would have
    had beyond that is shared again by weight. Sources fill up in the order of limit per weight, so one
    pass in that order finds which ones do, and the common rate of all others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("_place", F.row_number().over(by_name))
              .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
              .withColumn("_limit", F.col("source_size") * float(max_repeats)))
    rated = ranked.withColumn("_rate", (
        F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    ) / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    open_rate = F.when(F.col("_limit") > F.col("_rate") * F.col("_weight"),
                       F.struct(F.col("_limit") / F.col("_weight"), "_place", "_rate"))
    shared = rated.withColumn("_shared", F.min(open_rate).over(everything)["_rate"])
    target = F.least("_limit", F.coalesce(F.col("_shared") * F.col("_weight"), F.col("_limit")))
    return shared.select("source", "source_size", target.alias("target"))


def _named(source: Column) -> Column:
    """A join key for a source name that tells NULL from every string."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("?"))


def serve(df: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
          max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add to each row of ``df`` (``doc_id``, ``source``, ``words`` and ``row``) what the mix takes of it.

    New columns: ``size``, ``source_size``, ``target`` (of its source) and ``takes``, an array with
    the words taken and the virtual finish time of each time its source comes round to it.

    A source may hold any share of all rows, so its running total is made in runs: hashes cut the
    shuffled order of each source into runs of bounded length, the runs' sums give every run its start,
    and only within a run are rows added up one after another.
    """
    runs = df.count() // ROWS_PER_RUN + 1
    sized = (df.withColumn("_size", size.cast("bigint"))
             .withColumn("_key", _named(F.col("source")))
             .withColumn("_order", F.xxhash64(F.lit(SHUFFLE_SEED), F.col("doc_id")))
             .withColumn("_run", F.pmod("_order", F.lit(runs))))
    sums = sized.groupBy("_key", "_run").agg(F.sum("_size").alias("_sum"), F.first("source").alias("source"))
    sources = sums.groupBy("_key").agg(F.first("source").alias("source"), F.sum("_sum").alias("source_size"))
    targets = source_targets(sources.select("source", "source_size"), weights, budget, max_repeats)
    earlier = Window.partitionBy("_key").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.select("_key", "_run", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
              .join(targets.select(_named(F.col("source")).alias("_key"), "source_size", "target"), "_key"))
    within = (Window.partitionBy("_key", "_run").orderBy("_order", "doc_id", "_size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0))).join(
        starts, ["_key", "_run"])

    def take(turn: int) -> Column:
        start = F.col("_start") + F.col("_before") + F.col("source_size") * turn
        words = F.greatest(F.lit(0), F.least(F.col("_size"), F.floor("target") - start)).cast("bigint")
        # A source without words has target 0, and nothing of it is taken.
        return F.struct(words.alias("words"), F.try_divide(start + words, "target").alias("finish"))

    takes = F.filter(F.array(*[take(t) for t in range(max_repeats)]), lambda t: t["words"] > 0)
    return placed.withColumn("takes", takes).withColumnRenamed("_size", "size").drop(
        "_run", "_order", "_key", "_start", "_before")


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def mixing_plan(documents: DataFrame) -> DataFrame:
    """Per document the words that the mix takes of it, in the order in which the mix finishes them.

    A NULL text has no words; a document without words, or beyond its source's target, has ``taken`` 0
    and stands at the end. NULL is a source of its own. Repeated rows are documents of their own. Other
    columns are not read.
    """
    # Stored, since the words are needed for the sums, the runs and the result.
    served = serve(pin(documents.select("doc_id", "source", _word_count().alias("words"))), F.col("words"))
    taken = F.aggregate("takes", F.lit(0).cast("bigint"), lambda total, t: total + t["words"])
    return served.select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                         F.get("takes", F.lit(0))["finish"].alias("finish")).orderBy(
                             F.col("finish").asc_nulls_last(), "doc_id")


def _first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    """Each text up to the end of its first so many words."""
    out = []
    for text, count in zip(texts.to_pylist(), counts.to_pylist()):
        last = next(islice(_WORD.finditer(text), count - 1, None), None) if text and count else None
        out.append(text[:last.end()] if last else text)
    return pa.array(out, pa.string())


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: rows of ``documents`` as often as they are taken, sorted by virtual finish time.

    A document that is still in service when the budget runs out is cut after the words taken of it.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])  # keeps columns apart from those made here
    served = serve(documents.select("doc_id", "source", _word_count().alias("words"), row.alias("row")), F.col("words"))
    copies = served.select("doc_id", "row", "size", F.explode("takes").alias("take"))
    short, text = F.col("take.words") < F.col("size"), F.col("row")["text"]
    cut = F.arrow_udf(_first_words, "string")(F.when(short, text), F.col("take.words"))
    ordered = copies.withColumn("text", F.when(short, cut).otherwise(text)).orderBy("take.finish", "doc_id")
    return ordered.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
