"""Hard negatives for contrastive training, found by Fagin's threshold algorithm.

An anchor's positives are the rows of its own label nearest to it. Hard negatives are rows of other labels
that score almost as high as a positive: high enough to be instructive, low enough not to be positives that
somebody labelled wrongly. Each positive thus opens a window of scores.

Every part of the table keeps, for each dimension, its rows sorted by that component. An anchor reads all
lists side by side, from the end that its own component's sign favours, and scores each row that it meets
in full. A row not met yet can't score more than the components now reached would together. Once this
threshold has fallen below the last place of every window, no such row matters, and the search ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import pin
from .vectors import common_length, pack, parts_of, search_cells, unpack, usable

CELLS = 16  # labels are hashed into these, however many there are
FIRST_DEPTH = 16  # rows read from each list before the first look at the threshold
DEEPER = 4  # times as deep each time

RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


class _SortedLists:
    """Rows with, for each dimension, their order by falling component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(-vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows newly met, their scores, and the most that any row not met yet can score."""
        n, depth, deeper = len(self.vectors), 0, FIRST_DEPTH
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        if not len(up) and not len(down):
            up = np.array([0])  # every score is 0, and one list names all rows
        met = np.zeros(n, bool)
        while depth < n:
            deeper = min(deeper, n)
            if 2 * np.count_nonzero(met) > n:  # most rows are met: read the lists to their ends
                deeper = n
            if deeper == n:
                new = np.flatnonzero(~met)
                limit = -np.inf
            else:
                found = np.concatenate([self.order[depth:deeper, up].ravel(), self.order[n - deeper:n - depth, down].ravel()])
                new = np.unique(found[~met[found]])
                limit = float(anchor[up] @ self.values[deeper - 1, up] + anchor[down] @ self.values[n - deeper, down])
            met[new] = True
            yield new, self.vectors[new] @ anchor, limit
            depth, deeper = deeper, deeper * DEEPER


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))[:k]


def _nearest_of_label(k: int):
    """Search of one part for the ``k`` highest scores of each anchor's own label."""

    def search(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        members = dict(tuple(rows.groupby("label")))
        for label, anchors in asking.groupby("label"):
            if label not in members:
                continue
            ids, lists = members[label]["vec_id"].to_numpy(), _SortedLists(unpack(members[label]["vector"]))
            for name, anchor in zip(anchors["query_id"], unpack(anchors["query"])):
                at, scores = np.zeros(0, int), np.zeros(0)
                for new, score, limit in lists.read(anchor):
                    other = ids[new] != name
                    at, scores = np.append(at, new[other]), np.append(scores, score[other])
                    best = _best(ids[at], scores, k)
                    at, scores = at[best], scores[best]
                    if len(scores) == k and limit < scores[-1]:
                        break
                found.append(pd.DataFrame({"query_id": name, "vec_id": ids[at], "score": scores.astype("int64")}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def _in_windows(k: int, least: int, most: int):
    """Search of one part for the ``k`` highest scores of other labels in each positive's window."""

    def search(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        ids, labels, lists = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _SortedLists(unpack(rows["vector"]))
        found = []
        for name, own, positives, anchor in zip(asking["query_id"], asking["label"], asking["positives"], unpack(asking["query"])):
            windows = [(p["rank"], p["vec_id"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100)
                       for p in positives]
            windows = [w for w in windows if w[3] <= w[4]]
            if not windows:
                continue
            lowest, highest = min(w[3] for w in windows), max(w[4] for w in windows)
            at, scores = np.zeros(0, int), np.zeros(0)
            for new, score, limit in lists.read(anchor):
                fits = (score >= lowest) & (score <= highest) & (labels[new] != own)
                at, scores = np.append(at, new[fits]), np.append(scores, score[fits])
                if limit < lowest:
                    break
                inside = [scores[(scores >= low) & (scores <= high)] for *_, low, high in windows]
                if all(limit < w[3] or len(s) >= k and limit < np.partition(s, -k)[-k] for w, s in zip(windows, inside)):
                    break
            for rank, positive, score, low, high in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                best = inside[_best(ids[at[inside]], scores[inside], k)]
                found.append(pd.DataFrame({"anchor_id": name, "place": rank, "positive_id": positive, "positive_score": score,
                                           "negative_id": ids[at[best]], "negative_score": scores[best].astype("int64")}))
        names = ["anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in names})

    return search


def hard_negatives(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels in the window.

    ``df`` holds ``vec_id``, ``embedding`` and ``label``; other columns are not read. A component x counts as
    floor(``scale`` * x), and a row's score is its inner product with the anchor, a whole number. Anchors are the
    rows for which ``is_anchor`` holds. The ``positives`` highest-scoring other rows of an anchor's label are its
    positives; a window reaches from ``least`` to ``most`` percent of a positive's score, so a positive that scores
    below 0 has none. Ties go to the smaller ``vec_id``; where there are fewer rows than asked for, all are
    returned.

    Rows take no part if their id, label or vector is NULL, if a component is NULL or not finite, or if the
    vector isn't of the most common length. Rows that repeat an id are candidates one by one, but never of an
    anchor with that id; of several anchors with one id, only the one with the least label and vector asks.
    """
    df = df.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.col("label").cast("bigint").alias("label"),
                   F.coalesce(is_anchor, F.lit(False)).alias("asks")).where("vec_id is not null and label is not null")
    spark, (size, total) = df.sparkSession, common_length(df, "embedding")
    if not total:
        return spark.createDataFrame([], RESULT)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, vectors = usable(batch.column(1), size)
            kept = pa.array(kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(kept), pack(np.floor(scale * vectors)), *(batch.column(i).take(kept) for i in (2, 3, 4))],
                ["vec_id", "vector", "label", "asks", "cell"])

    cell = F.pmod(F.xxhash64("label"), F.lit(CELLS)).cast("int")
    table = pin(df.withColumn("cell", cell).mapInArrow(
        whole, "vec_id bigint, vector binary, label bigint, asks boolean, cell int"))
    sizes = {r["cell"]: r for r in table.groupBy("cell").agg(F.count("*").alias("rows"), F.count_if("asks").alias("asking")).collect()}
    asking = sum(r["asking"] for r in sizes.values())
    if not asking:
        return spark.createDataFrame([], RESULT)
    parts = parts_of({c: r["rows"] for c, r in sizes.items()})
    data = table.select("vec_id", "vector", "label", "cell")
    anchors = (table.where("asks").groupBy(F.col("vec_id").alias("query_id"))
               .agg(F.min(F.struct("label", "vector", "cell")).alias("least"))
               .select("query_id", F.col("least.vector").alias("query"), "least.label", "least.cell"))

    near = search_cells(data, anchors, asking, parts, _nearest_of_label(positives), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    chosen = (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
              .groupBy("query_id").agg(F.collect_list(F.struct("rank", "vec_id", "score")).alias("positives")))
    cells = F.array(*map(F.lit, sorted(sizes)))
    sent = pin(anchors.drop("cell").join(chosen, "query_id")).withColumn("cell", F.explode(cells))
    found = search_cells(
        data, sent, asking, parts, _in_windows(negatives, least, most),
        "anchor_id bigint, place int, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
