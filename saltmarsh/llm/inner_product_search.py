"""Exact search for the largest inner products with a pivot-distance index.

One more component turns largest inner product into least distance: with all vectors lifted onto a sphere
whose radius is the greatest norm, a query's distance to each falls as their inner product grows. Every
vector is stored under its nearest pivot, by its distance to it. By the triangle inequality, vectors whose
pivot distance differs from the query's by more than the distance of the query's k-th best so far can't
be among its k nearest. So a first round searches the most promising cell of each query, which gives that
distance, and a second one only the cells whose distances come within it; inside a cell the annuli nearest
to the query's own distance come first, and the search stops when no other is near enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keys import pin
from .vectors import common_length, pack, parts_of, ranked, sampled, search_cells, unpack, usable

PIVOTS = 12
SAMPLE_ROWS = 2_000  # from which the pivots are chosen
ANNULUS_ROWS = 2_048
SLACK = 1e-6  # of a distance, so that rounding never costs a result


def _spread(vectors: np.ndarray, count: int) -> np.ndarray:
    """Pivots far from one another: each one is the vector farthest from those chosen before."""
    if not len(vectors):
        return vectors
    chosen, gap = [0], np.full(len(vectors), np.inf)
    while len(chosen) < count:
        gap = np.minimum(gap, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        if gap.max() <= 0:
            break
        chosen.append(int(gap.argmax()))
    return vectors[chosen]


def _lift(vectors: np.ndarray, square: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(square - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def top_inner_products(df: DataFrame, is_query: Column, k: int = 20, scale: int = 64, pivots: int = PIVOTS) -> DataFrame:
    """For each query its ``k`` largest inner products: ``(query_id, rank, vec_id, score)``.

    ``df`` holds ``vec_id`` and ``embedding``. A component x counts as floor(``scale`` * x), so scores are
    whole numbers and exact. Queries are the rows for which ``is_query`` holds; every row but the query's
    own is a candidate. Ties go to the smaller ``vec_id``; with fewer candidates than ``k`` all are returned.
    Vectors that are NULL, hold NULL or non-finite components, or aren't of the most common length take no
    part. Other columns are not read.
    """
    df = df.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", is_query.alias("asks"))
    spark, (size, total) = df.sparkSession, common_length(df, "embedding")
    result = "query_id bigint, vec_id bigint, score bigint"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(scale * usable(batch.column(0), size)[1])
            yield pa.RecordBatch.from_pydict({"square": pa.array([float((vectors**2).sum(axis=1).max(initial=0))])})

    square = df.select("embedding").mapInArrow(measure, "square double").agg(F.max("square")).first()[0] or 0.0
    centres = _lift(_spread(np.floor(scale * sampled(df, "vec_id", "embedding", size, total, SAMPLE_ROWS)), pivots), square)
    if not len(centres):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = usable(batch.column(1), size)
            vectors = np.floor(scale * vectors)
            away = _distances(_lift(vectors, square), centres)
            cell = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pack(vectors), batch.column(2).take(pa.array(rows)),
                 pa.array(cell.astype("i4")), pa.array(away[np.arange(len(cell)), cell])],
                ["vec_id", "vector", "asks", "cell", "away"])

    index = pin(df.mapInArrow(assign, "vec_id bigint, vector binary, asks boolean, cell int, away double"))
    cells = {r["cell"]: r for r in index.groupBy("cell").agg(  # one row a pivot
        F.count("*").alias("rows"), F.min("away").alias("low"), F.max("away").alias("high"),
        F.count_if("asks").alias("asking")).collect()}
    parts = parts_of({c: r["rows"] for c, r in cells.items()})
    low, high = (np.array([cells[c][x] if c in cells else np.inf for c in range(len(centres))]) for x in ("low", "high"))

    def route(first: bool):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float64).reshape(-1, size)
                away = _distances(np.column_stack([vectors, np.zeros(len(vectors))]), centres)
                least = np.where(np.isfinite(low), np.maximum(np.maximum(away - high, low - away), 0), np.inf)
                best = (least + 1e-9 * away).argmin(axis=1)
                chosen = np.zeros(away.shape, bool)
                chosen[np.arange(len(best)), best] = True
                if not first:
                    limit = batch.column(2).to_numpy(zero_copy_only=False)
                    chosen = ~chosen & (least <= limit[:, None] * (1 + SLACK) + SLACK) & np.isfinite(least)
                n, cell = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(n)), batch.column(1).take(pa.array(n)),
                     batch.column(2).take(pa.array(n)), pa.array(cell.astype("i4")), pa.array(away[n, cell])],
                    ["query_id", "query", "limit", "cell", "query_away"])
        return send

    def search(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("away")
        ids, away, vectors = rows["vec_id"].to_numpy(), rows["away"].to_numpy(), unpack(rows["vector"])
        queries, own, reach = unpack(asking["query"]), asking["query_away"].to_numpy(), asking["limit"].to_numpy()
        names, norms = asking["query_id"].to_numpy(), (queries**2).sum(axis=1) + square
        best = np.full((len(queries), k), -np.inf)
        annuli = [slice(a, a + ANNULUS_ROWS) for a in range(0, len(ids), ANNULUS_ROWS)]
        annuli.sort(key=lambda s: abs(float(away[s].mean() - own.mean())))
        found = []
        for ring in annuli:
            gap = np.maximum(np.maximum(own - away[ring][-1], away[ring][0] - own), 0)
            near = np.flatnonzero(gap <= reach * (1 + SLACK) + SLACK)
            if not len(near):
                continue
            scores = queries[near] @ vectors[ring].T
            scores[names[near][:, None] == ids[ring]] = -np.inf
            pool = np.concatenate([best[near], scores], axis=1)
            best[near] = np.partition(pool, -k, axis=1)[:, -k:]
            least = best[near].min(axis=1)
            known = np.isfinite(least)
            reach[near[known]] = np.minimum(reach[near[known]], np.sqrt(np.maximum(norms[near] - 2 * least, 0))[known])
            q, v = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
            found.append(pd.DataFrame({"query_id": names[near[q]], "vec_id": ids[ring][v], "score": scores[q, v]}))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        table = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return table.groupby("query_id").head(k).astype("int64")

    asking = sum(r["asking"] for r in cells.values())
    columns = "query_id bigint, query binary, limit double, cell int, query_away double"
    queries = index.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    data = index.select("vec_id", "vector", "cell", "away")
    opening = queries.withColumn("limit", F.lit(float("inf"))).mapInArrow(route(True), columns)
    first = pin(ranked(search_cells(data, opening, asking, parts, search, result), k))
    # The distance of the k-th best so far, from its inner product; unknown while there are fewer.
    kth = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))

    def limit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float64).reshape(-1, size)
            least = batch.column(2).to_numpy(zero_copy_only=False).astype(float)
            reach = np.sqrt(np.maximum((vectors**2).sum(axis=1) + square - 2 * least, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.where(np.isnan(least), np.inf, reach))],
                ["query_id", "query", "limit"])

    bounded = queries.join(kth, "query_id", "left").mapInArrow(limit, "query_id bigint, query binary, limit double")
    second = search_cells(data, bounded.mapInArrow(route(False), columns), asking, parts, search, result)
    return ranked(first.select("query_id", "vec_id", "score").union(second), k)
