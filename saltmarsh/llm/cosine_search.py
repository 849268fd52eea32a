"""Approximate nearest neighbours by cosine, with inverted lists and adaptive dimension scans.

Unit vectors are dealt into lists by their nearest centre, and a query probes the lists nearest to it. There are
more lists the larger the table is, and how many are probed follows from where the true neighbours of a sample lie. In
a list its distances are added up over blocks of columns of randomly rotated vectors. After a rotation
the distance over a few columns is a fair estimate of the whole, so after each block a hypothesis test
abandons the candidates that are, beyond reasonable doubt, farther than the best ones so far. Those that
survive all blocks get their exact cosine from the original vectors.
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

LEAST_LISTS, MOST_LISTS = 16, 1_024
SAMPLE_ROWS = 6_000  # on which the centres are fitted, or more if there are many
ROWS_A_CENTRE = 32
COVERED = 0.95  # share of a sample's true neighbours that the probed lists must hold
COLUMNS = 16
DOUBT = 2.1  # width of the test: larger keeps more candidates


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit centres by spherical k-means, started from evenly spaced distinct vectors."""
    units = _unit(vectors)
    distinct = np.unique(units.round(9), axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres[filled] = _unit(sums[filled])
    return centres


def enough_probes(vectors: np.ndarray, centres: np.ndarray, k: int, share: float = COVERED, queries: int = 300) -> int:
    """How many lists to probe so that they hold a ``share`` of the ``k`` nearest neighbours among ``vectors``."""
    units, k = _unit(vectors), min(k, len(vectors) - 1)
    if k < 1:
        return 1
    asking = np.unique(np.linspace(0, len(units) - 1, queries).astype(int))
    scores = units[asking] @ units.T
    scores[np.arange(len(asking)), asking] = -np.inf
    nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    home = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(units, len(units) // 10_000 + 1)])
    place = np.argsort(np.argsort(-(units[asking] @ centres.T), axis=1, kind="stable"), axis=1)
    return int(np.quantile(np.take_along_axis(place, home[nearest], axis=1), share, method="higher")) + 1


def scan(query: np.ndarray, rotated: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``rotated`` that may be among the ``k`` nearest to the rotated ``query``."""
    size = len(query)
    first = rotated[:4 * k]
    limit = np.partition(((first - query) ** 2).sum(axis=1), k - 1)[k - 1] if len(first) >= k else np.inf
    rows, partial = np.arange(len(rotated)), np.zeros(len(rotated))
    for start in range(0, size, COLUMNS):
        end = min(start + COLUMNS, size)
        partial = partial + ((rotated[rows, start:end] - query[start:end]) ** 2).sum(axis=1)
        if end < size and len(rows) > 8 * k:  # the nearest estimates give a closer limit early on
            likely = rows[np.argpartition(partial, k)[:k]]
            limit = min(limit, ((rotated[likely] - query) ** 2).sum(axis=1).max())
        # The estimate partial * size / end exceeds the true distance by this factor only by rare chance.
        factor = (1 + DOUBT / np.sqrt(end)) ** 2 if end < size else 1.0
        kept = partial * (size / end) <= limit * factor + 1e-9
        rows, partial = rows[kept], partial[kept]
    return rows


def nearest_by_cosine(df: DataFrame, is_query: Column, k: int = 5, lists: int | None = None, probes: int | None = None) -> DataFrame:
    """For each query about its ``k`` nearest vectors by cosine: ``(query_id, rank, vec_id, score)``.

    ``df`` holds ``vec_id`` and ``embedding``. Queries are the rows for which ``is_query`` holds; every row
    but the query's own is a candidate. ``score`` is the exact cosine in double precision; ties go to the
    smaller ``vec_id``. Every vector is indexed; the centres are fitted on a sample of ``SAMPLE_ROWS`` of them, or
    ``ROWS_A_CENTRE`` for each list. Unless given, the number of ``lists`` grows with the root of the table, and
    ``probes`` is what holds a ``COVERED`` share of the sample's true neighbours. A query whose lists hold fewer than
    ``k`` candidates probes further ones until they suffice. Vectors that are NULL, zero, hold NULL or non-finite
    components, or aren't of the most common length take no part.
    Other columns are not read.
    """
    df = df.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", is_query.alias("asks"))
    spark, (size, total) = df.sparkSession, common_length(df, "embedding")
    lists = lists or min(max(LEAST_LISTS, int(total**0.5) // 8), MOST_LISTS)
    sample = sampled(df, "vec_id", "embedding", size, total, max(SAMPLE_ROWS, ROWS_A_CENTRE * lists))
    sample = sample[(sample != 0).any(axis=1)]
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    centres = fit_centres(sample, lists)
    probes = probes or enough_probes(sample, centres, k)
    rotation = np.linalg.qr(np.random.default_rng(5).standard_normal((size, size)))[0]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = usable(batch.column(1), size)
            nonzero = (vectors != 0).any(axis=1)
            rows, vectors = pa.array(rows[nonzero]), vectors[nonzero]
            cell = (_unit(vectors) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), pack(vectors), batch.column(2).take(rows), pa.array(cell.astype("i4"))],
                ["vec_id", "vector", "asks", "cell"])

    index = pin(df.mapInArrow(assign, "vec_id bigint, vector binary, asks boolean, cell int"))
    cells = {r["cell"]: r for r in index.groupBy("cell").agg(  # one row a list
        F.count("*").alias("rows"), F.count_if("asks").alias("asking")).collect()}
    held = np.array([cells[c]["rows"] if c in cells else 0 for c in range(len(centres))])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float64).reshape(-1, size)
            order = np.argsort(-(_unit(vectors) @ centres.T), axis=1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            probed = ((np.arange(len(centres)) < probes) | (before < k + 1)) & (held[order] > 0)
            n, place = np.nonzero(probed)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(n)), batch.column(1).take(pa.array(n)),
                 pa.array(order[n, place].astype("i4"))], ["query_id", "query", "cell"])

    def search(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, vectors = rows["vec_id"].to_numpy(), unpack(rows["vector"])
        queries = unpack(asking["query"])
        norms, rotated = np.sqrt((vectors**2).sum(axis=1)), _unit(vectors) @ rotation
        found = []
        for name, query, turned in zip(asking["query_id"], queries, _unit(queries) @ rotation):
            at = scan(turned, rotated, k + 1)  # one more, as the query may find itself
            at = at[ids[at] != name]
            scores = (vectors[at] * query).sum(axis=1) / (norms[at] * np.sqrt((query**2).sum()))
            best = np.lexsort((ids[at], -scores))[:k]
            found.append(pd.DataFrame({"query_id": name, "vec_id": ids[at][best], "score": scores[best]}))
        return pd.concat(found)

    queries = index.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    found = search_cells(index.select("vec_id", "vector", "cell"),
                         queries.mapInArrow(route, "query_id bigint, query binary, cell int"),
                         sum(r["asking"] for r in cells.values()), parts_of({c: r["rows"] for c, r in cells.items()}),
                         search, "query_id bigint, vec_id bigint, score double")
    return ranked(found, k)
