"""Both vector searches against brute force, with odd and repeated vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from saltmarsh.llm import cosine_search, inner_product_search


@pytest.fixture(scope="module")
def vectors(spark):
    chance = np.random.default_rng(2)
    rows = [(i, [float(x) for x in chance.standard_normal(16)]) for i in range(600)]
    rows += [(600 + i, rows[40][1]) for i in range(30)]  # one vector many times
    rows += [(700, None), (720, [math.nan] * 16), (740, [1.0] * 15 + [None]), (760, [0.0] * 16), (780, [1.0, 2.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def _matrix(vectors):
    rows = [r for r in vectors.collect() if r["vec_id"] < 700 or r["vec_id"] == 760]
    return np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], np.float32).astype(float)


def _found(df) -> dict:
    out: dict = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_inner_products_are_exact(spark, vectors):
    ids, values = _matrix(vectors)
    whole = np.floor(64 * values)
    want = {}
    for n in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[n]
        order = [i for i in np.lexsort((ids, -scores)) if i != n][:20]
        want[ids[n]] = [(ids[i], int(scores[i])) for i in order]
    assert _found(inner_product_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)) == want
    few = inner_product_search.top_inner_products(vectors.where("vec_id < 5"), F.lit(True))
    assert few.count() == 20
    assert inner_product_search.top_inner_products(vectors.limit(0), F.lit(True)).count() == 0


def test_cosine_neighbours_are_nearly_all_found(spark, vectors):
    ids, values = _matrix(vectors)
    ids, values = ids[ids != 760], values[ids != 760]
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    found = _found(cosine_search.nearest_by_cosine(vectors, F.col("vec_id") % 50 == 0))
    place, hits = {v: n for n, v in enumerate(ids)}, 0
    assert set(found) == {i for i in ids if i % 50 == 0}
    for query, results in found.items():
        scores = units @ units[place[query]]
        assert len(results) == 5 and all(s == pytest.approx(scores[place[v]]) for v, s in results)
        best = [ids[i] for i in np.lexsort((ids, -scores.round(12))) if ids[i] != query][:5]
        hits += len({v for v, _ in results} & set(best))
    assert hits >= 0.9 * 5 * len(found)
    assert cosine_search.nearest_by_cosine(vectors.where("embedding is null"), F.lit(True)).count() == 0
