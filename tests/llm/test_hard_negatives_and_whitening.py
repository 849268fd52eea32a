"""Hard negatives against brute force; eigenpairs and whitening against dense linear algebra."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from saltmarsh.llm import hard_negatives, spectrum, whitening


def _expected(rows, anchors, positives=5, negatives=3) -> set:
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    out = set()
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(ids[a], ids[p], n + 1, ids[i], scores[p], scores[i]) for n, i in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("spread", [1.0, 0.05])  # vectors all over the place, and in tight groups
def test_hard_negatives_are_exact(spark, spread):
    chance = np.random.default_rng(5)
    centres = chance.standard_normal((6, 12))
    rows = [(i, [float(x) for x in centres[i % 6] + spread * chance.standard_normal(12)], int(chance.integers(4)))
            for i in range(700)]
    rows += [(700 + i, rows[40][1], i % 2) for i in range(60)]  # one vector many times, under two labels
    odd = [(800, None, 1), (850, [math.nan] * 12, 1), (900, [1.0] * 11 + [None], 1), (950, [1.0] * 12, None), (1000, [1.0], 2),
           (None, [1.0] * 12, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("x"))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    want = _expected(rows, [n for n, r in enumerate(rows) if r[0] % 50 == 0])
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    nothing = spark.createDataFrame([], schema)
    assert hard_negatives.hard_negatives(nothing, F.lit(True)).count() == 0
    zero = spark.createDataFrame([(1, [0.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [1.0, 1.0], 2)], schema)
    assert {tuple(r) for r in hard_negatives.hard_negatives(zero, F.col("vec_id") == 1).collect()} == {(1, 2, 1, 3, 0, 0)}
    assert hard_negatives.hard_negatives(zero, F.lit(False)).count() == 0


def test_sorted_reading_stops_early():
    chance = np.random.default_rng(1)
    vectors = np.floor(100 * chance.standard_normal((5_000, 3)))
    vectors[17] = 1_000
    steps = hard_negatives._SortedLists(vectors).read(np.array([1.0, 1.0, 1.0]))
    new, scores, limit = next(steps)
    assert 17 in new and limit < scores.max() and len(new) <= 3 * hard_negatives.FIRST_DEPTH


@pytest.mark.parametrize("values", [[9, 5, 3, 1, 0.5, 0.1], [4, 4, 4, 2, 2, 0], [1, 1, 1, 1, 1, 1], [0, 0, 0, 0, 0, 0],
                                    [1e9, 1, 1 - 1e-9, 1e-3, 0, -5]])
def test_eigenpairs_with_equal_and_close_values(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = spectrum.leading_eigenpairs(matrix, 6)
    size = max(map(abs, values)) or 1
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-13 * size)
    assert np.abs(vectors @ vectors.T - np.eye(6)).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-13 * size


def test_eigenpairs_of_a_large_matrix():
    data = np.random.default_rng(4).standard_normal((400, 120))
    matrix = data.T @ data
    found, vectors = spectrum.leading_eigenpairs(matrix, 16)
    values, wanted = np.linalg.eigh(matrix)
    assert found == pytest.approx(values[::-1][:16], rel=1e-12)
    assert np.abs(np.abs((vectors * wanted.T[::-1][:16]).sum(axis=1)) - 1).max() < 1e-10


def test_whitened_vectors_have_unit_covariance(spark):
    chance = np.random.default_rng(6)
    data = (10 * chance.standard_normal((300, 20)) @ chance.standard_normal((20, 20))).round().astype(int) + 1_000_000
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(data)]
    rows += [(300 + i, rows[7][1]) for i in range(200)]  # copies, which count once in the fit
    odd = [(600, None), (601, [1] * 19 + [None]), (602, [5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumn("n", F.lit("x"))
    found = whitening.whiten(table).toPandas()
    assert len(found) == 500 * 16 and set(found["n"]) == {300} and found["identity_error"].max() < 1e-9
    sums = data.sum(axis=0)
    want = {i: int(((300 * np.array(v) - sums) ** 2).sum()) for i, v in rows}
    assert dict(zip(found["vec_id"], found["deviation"])) == want
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    exact = (data - data.mean(axis=0)) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    wide = found[found["vec_id"] < 300].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(wide) - np.abs(exact)).max() < 1e-6
    shares = found.drop_duplicates("component").sort_values("component")["explained"].to_numpy()
    assert shares == pytest.approx(values[::-1][:16] / values.sum(), rel=1e-9)


def test_whitening_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [0, 0]), (2, [2, 2]), (2, [2, 2]), (None, [4, 4])], schema)).collect()
    assert sorted((r["component"], round(abs(r["whitened"]), 6)) for r in line) == [(1, 0.0), (1, 0.0), (1, 1.224745), (1, 1.224745)]


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(1, [4_000_000_000]), (2, [-4_000_000_000]), (3, [0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()
    assert {r["vec_id"]: r["deviation"] for r in found} == {1: None, 2: None, 3: 0}
