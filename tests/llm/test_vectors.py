"""Whitening and hard negatives, against plain computations on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import hard_negatives, whitening


def test_residues_give_exact_products():
    rng = np.random.default_rng(1)
    for dim, size in ((3, 10), (64, 300), (1500, 10 ** 6)):
        a, b = rng.integers(-size, size + 1, (7, dim)), rng.integers(-size, size + 1, (9, dim))
        product = hard_negatives.ResidueProduct(dim, dim * size * size)
        assert (product.multiply(product.residues(a), product.residues(b)) == a @ b.T).all()


def _expected_negatives(rows: list, every: int) -> set:
    rows = [(i, np.floor(256 * np.array(v, dtype=float)), label) for i, v, label in rows]
    found = set()
    for anchor, x, own in rows:
        if anchor % every == 0:
            scores = sorted((-int(x @ y), i, label) for i, y, label in rows if i != anchor)
            for positive, i, _ in [s for s in scores if s[2] == own][:5]:
                fitting = [s for s in scores if s[2] != own and -30 * positive <= -100 * s[0] <= -90 * positive]
                found |= {(anchor, i, k, j, -positive, -s) for k, (s, j, _) in enumerate(fitting[:10], 1)}
    return found


@pytest.mark.parametrize("per_pass", [8192, 3])
def test_hard_negatives_equal_a_full_comparison(spark, per_pass):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 6)).round(1)  # rounding makes ties
    vectors[100:180] = vectors[100]
    rows = [(i, [float(x) for x in v], int(rng.integers(3))) for i, v in enumerate(vectors)]
    odd = [(400, None, 1), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (402, [float("nan")] * 6, 1), (403, [1.0] * 6, None),
           (404, [float("inf")] * 6, 1), (405, [1.0], 1), (None, [1.0] * 6, 1), (410, [], 0), (420, [1e30] * 6, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("ids", F.lit(1))
    mined = hard_negatives.mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0, per_pass).collect()
    assert len(mined) == len(set(mined)) and {tuple(r) for r in mined} == _expected_negatives(rows, 10)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize("dim", [5, 40, 200])
def test_eigenvectors_are_exact(dim):
    root = np.random.default_rng(dim).standard_normal((dim, dim + 20))
    matrix = root @ root.T
    values, vectors = whitening.leading_eigenvectors(lambda x: matrix @ x, dim, 16)
    wanted = min(dim, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-13


def test_whitening_far_from_zero(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-30, 30, (400, 20)) * np.arange(1, 21) + 10 ** 9
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([x, x[:50]]))]
    odd = [(900, None), (901, [None] * 20), (902, [1, 2]), (903, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>").withColumn("n", F.lit(1))
    got = whitening.whiten(table.repartition(3)).toPandas()
    assert len(got) == 450 * 16 and set(got.n) == {400} and got.identity_error.max() < 1e-10
    sums = x.sum(0)
    values, vectors = np.linalg.eigh((400 * x - sums).T @ ((400 * x - sums) / 400 ** 3))
    for r in got[got.vec_id == 7].itertuples():
        assert r.deviation == ((400 * x[7] - sums) ** 2).sum()
        assert np.isclose(r.explained, values[-r.component] / values.sum())
        expected = (400 * x[7] - sums) / 400 @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        assert np.isclose(abs(r.whitened), abs(expected), rtol=1e-8)


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(i, [1, 2, i // 2]) for i in range(4)], "vec_id long, embedding array<long>")
    got = whitening.whiten(table).collect()
    assert [r.component for r in got] == [1] * 4
    assert np.allclose([(r.explained, abs(r.whitened)) for r in got], 1, rtol=1e-12)
    assert whitening.whiten(table.where("vec_id < 2")).collect() == []
    assert whitening.whiten(table.limit(0)).collect() == []
